"""Top-N cells per row of a sparse matrix, aggregated from short stripes (partial rows).

Co-occurrence counting is expensive because it shuffles one record per cell, and nearly all cells
fall outside their row's top N. Here whole stripes are shuffled as arrays, partitioned by row, and
each task sums them and emits only the top N (the "stripes" pattern of Lin and Dyer,
"Data-intensive text processing with MapReduce", 2010).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.grouping import top_n_per_group
from lendlake.operators.hot_keys import SALT, HotKeys

_CELL_SCHEMA = "row long, column long, weight double, bonus long"


def top_cells(
    stripes: DataFrame, row_ids: DataFrame, top_n: int, at_least: float
) -> DataFrame:
    """Return each row's ``top_n`` cells with ``total >= at_least``; ties go to the lower column.

    A stripe has a ``row`` and an array of ``columns``. It adds its ``weights`` array (1 per cell
    by default) to those cells, scaled by an optional ``factor``. If it has a ``mask`` for the row
    and ``masks`` for the columns, the popcount of their bitwise AND is also added, once per
    cell.

    ``row_ids`` is a cheap single-column proxy for the stripes, used to detect hot rows.
    Output columns: ``row``, ``place``, ``column``, ``total``.
    """

    def aggregate_row(
        column: np.ndarray, weight: np.ndarray, bonus: np.ndarray, is_complete: bool
    ) -> tuple:
        """Sum one row's weights by column, pruning to the top N if all its stripes are present."""
        order = column.argsort()
        is_new_column = np.ones(len(order), bool)
        is_new_column[1:] = np.diff(column[order])
        starts = np.flatnonzero(is_new_column)
        weight = np.add.reduceat(weight[order], starts)
        column = column[order[starts]]
        bonus = bonus[order[starts]]
        if not is_complete:
            return column, weight, bonus
        total = weight + bonus
        threshold = (
            max(at_least, np.partition(total, -top_n)[-top_n])
            if len(total) > top_n
            else at_least
        )
        top_indices = np.flatnonzero(total >= threshold)
        top_indices = top_indices[
            np.argsort(-total[top_indices], kind="stable")[:top_n]
        ]
        return column[top_indices], weight[top_indices], bonus[top_indices]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = {
                name: np.asarray(
                    values.flatten() if pa.types.is_list(values.type) else values
                )
                for name, values in zip(batch.column_names, batch.columns)
            }
            rows, column = inputs["row"], inputs["columns"]
            lengths = batch["columns"].value_lengths().to_numpy()
            weight = inputs["weights"] if "weights" in inputs else np.ones(len(column))
            if "factor" in inputs:
                weight = weight * inputs["factor"].repeat(lengths)
            bonus = np.zeros(len(column), np.int64)
            if "masks" in inputs:
                bonus += np.bitwise_count(
                    inputs["mask"].repeat(lengths) & inputs["masks"]
                )

            row_starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            split_offsets = (lengths.cumsum() - lengths)[row_starts[1:]]
            # Hot rows and rows at a batch boundary may have more stripes in other batches.
            is_complete = ~inputs["is_hot"][row_starts]
            is_complete[[0, -1]] = False
            by_row = (
                np.split(values, split_offsets) for values in (column, weight, bonus)
            )
            cells = list(map(aggregate_row, *by_row, is_complete))
            row = rows[row_starts].repeat([len(columns) for columns, _, _ in cells])
            arrays = [row, *map(np.concatenate, zip(*cells))]
            yield pa.record_batch(arrays, ["row", "column", "weight", "bonus"])

    hot_keys = HotKeys.of(row_ids.toDF("row"), ["row"])
    totals_df = (
        hot_keys.spread(stripes)
        .repartition("row", SALT)
        .sortWithinPartitions("row")
        .withColumn("is_hot", hot_keys.is_hot())
        .mapInArrow(aggregate_batches, _CELL_SCHEMA)
        .groupBy("row", "column")
        .agg((F.sum("weight") + F.max("bonus")).alias("total"))
        .filter(F.col("total") >= at_least)
    )
    top_df = top_n_per_group(totals_df, "row", [F.desc("total"), "column"], top_n)
    return top_df.select("row", "place", "column", "total")
