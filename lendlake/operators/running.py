"""Running aggregates and row numbers that avoid processing a large group in a single task.

An ordered window processes each window partition in one task. Here a large group is split into
consecutive blocks instead: blocks are scanned in parallel, each starting from the aggregate of
the preceding blocks.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from lendlake.operators.hot_keys import HotKeys
from lendlake.operators.lineage import materialize
from lendlake.operators.sizing import split, estimate_tasks

Order = Sequence[Column | str]
# Output name -> (aggregate, input). The aggregate must be re-aggregatable (F.sum, F.min, F.max).
RunningAggregates = Mapping[str, tuple[Callable[[str], Column], Column]]

_BLOCK = "_block"
_CARRIED = "_carried"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def with_running_aggregates(
    rows: DataFrame,
    aggregates: RunningAggregates,
    order: Order,
    group: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add running aggregates per group, up to and including the current row.

    ``block`` must be non-decreasing in ``order`` and have a bounded number of rows per value, e.g.
    a line number divided by a constant. If omitted, only hot groups are split, using range
    partitioning, which works for any order. ``rows`` is read more than once, so it should be cheap
    to read.
    """
    rows = rows.withColumns({name: value for name, (_, value) in aggregates.items()})
    if block is not None:
        return _scan_by_block(rows.withColumn(_BLOCK, block), aggregates, order, group)

    group_window = _running_window(group, order)
    num_tasks = estimate_tasks(rows)
    if not (hot_keys := HotKeys.of(rows, group)):
        return _apply_window_aggregates(
            split(rows, num_tasks, *group), aggregates, group_window
        )
    hot_df = materialize(
        _range_partition(rows.filter(hot_keys.is_hot()), [*group, *order])
    )
    non_hot_df = _apply_window_aggregates(
        split(rows.filter(~hot_keys.is_hot()), num_tasks, *group),
        aggregates,
        group_window,
    )
    return non_hot_df.unionByName(_scan_by_block(hot_df, aggregates, order, group))


def with_row_number(
    rows: DataFrame, name: str, order: Order, group: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, per group or across the whole table."""
    if group:
        return with_running_aggregates(
            rows, {name: (F.sum, F.lit(1).cast("long"))}, order, group
        )
    local_row_number = F.monotonically_increasing_id() % _ROWS_PER_PARTITION + 1
    sorted_df = _range_partition(rows, order).sortWithinPartitions(*order)
    partitioned_df = materialize(sorted_df.withColumn(name, local_row_number))
    return partitioned_df.withColumn(
        name, _block_offset(partitioned_df, F.count("*")) + F.col(name)
    ).drop(_BLOCK)


@contextmanager
def numbered_in_order(rows: DataFrame, name: str, order: Order) -> Iterator[DataFrame]:
    """Yield the rows numbered from 1 and cached in order, so writing them needs no further sort."""
    num_partitions = max(
        estimate_tasks(rows), rows.sparkSession.sparkContext.defaultParallelism
    )
    sorted_df = rows.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    cached_df = sorted_df.withColumn(name, F.monotonically_increasing_id()).persist()
    try:
        partitioned_df = cached_df.withColumn(
            _BLOCK, F.expr(f"int({name} DIV {_ROWS_PER_PARTITION})")
        )
        row_number = (
            _block_offset(partitioned_df, F.count("*"))
            + F.col(name) % _ROWS_PER_PARTITION
            + 1
        )
        yield partitioned_df.withColumn(name, row_number).drop(_BLOCK)
    finally:
        cached_df.unpersist()


def with_cumulative_sum(
    rows: DataFrame, name: str, value: Column, order: Order
) -> DataFrame:
    """Add the inclusive cumulative sum of a non-null ``value`` across the whole table."""
    partitioned_df = materialize(_range_partition(rows, order))
    local_sum = F.sum(value).over(_running_window([_BLOCK], order))
    offset = _block_offset(partitioned_df, F.sum(value))
    return partitioned_df.withColumn(name, offset + local_sum).drop(_BLOCK)


def _scan_by_block(
    df: DataFrame, aggregates: RunningAggregates, order: Order, group: Sequence[str]
) -> DataFrame:
    block_aggs_df = df.groupBy(*group, _BLOCK).agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
    )
    prefix_df = _apply_window_aggregates(
        block_aggs_df, aggregates, _running_window(group, [_BLOCK], through=-1)
    )
    # Prepend the aggregate of the preceding blocks to each block as an extra row to avoid a join.
    combined_df = df.unionByName(
        prefix_df.withColumn(_CARRIED, F.lit(True)), allowMissingColumns=True
    )
    scanned_df = _apply_window_aggregates(
        combined_df,
        aggregates,
        _running_window([*group, _BLOCK], [F.desc_nulls_last(_CARRIED), *order]),
    )
    return scanned_df.filter(F.isnull(_CARRIED)).drop(_BLOCK, _CARRIED)


def _range_partition(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition and add block ids. Bounds are sampled, so the result must be materialized."""
    # Break ties by source partition id so that rows with equal sort keys can span several blocks.
    return (
        rows.withColumn(_BLOCK, F.spark_partition_id())
        .repartitionByRange(*order, _BLOCK)
        .withColumn(_BLOCK, F.spark_partition_id())
    )


def _block_offset(df: DataFrame, agg_expr: Column) -> Column:
    """Sum ``agg_expr`` over the blocks preceding each row's. Collects one value per partition."""
    block_totals = dict(df.groupBy(_BLOCK).agg(agg_expr).collect())
    ordered_totals = (
        block_totals.get(block, 0) for block in range(max(block_totals, default=0))
    )
    return F.get(F.lit(list(accumulate(ordered_totals, initial=0))), _BLOCK)


def _running_window(
    group: Sequence[str], order: Order, through: int = Window.currentRow
) -> WindowSpec:
    window = Window.partitionBy(*group).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, through)


def _apply_window_aggregates(
    rows: DataFrame, aggregates: RunningAggregates, window: WindowSpec
) -> DataFrame:
    window_exprs = {
        name: agg_func(name).over(window) for name, (agg_func, _) in aggregates.items()
    }
    return rows.withColumns(window_exprs)
