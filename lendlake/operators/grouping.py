"""Skew-tolerant group aggregation, per-group ranking and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.hot_keys import SALT, HotKeys
from lendlake.operators.joins import lookup_join
from lendlake.operators.running import RunningAggregates
from lendlake.operators.sizing import is_large, split, estimate_tasks


def aggregate_by(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: RunningAggregates,
    *,
    tasks: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Compute ``aggregates`` for high-cardinality keys, with nearly as many groups as rows.

    A plain aggregation would hold a hash entry for each row that a task reads. A large input is
    therefore first repartitioned into ``tasks`` partitions (estimated from its files by default),
    with its hot keys salted. ``keys_from`` is a cheaper DataFrame to sample for hot keys, using
    whichever grouping columns it has.
    """

    def aggregate(
        df: DataFrame, keys: Sequence[str], aggregates: RunningAggregates
    ) -> DataFrame:
        df = split(df, tasks, *keys)
        agg_exprs = [
            agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()
        ]
        return (
            df.groupBy(*keys).agg(*agg_exprs)
            if agg_exprs
            else df.select(*keys).distinct()
        )

    tasks = estimate_tasks(df) if tasks is None else tasks
    keys_df = df if keys_from is None else keys_from
    available_cols = [name for name in group_cols if name in keys_df.columns]
    if is_large(tasks) and (hot_keys := HotKeys.of(keys_df, available_cols)):
        df = aggregate(hot_keys.spread(df), [*group_cols, SALT], aggregates)
        aggregates = {
            name: (agg_fn, F.col(name)) for name, (agg_fn, _) in aggregates.items()
        }
    return aggregate(df, group_cols, aggregates)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame that may be large and have few duplicates."""
    return aggregate_by(df, df.columns, {})


def with_aggregates(
    df: DataFrame, group_cols: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add ``aggregate OVER (PARTITION BY group_cols)`` columns; null keys form a group.

    Aggregating and joining back is equivalent to a window, but avoids moving a whole group to one
    task.
    """
    if not group_cols:
        return df.withColumns(
            {name: df.agg(agg).scalar() for name, agg in aggregates.items()}
        )
    agg_df = df.groupBy(*group_cols).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return lookup_join(df, agg_df, group_cols, null_safe=True)


def top_with_ties(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return all rows with the maximum value of ``column`` in their group."""
    with_max_df = with_aggregates(df, group_cols, _highest=F.max(column))
    return with_max_df.filter(F.col(column) == F.col("_highest")).drop("_highest")


def top_n_per_group(
    df: DataFrame, key: str, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with their row number as ``place``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles at
    most ``n`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
