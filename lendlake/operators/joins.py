"""Skew-tolerant joins for data in which one key holds a large fraction of the rows."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.hot_keys import SALT, HotKeys, estimate_key_counts, sample_rows
from lendlake.operators.lineage import materialize_with_count
from lendlake.operators.sizing import (
    is_large,
    estimate_partitions,
    split,
    estimate_tasks,
    estimate_tasks_for_keys,
)
from lendlake.session import shuffle_partitions

TILE_ROWS = 2048


def is_small(table: DataFrame) -> bool:
    """Check whether the planner's size estimate is within the session's broadcast threshold."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_bytes)) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
    hot: HotKeys | None = None,
    key_count: int | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup ``table`` with one or a few rows per key.

    A table within the broadcast threshold is broadcast, so skew has no effect. Otherwise the hot
    keys of ``df`` are salted, and the join is partitioned according to the size of its inputs.
    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    ``keys_from`` is a cheaper DataFrame to sample for hot keys, such as the source table of ``df``.
    ``hot`` supplies known hot keys and skips detection.
    ``key_count`` is the row count of a ``table`` that has only key columns. If it is given, each
    task holds just a hash table of a bounded share of those keys, and ``df`` is streamed unsorted.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_tasks = estimate_tasks_for_keys(key_count or 0)
    if is_small(table) and not is_large(key_tasks):
        table, num_tasks = F.broadcast(table), 0
    else:
        num_tasks = max(estimate_tasks(df, table), key_tasks)
        if hot is None:
            hot = HotKeys.of(df if keys_from is None else keys_from, keys)
        if hot:
            df, table, keys = hot.spread(df), hot.replicate(table), [*keys, SALT]
        if key_count is not None:
            # A join's hash table cannot spill, so only hint a hash join when its size is known.
            table = table.hint("shuffle_hash")
    right_keys = {key: f"_their_{key}" for key in keys}
    join_cols = [
        [F.col(name) for name in names] for names in (keys, right_keys.values())
    ]
    if null_safe and is_large(num_tasks):
        # A null-safe join would add another shuffle. Within a struct, plain equality matches nulls.
        join_cols = [
            [F.struct(*(col.alias(key) for col, key in zip(cols, keys)))]
            for cols in join_cols
        ]
        null_safe = False
    condition = list(map(F.equal_null if null_safe else operator.eq, *join_cols))
    table = split(table.withColumnsRenamed(right_keys), num_tasks, *join_cols[1])
    return (
        split(df, num_tasks, *join_cols[0])
        .join(table, condition, how)
        .drop(SALT, *right_keys.values())
    )


class RepeatedLookup:
    """A ``lookup_join`` of one DataFrame to successive tables, as in an iterative algorithm.

    The DataFrame is salted and partitioned once, the first time a table is too large to broadcast;
    after that only the lookup tables are shuffled. Use it as a context manager.
    """

    def __init__(self, df: DataFrame, on: str, hot: HotKeys | None = None):
        self._rows, self._on, self._hot = df, on, hot
        self._spread = None

    def __enter__(self) -> "RepeatedLookup":
        return self

    def __exit__(self, *_) -> None:
        self.continue_with(self._rows)

    def continue_with(self, df: DataFrame) -> None:
        """Unpersist the current rows and use ``df``, a subset of them, for subsequent joins."""
        if self._spread is not None:
            self._spread.unpersist()
        self._rows, self._spread = df, None

    def join(self, table: DataFrame) -> DataFrame:
        """Inner join the current rows to a lookup table that has one row per key."""
        if is_small(table):
            return self._rows.join(F.broadcast(table), self._on)
        keys = [self._on, SALT]
        if self._spread is None:
            if self._hot is None:
                self._hot = HotKeys.of(self._rows, [self._on])
            num_partitions = shuffle_partitions(table.sparkSession)
            salted_df = self._hot.spread(self._rows).repartition(num_partitions, *keys)
            self._spread = salted_df.sortWithinPartitions(keys).persist()
            # The planner only uses a cache's partitioning once the cache is materialized.
            self._spread.count()
        return self._spread.join(self._hot.replicate(table).hint("merge"), keys).drop(
            SALT
        )


def natural_lookup_join(
    df: DataFrame, *tables: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each lookup table in turn on all the column names that it shares with ``df``.

    Hot keys are detected in a single pass for all tables that are too large to broadcast.
    """
    keys = [
        tuple(name for name in table.columns if name in df.columns) for table in tables
    ]
    if not all(keys):
        raise ValueError(f"a table has no column in common with {df.columns}")
    hot_keys = {}
    if shuffle_keys := sorted(
        {key for key, table in zip(keys, tables) if not is_small(table)}
    ):
        sample_df = sample_rows(df.select(sorted(set().union(*shuffle_keys))))
        hot_keys = dict(zip(shuffle_keys, HotKeys.in_sample(sample_df, *shuffle_keys)))
    for key, table in zip(keys, tables):
        df = lookup_join(df, table, key, how, hot=hot_keys.get(key))
    return df


def not_in(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Filter by SQL's ``column NOT IN (values)``, without the broadcast that Spark's version forces.

    A null in ``values`` excludes every row; a null in ``column`` passes only if ``values`` is
    empty.
    """
    distinct_df = values.toDF(column).distinct()
    has_null = distinct_df.agg(F.bool_or(F.col(column).isNull())).scalar()
    passes_null_check = has_null.isNull() | (~has_null & F.col(column).isNotNull())
    return lookup_join(df, distinct_df, column, "anti").filter(passes_null_check)


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames in which a key may have many distinct rows on both sides.

    The rows of a large key are split into a grid of tiles with about ``tile_rows`` rows per side,
    which are distributed across tasks. Both inputs are read twice, so they should be cheap to read.
    """
    num_tiles = F.ceil(F.col("size") / tile_rows)
    one = F.lit(1)
    grids_df, num_large_keys = materialize_with_count(
        estimate_key_counts(left, on)
        .select(on, num_tiles.alias("_height"), one.alias("_width"))
        .union(estimate_key_counts(right, on).select(on, one, num_tiles))
        .filter("_height > 1 OR _width > 1")
        .groupBy(on)
        .agg(F.max("_height").alias("_height"), F.max("_width").alias("_width"))
    )
    keys = [on]
    if num_large_keys:
        left = _assign_tiles(
            left, grids_df, on, pick=("_y", "_height"), span=("_x", "_width")
        )
        right = _assign_tiles(
            right, grids_df, on, pick=("_x", "_width"), span=("_y", "_height")
        )
        keys += ["_x", "_y"]
    # Pin the partition count because the output is far larger than the input: adaptive query
    # execution would coalesce partitions based on their input size.
    num_partitions = estimate_partitions(left, right)
    left = left.repartition(num_partitions, *keys)
    right = right.repartition(num_partitions, *keys)
    return left.join(right.hint("merge"), keys).drop("_x", "_y")


def _assign_tiles(
    df: DataFrame,
    grids_df: DataFrame,
    on: str,
    pick: tuple[str, str],
    span: tuple[str, str],
) -> DataFrame:
    """Hash each row to one position on the ``pick`` axis and replicate it along the ``span`` axis."""
    (pick_col, pick_size), (span_col, span_size) = pick, span
    return lookup_join(df, grids_df, on, "left").select(
        *df.columns,
        F.pmod(F.xxhash64(*df.columns), F.greatest(pick_size, F.lit(1))).alias(
            pick_col
        ),
        F.explode(F.sequence(F.lit(0), F.greatest(span_size, F.lit(1)) - 1)).alias(
            span_col
        ),
    )
