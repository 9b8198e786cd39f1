"""Tests that joins and running aggregates match native Spark results without partition skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendlake import files
from lendlake.operators.hot_keys import HotKeys
from lendlake.operators.joins import (
    RepeatedLookup,
    lookup_join,
    natural_lookup_join,
    not_in,
    tiled_join,
)
from lendlake.operators.lineage import discard, materialize
from lendlake.operators.running import (
    with_cumulative_sum,
    with_row_number,
    with_running_aggregates,
)
from lendlake.session import shared_dir
from tests.support import make_df, max_partition_fraction, physical_plan, rows


def make_skewed_df(session, num_rows: int = 3000):
    """Build a DataFrame where about two thirds of the keys are 0 and one sixth are null."""
    rng = random.Random(0)
    keys = [rng.choice([0, 0, 0, 0, None, rng.randrange(200)]) for _ in range(num_rows)]
    return make_df(session, "id long, key int", enumerate(keys))


def names(session):
    return make_df(
        session, "key long, name string", [(k, f"n{k}") for k in [None, *range(100)]]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_native_join(cluster, how):
    salted_df = lookup_join(make_skewed_df(cluster), names(cluster), "key", how)
    native_df = make_skewed_df(cluster).join(names(cluster), "key", how)
    assert rows(salted_df) == rows(native_df.select(salted_df.columns))
    assert max_partition_fraction(salted_df) < 0.3 < max_partition_fraction(native_df)


def test_null_safe_lookup_matches_null_keys(cluster):
    joined_df = lookup_join(
        make_skewed_df(cluster), names(cluster), "key", null_safe=True
    )
    assert (
        joined_df.filter("name = 'nNone'").count()
        == make_skewed_df(cluster).filter("key IS NULL").count()
    )


def test_salting_distributes_duplicate_rows_across_partitions(cluster):
    duplicates_df = cluster.range(0, 4000, 1, 40).select((F.col("id") * 0).alias("key"))
    assert (
        max_partition_fraction(lookup_join(duplicates_df, names(cluster), "key")) < 0.4
    )


def test_lookup_join_broadcasts_only_small_tables(spark, cluster):
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(make_skewed_df(spark), names(spark), "key")
    )
    assert "Broadcast" not in physical_plan(
        lookup_join(make_skewed_df(cluster), names(cluster), "key")
    )


def test_hot_key_detection_flags_only_skewed_keys(cluster):
    assert not HotKeys.of(make_skewed_df(cluster), ["id"])
    hot_df = make_skewed_df(cluster).filter(
        HotKeys.of(make_skewed_df(cluster), ["key"]).is_hot()
    )
    assert rows(hot_df.select("key").distinct()) == [(None,), (0,)]


def test_repeated_lookup_does_not_reshuffle_cached_rows(cluster):
    skewed_df = make_skewed_df(cluster).withColumn("key", F.col("key").cast("long"))
    with RepeatedLookup(skewed_df, "key") as lookup:
        joined_df = lookup.join(names(cluster))
        plan_above_cache = physical_plan(joined_df).partition("InMemoryTableScan")[0]
        assert (
            "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
        )
        assert rows(joined_df) == rows(
            make_skewed_df(cluster).join(names(cluster), "key")
        )


def test_natural_lookup_join_requires_a_common_column(spark):
    with pytest.raises(ValueError, match="no column in common"):
        natural_lookup_join(spark.range(1), names(spark))


@pytest.mark.parametrize(
    ("values", "expected"),
    [([], [None, 1, 2]), ([1, 1], [2]), ([1, None], []), ([None], [])],
)
def test_not_in_follows_three_valued_logic(spark, values, expected):
    def to_df(items):
        return make_df(spark, "value long", [(item,) for item in items])

    assert rows(not_in(to_df([None, 1, 2]), "value", to_df(values))) == rows(
        to_df(expected)
    )


def test_tiled_join_handles_skew_on_both_sides(cluster):
    left = make_skewed_df(cluster, 300)
    right = make_skewed_df(cluster, 200).toDF("other_id", "key")
    tiled_df = tiled_join(left, right, "key", tile_rows=20)
    assert rows(tiled_df) == rows(left.join(right, "key"))
    assert max_partition_fraction(tiled_df) < 0.4


@pytest.mark.parametrize("with_blocks", [False, True])
def test_running_aggregates_match_window_functions(cluster, with_blocks):
    sparse_id = F.when(F.col("id") % 700 == 9, F.col("id"))
    aggregates = {"total": (F.sum, F.col("id")), "mark": (F.max, sparse_id)}
    block = F.floor(F.col("id") / 100) if with_blocks else None
    result_df = with_running_aggregates(
        make_skewed_df(cluster), aggregates, ["id"], ["key"], block
    )
    window = Window.partitionBy("key").orderBy("id")
    window_cols = {
        name: agg_fn(col).over(window) for name, (agg_fn, col) in aggregates.items()
    }
    assert rows(result_df) == rows(make_skewed_df(cluster).withColumns(window_cols))
    assert max_partition_fraction(result_df) < 0.6


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(cluster, partitions):
    keys_df = make_skewed_df(cluster).repartition(partitions, "id").select("key")
    numbered_df = with_row_number(keys_df, "number", ["key"]).select("number", "key")
    assert rows(numbered_df) == [
        (n, key) for n, (key,) in enumerate(rows(keys_df), start=1)
    ]


def test_cumulative_sum_supports_descending_order(cluster):
    sums_df = with_cumulative_sum(
        cluster.range(500), "total", F.col("id") * 2**30, [F.desc("id")]
    )
    assert rows(sums_df) == [(n, sum(range(n, 500)) * 2**30) for n in range(500)]


def test_materialize_uses_shared_dir_and_discard_deletes_only_scratch_tables(
    spark, tmp_path
):
    scratch_df = materialize(spark.range(3))
    assert all(
        shared_dir(spark).removeprefix("file:") in path
        for path in scratch_df.inputFiles()
    )
    spark.range(3).write.parquet(str(tmp_path / "kept"))
    external_df = spark.read.parquet(str(tmp_path / "kept"))
    discard(scratch_df, external_df)
    assert not any(files.exists(spark, path) for path in scratch_df.inputFiles())
    assert external_df.count() == 3
