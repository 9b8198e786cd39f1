"""Tests for query plan properties that determine performance on large tables."""

import re
from types import SimpleNamespace

import pytest

from lendlake.catalogue.jobs import books_by_genre
from lendlake.circulation.jobs import long_loans, most_borrowed, overdue_open_loans
from lendlake.estimates.sketches import genre_overlap
from lendlake.operators import bipartite
from lendlake.operators.hot_keys import HotKeys
from lendlake.operators.pruning import key_range_filter
from lendlake.session import shared_dir
from tests.support import make_df, max_partition_fraction, physical_plan, rows


def test_filters_are_pushed_down_to_scans(spark, sample_dir):
    plans = "".join(
        physical_plan(job(spark, sample_dir))
        for job in (books_by_genre, overdue_open_loans)
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plans))
    assert "GreaterThan(year_publication,2016)" in pushed_filters
    assert "EqualTo(genre_name," in pushed_filters
    assert "IsNull(return_date)" in pushed_filters


def test_most_borrowed_prunes_loan_columns_and_reuses_exchange(cluster, sample_dir):
    result = most_borrowed(cluster, sample_dir)
    result.collect()
    plan = physical_plan(result)
    loan_scans = re.findall(
        r"book_reader\.parquet.*?ReadSchema: (\S+)", plan, re.DOTALL
    )
    assert set(loan_scans) == {"struct<book_id:bigint>"}
    assert "ReusedExchange" in plan


@pytest.fixture
def hot_key_searches(monkeypatch) -> list:
    """Record the key columns of each hot key detection pass."""
    original_in_sample, calls = HotKeys.in_sample, []

    def spy(sample, *keys):
        calls.append([list(key) for key in keys])
        return original_in_sample(sample, *keys)

    monkeypatch.setattr(HotKeys, "in_sample", spy)
    return calls


def test_detects_hot_book_and_reader_keys_in_one_pass(
    cluster, small_dir, hot_key_searches
):
    long_loans(cluster, small_dir())
    assert hot_key_searches == [[["book_id"], ["reader_id"]]]


def test_graph_algorithms_detect_hot_keys_only_before_first_iteration(
    cluster, hot_key_searches
):
    chain = make_df(
        cluster, "first long, second long", [(n // 2, (n + 1) // 2) for n in range(6)]
    )
    assert rows(bipartite.k_core(chain, 2)) == []
    assert rows(bipartite.shortest_distances(chain, cluster.range(1))) == [
        (n, n) for n in range(4)
    ]
    assert len(hot_key_searches) == 2


def test_genre_pairs_are_distributed_across_partitions(cluster):
    ids = cluster.range(60).selectExpr(
        "id AS book_id", "id AS genre_id", "id % 2 AS reader_id"
    )
    pairs = genre_overlap(
        ids.drop("genre_id"), ids.drop("reader_id"), ids.select("genre_id")
    )
    assert rows(pairs.groupBy("shared_readers").count()) == [(0, 900), (1, 870)]
    assert max_partition_fraction(pairs) < 0.4


def test_key_range_filter_is_pushed_down_and_skips_gaps(spark, tmp_path):
    spark.range(-5000, 5000).write.parquet(str(tmp_path / "ids"))
    keys = make_df(spark, "id long", [(-4999,), (7,), (9,), (4000,)])
    filtered = spark.read.parquet(str(tmp_path / "ids")).filter(
        key_range_filter(keys, "id")
    )
    assert rows(filtered) == [(-4999,), (7,), (8,), (9,), (4000,)]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id", physical_plan(filtered)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared/"}
    )
    assert shared_dir(session) == "hdfs:/shared"
