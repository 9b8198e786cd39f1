"""Tests for restock merge rules, auxiliary tables and exactly-once processing of deliveries."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendlake.restocking import delivery, jobs, restock, rules
from lendlake.sources.jobs import load_tables
from lendlake.sources.store import Store
from tests.small_library import TABLES
from tests.support import append_file, make_df, interrupted, rows

UNMATCHED_DELIVERY_LINE = ("Zeta", "Nobody", 2020, 1)


def stock(catalogue_df) -> list[int]:
    return [row[-1] for row in rows(catalogue_df)]


@pytest.mark.parametrize(
    ("job", "expected_stock", "new_titles"),
    [
        (jobs.restock_add, [2, 1, 7, 6, 15, 5], ["Omega"]),
        (jobs.restock_by_edition, [2, 1, 3, 6, 15, 4, 5], ["Beta", "Omega"]),
        (jobs.restock_overwrite, [2, 2, 3, 6, 15, 4, 5], ["Beta", "Omega"]),
    ],
)
def test_each_rule_persists_its_output(
    spark, small_dir, out_dir, job, expected_stock, new_titles
):
    lines = [UNMATCHED_DELIVERY_LINE, *TABLES["new_book"]]
    assert stock(job(spark, small_dir(new_book=lines), out_dir)) == expected_stock
    store = Store(spark, out_dir)
    added = [row[:4] for row in rows(store.read("added_book"))]
    assert added == [
        (book_id, title, None, 2) for book_id, title in enumerate(new_titles, start=6)
    ]
    assert rows(store.read("rejected_line")) == [UNMATCHED_DELIVERY_LINE]
    assert rows(store.read("new_book")) == rows(lines)


@pytest.mark.parametrize(
    ("commit_no", "after_publishing"), [(1, True), (2, False), (2, True)]
)
def test_retry_applies_a_delivery_once(
    spark, small_dir, out_dir, commit_no, after_publishing
):
    data_dir = small_dir()
    with interrupted(commit_no, after_publishing):
        jobs.restock_add(spark, data_dir, out_dir)
    assert stock(jobs.restock_add(spark, data_dir, out_dir)) == [2, 1, 7, 6, 15, 5]


def test_next_delivery_merges_into_committed_catalogue(spark, small_dir, out_dir):
    first_df = jobs.restock_add(spark, small_dir(), out_dir)
    audit_df = jobs.restock_before_after(spark, small_dir(), out_dir)
    assert stock(Store(spark, out_dir).read("book")) == [4, 1, 11, 6, 15, 10]
    assert stock(first_df) == [2, 1, 7, 6, 15, 5]
    assert rows(audit_df.groupBy("phase").sum("available_numbers")) == [
        ("after", 47),
        ("before", 36),
    ]


def test_each_delivery_file_is_applied_exactly_once(spark, small_dir, store_for):
    data_dir = small_dir(new_book=None)
    job_args = (spark, data_dir, store_for(data_dir))
    append_file(data_dir, "new_book", TABLES["new_book"])
    jobs.restock_add(*job_args)
    Path(data_dir, "new_book.parquet", "_SUCCESS").touch()
    assert stock(jobs.restock_add(*job_args)) == [2, 1, 7, 6, 15, 5]
    totals = (
        jobs.restock_before_after(*job_args).groupBy("phase").sum("available_numbers")
    )
    assert rows(totals) == [("after", 36), ("before", 25)]

    append_file(data_dir, "new_book", [("Gamma", "South", 2020, 100)])
    for _ in range(2):
        assert stock(jobs.restock_add(*job_args)) == [2, 1, 7, 106, 15, 5]


def test_deliveries_are_deduplicated_by_id_across_directories(
    spark, small_dir, out_dir
):
    for delivery_id, expected in (("May", 2), ("May", 2), ("June", 4)):
        assert (
            stock(
                jobs.restock_add(spark, small_dir(), out_dir, delivery_id=delivery_id)
            )[0]
            == expected
        )


def test_conflicting_rule_is_rejected_until_tables_are_reloaded(
    spark, small_dir, store_for
):
    data_dir = small_dir()
    job_args = (spark, data_dir, store_for(data_dir))
    jobs.restock_add(*job_args)
    for conflicting_job in (jobs.restock_overwrite, jobs.append_returning_ids):
        with pytest.raises(restock.OtherRuleError):
            conflicting_job(*job_args)

    load_tables(*job_args)
    assert "added_book" not in Store(spark, store_for(data_dir))
    jobs.restock_overwrite(*job_args)
    assert stock(Store(spark, store_for(data_dir)).read("book")) == [
        2,
        2,
        3,
        6,
        15,
        4,
        5,
    ]


def test_strict_restock_fails_before_anything_is_written(spark, small_dir, tmp_path):
    with pytest.raises(restock.UnknownPublisherError, match="Nobody"):
        jobs.restock_overwrite(
            spark,
            small_dir(new_book=[UNMATCHED_DELIVERY_LINE]),
            str(tmp_path),
            strict=True,
        )
    assert not any(tmp_path.iterdir())
    assert (
        jobs.restock_overwrite(spark, small_dir(), str(tmp_path), strict=True).count()
        == 7
    )


def test_append_keeps_existing_books_and_returns_the_same_ids_on_retry(
    spark, small_dir, out_dir
):
    data_dir = small_dir()
    for _ in range(2):
        added = rows(jobs.append_returning_ids(spark, data_dir, out_dir))
        assert [row[:2] for row in added] == [(6, "Alpha"), (7, "Beta"), (8, "Omega")]
        assert rows(Store(spark, out_dir).read("book")) == TABLES["book"] + added


def test_ids_start_at_one_in_an_empty_catalogue(spark, small_dir):
    assert [row[0] for row in rows(jobs.restock_add(spark, small_dir(book=[])))] == [
        1,
        2,
        3,
    ]


def test_staging_overwrites_the_previous_delivery(spark, small_dir, out_dir):
    for lines in (
        TABLES["new_book"],
        [UNMATCHED_DELIVERY_LINE, UNMATCHED_DELIVERY_LINE, (None, "", None, 0)],
        [],
    ):
        assert rows(
            jobs.stage_delivery(spark, small_dir(new_book=lines), out_dir)
        ) == rows(lines)


delivery_lines = st.lists(
    st.tuples(
        st.sampled_from(["Alpha", "Beta", "Gamma", "Omega", None]),
        st.sampled_from(["North", "South", "Nobody", None]),
        st.sampled_from([2016, 2018, 2020, None]),
        st.none() | st.integers(-3, 9),
    ),
    min_size=4,
    max_size=12,
)


@given(lines=delivery_lines)
def test_every_line_is_either_known_or_new(spark, lines):
    tables = [make_df(spark, name, TABLES[name]) for name in ("book", "publisher")]
    known = set(rows(delivery.known_lines(make_df(spark, "new_book", lines), *tables)))
    new = set(rows(delivery.new_lines(make_df(spark, "new_book", lines), *tables)))
    assert known | new == set(lines) and not known & new


@given(
    lines=delivery_lines,
    rule=st.sampled_from([rules.add_by_edition, rules.overwrite_by_title]),
)
def test_restock_updates_only_stock_and_is_independent_of_partitioning(
    spark, lines, rule
):
    book, publisher = (
        make_df(spark, name, TABLES[name]) for name in ("book", "publisher")
    )
    coalesced_df = make_df(spark, "new_book", lines).coalesce(1)
    repartitioned_df = make_df(spark, "new_book", lines[::-1]).repartition(5)
    first, second = (
        rows(restock.restock(book, delivery_df, publisher, rule).catalogue)
        for delivery_df in (coalesced_df, repartitioned_df)
    )
    assert first == second
    assert [row[:-1] for row in first[:5]] == [row[:-1] for row in TABLES["book"]]
    assert [row[0] for row in first] == list(range(1, len(first) + 1))
