"""Tests that streams match batch results across arrival order, batching, restarts, compaction."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from lendlake.operators import lineage
from lendlake.sources.jobs import load_tables
from lendlake.sources.store import Store
from lendlake.streaming import deliveries, desk, jobs, runtime
from tests.small_library import TABLES
from tests.support import append_file, make_df, rows

SOURCES = {
    jobs.stream_long_loans: "book_reader",
    jobs.stream_most_borrowed: "book_reader",
    jobs.stream_restock: "new_book",
    jobs.stream_feed_intake: "loan_feed",
    jobs.stream_open_loans: "loan_feed",
    jobs.stream_hourly_desk_activity: "loan_feed",
    jobs.stream_borrow_return_match: "loan_feed",
    jobs.stream_reader_visits: "loan_feed",
}
START_TIME = datetime(2025, 1, 1)


def message(
    message_id: int,
    elapsed: timedelta,
    loan: int | None = 1,
    returned: str | None = None,
):
    """Build a synthetic loan feed message timestamped ``elapsed`` after ``START_TIME``."""
    return (
        message_id,
        START_TIME.replace(tzinfo=timezone.utc) + elapsed,
        loan,
        1,
        1,
        "2025-01-01",
        returned,
    )


def test_tables_are_initialized_before_first_batch(spark, small_dir, out_dir):
    data_dir = small_dir(new_book=None)
    initial_stock_df = jobs.stream_restock(spark, data_dir, out_dir)
    assert rows(initial_stock_df) == [(book[0], book[-1], 0) for book in TABLES["book"]]

    append_file(data_dir, "new_book", TABLES["new_book"] * 2)
    assert rows(jobs.stream_restock(spark, data_dir, out_dir))[0] == (1, 4, 2)
    unmatched_df = deliveries.UNMATCHED_LINES.read(Store(spark, out_dir))
    assert rows(unmatched_df) == TABLES["new_book"][2:] * 2


def test_micro_batches_clean_up_scratch_tables(spark, small_dir, tmp_path, monkeypatch):
    shared_path = tmp_path / "shared folder"
    monkeypatch.setattr(lineage, "shared_dir", lambda _: str(shared_path))
    assert jobs.stream_long_loans(spark, small_dir()).count() == 2
    assert not any((shared_path / "lendlake-scratch").iterdir())


def test_quarantine_preserves_raw_values(spark, small_dir, out_dir):
    raw_dates = ["2025-01-02 10:00", "soon"]
    feed = [
        message(i, timedelta(), returned=raw_date)
        for i, raw_date in enumerate(raw_dates)
    ]
    jobs.stream_feed_intake(spark, small_dir(loan_feed=feed), out_dir)
    store = Store(spark, out_dir)
    assert str(desk.ACCEPTED.read(store).first().return_date) == "2025-01-02"
    quarantined_df = desk.QUARANTINED.read(store)
    assert rows(quarantined_df.select("return_date", "status")) == [
        ("soon", "bad_date")
    ]


def test_loan_becomes_overdue_on_timeout_until_late_return_arrives(
    spark, small_dir, out_dir
):
    data_dir = small_dir(loan_feed=None)
    deadline = timedelta(days=14)
    before_deadline = deadline - timedelta(microseconds=1)
    steps = [
        (
            [message(1, timedelta(hours=23)), message(2, before_deadline, loan=None)],
            "pending",
        ),
        ([message(3, deadline, loan=None)], "overdue"),
        ([message(4, before_deadline, returned="")], "returned"),
    ]
    for messages, expected_status in steps:
        append_file(data_dir, "loan_feed", messages)
        status_df = jobs.stream_borrow_return_match(spark, data_dir, out_dir)
        assert rows(status_df.select("status")) == [(expected_status,)]


def test_late_message_merges_two_visit_sessions(spark, small_dir, out_dir):
    data_dir = small_dir(loan_feed=None)
    hour = timedelta(hours=1)
    append_file(
        data_dir, "loan_feed", [message(1, timedelta()), message(2, hour, returned="")]
    )
    assert jobs.stream_reader_visits(spark, data_dir, out_dir).count() == 2
    append_file(data_dir, "loan_feed", [message(3, hour / 2), message(1, timedelta())])
    visits_df = jobs.stream_reader_visits(spark, data_dir, out_dir)
    assert rows(visits_df) == [(1, START_TIME, START_TIME + hour, 3, 1)]


def test_compaction_bounds_directory_count_and_skips_large_directory(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(runtime, "COMPACT_FROM_FOLDERS", 3)
    store = Store(spark, out_dir)
    table = runtime.LiveTable("state", key=("id",))
    initial_df = spark.range(20_000).selectExpr("id", "id AS value")
    store.commit({"state": table.updated(store, initial_df)})
    large_dir = store.folders("state")[0]
    for value in (1, 2, 3, 4, None):
        update_df = make_df(spark, "id long, value long", [(7, value)])
        store.commit({"state": table.updated(store, update_df)})
        assert (
            store.folders("state")[0] == large_dir and len(store.folders("state")) <= 3
        )
    assert rows(table.read(store).filter("id IN (7, 8)")) == [(7, None), (8, 8)]


def test_loan_streams_reject_store_managed_source_table(spark, small_dir):
    data_dir = small_dir()
    load_tables(spark, data_dir, data_dir)
    for job in (jobs.stream_long_loans, jobs.stream_most_borrowed):
        with pytest.raises(ValueError, match="held by the store"):
            job(spark, data_dir)


def test_reloading_tables_resets_stream_state(spark, small_dir, out_dir):
    data_dir = small_dir()
    first_result = rows(jobs.stream_restock(spark, data_dir, out_dir))
    load_tables(spark, data_dir, out_dir)
    assert rows(jobs.stream_restock(spark, data_dir, out_dir)) == first_result


def test_deduplication_state_is_keyed_by_message_id_only(spark, small_dir, out_dir):
    jobs.stream_feed_intake(
        spark, small_dir(loan_feed=[message(7, timedelta())] * 3), out_dir
    )
    state_df = spark.read.format("statestore").load(f"{out_dir}/checkpoints/0/intake")
    assert rows(state_df.select("key.*")) == [(7,)]
