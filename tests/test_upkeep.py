"""Tests for store state after deletes, merges and archiving, including interruptions and reruns."""

from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendlake.circulation import jobs as circulation
from lendlake.circulation.history import loans_as_of
from lendlake.integrity import audits, deletion, duplicates
from lendlake.integrity import jobs as integrity
from lendlake.plans.jobs import run_loan_upkeep
from lendlake.schema import SCHEMAS, STORED_TABLES
from lendlake.sources.jobs import load_tables
from lendlake.sources.store import Store
from lendlake.sources.tables import ChangedInputError, read_library, read_table
from tests.messy_library import generate_messy_library
from tests.small_library import TABLES
from tests.support import append_file, arrow_table, interrupted, rows


def test_cascade_removes_exactly_what_it_logs_and_leaves_no_new_orphans(
    spark, small_dir, out_dir
):
    tables = generate_messy_library(seed=4)
    data_dir = small_dir(**tables)
    with interrupted(commit_no=1):
        integrity.cascade_delete(spark, data_dir, out_dir)
    assert Store(spark, out_dir).version == 0

    deleted = {
        row[:2] for row in rows(integrity.cascade_delete(spark, data_dir, out_dir))
    }
    saved = {name: Store(spark, out_dir).read(name) for name in STORED_TABLES}
    assert {"book", "book_author", "book_reader"} <= {name for name, _ in deleted}
    for name, table in saved.items():
        assert rows(table) == rows(
            row for row in tables[name] if (name, row[0]) not in deleted
        )
    orphans_before = rows(
        audits.find_foreign_key_violations(read_library(spark, data_dir))
    )
    assert set(rows(audits.find_foreign_key_violations(saved))) <= set(orphans_before)
    assert deletion.cascade_delete(
        saved, read_table(spark, data_dir, "withdrawal")
    ).log.isEmpty()


def test_edition_merge_consolidates_stock_and_remaps_foreign_keys(
    spark, small_dir, out_dir
):
    books = [
        (1, "Ёж", 1, 1, 2016, None),
        (3, " ёж ", 2, 1, 2016, 4),
        (4, "Ёж", 1, None, 2016, 1),
    ]
    integrity.merge_duplicate_editions(spark, small_dir(book=books), out_dir)
    store = Store(spark, out_dir)
    assert rows(store.read("book")) == [(1, "Ёж", 1, 1, 2016, 4), books[2]]
    assert rows(store.read("book_id_mapping")) == [(1, 1), (3, 1), (4, 4)]
    for name in ("book_author", "book_reader"):
        remapped = [
            (key, 1 if book == 3 else book, *rest) for key, book, *rest in TABLES[name]
        ]
        assert rows(store.read(name)) == remapped


def test_removed_duplicates_reference_matching_retained_loan(
    cluster, small_dir, out_dir
):
    loans = generate_messy_library(seed=4)["book_reader"]
    deduplicated = integrity.remove_repeated_loans(
        cluster, small_dir(book_reader=loans), out_dir
    )
    removed = rows(Store(cluster, out_dir).read("repeated_loan"))
    values_by_id = {row[0]: row[1:5] for row in rows(deduplicated)}
    assert rows(row[:5] for row in rows(deduplicated) + removed) == rows(loans)
    assert removed and all(
        values_by_id[row[5]] == row[1:5] and row[5] < row[0] for row in removed
    )
    assert duplicates.deduplicate_loans(deduplicated).count() == len(values_by_id)


def message(
    message_id: int, day: int, loan: int | None, book_id: int, returned: str | None
) -> tuple:
    """Build a loan feed message timestamped on the given day of January 2025."""
    event_time = datetime(2025, 1, day, tzinfo=timezone.utc)
    return (message_id, event_time, loan, book_id, 1, "2024-03-01", returned)


FIRST_FEED = [
    message(1, 5, 3, 3, "2025-01-05"),
    message(2, 5, None, 1, None),
    message(3, 6, 9, 2, None),
]
# Message 4 arrives late: it predates message 1 and must not reopen the loan.
SECOND_FEED = [message(4, 2, 3, 5, None), message(5, 7, 9, 4, None)]


def test_late_arriving_message_does_not_overwrite_newer_state(
    spark, small_dir, out_dir
):
    first_dir = small_dir(loan_feed=FIRST_FEED)
    second_dir = small_dir(loan_feed=SECOND_FEED)
    with interrupted(commit_no=1):
        circulation.merge_loan_feed(spark, first_dir, out_dir)
    for data_dir in (first_dir, second_dir, first_dir):
        merged = circulation.merge_loan_feed(spark, data_dir, out_dir)
    assert set(rows(merged)) - set(TABLES["book_reader"]) == {
        (3, 3, 1, date(2024, 3, 1), date(2025, 1, 5)),
        (9, 4, 1, date(2024, 3, 1), None),
    }
    assert rows(
        Store(spark, out_dir).read("message_without_loan").select("message_id")
    ) == [(2,)]


@pytest.mark.parametrize("merged_in_between", [False, True])
def test_loan_counts_refresh_across_successive_feeds(
    spark, small_dir, merged_in_between
):
    library_dir = small_dir(loan_feed=FIRST_FEED)
    with interrupted(commit_no=2):
        circulation.refresh_loan_counts(spark, library_dir, library_dir)
    stored = Store(spark, library_dir).read("loan_count")
    assert rows(stored) == [(1, 2, 2, 0), (3, 2, 2, 1), (4, 1, 1, 0)]
    circulation.refresh_loan_counts(spark, library_dir, library_dir)

    pq.write_table(
        arrow_table(SCHEMAS["loan_feed"], SECOND_FEED),
        f"{library_dir}/loan_feed.parquet",
    )
    if merged_in_between:
        circulation.merge_loan_feed(spark, library_dir, library_dir)
    for _ in range(2):
        counts = circulation.refresh_loan_counts(spark, library_dir, library_dir)
    current = counts.filter("loans > 0").drop("loans_before")
    assert rows(current) == [(1, 2, 0), (3, 2, 0), (4, 2, 1)]
    assert Store(spark, library_dir).version == (5 if merged_in_between else 3)


def test_archive_is_partitioned_by_month_and_stores_each_loan_once(
    spark, small_dir, out_dir
):
    data_dir = small_dir()
    with interrupted(commit_no=1):
        circulation.archive_returned_loans(spark, data_dir, out_dir, date(2024, 3, 2))
    for cutoff in (date(2024, 3, 2), date(2024, 3, 2), date(2024, 3, 5)):
        summary = circulation.archive_returned_loans(spark, data_dir, out_dir, cutoff)
    assert rows(summary) == [
        ("2024-01", 1, 5, 5),
        ("2024-03", 2, 1, 4),
        ("live", 2, 2, 3),
    ]
    first_run_dir = Path(Store(spark, out_dir).folders("archived_loan")[0])
    partitions = sorted(path.name for path in first_run_dir.iterdir() if path.is_dir())
    assert partitions == ["return_month=2024-01", "return_month=2024-03"]


def test_source_loan_changes_are_counted_or_rejected(spark, small_dir, out_dir):
    data_dir = small_dir(book_reader=None, loan_feed=FIRST_FEED)
    job_args = (spark, data_dir, out_dir)
    append_file(data_dir, "book_reader", TABLES["book_reader"])
    circulation.refresh_loan_counts(*job_args)
    append_file(data_dir, "book_reader", [(6, 4, 1, None, None)])
    counts = circulation.refresh_loan_counts(*job_args)
    assert rows(counts) == [(1, 2, 2, 0), (2, 0, 1, 1), (3, 2, 2, 0), (4, 2, 2, 1)]

    circulation.archive_returned_loans(*job_args, date(2024, 3, 2))
    append_file(data_dir, "book_reader", [(7, 4, 1, None, None)])
    with pytest.raises(ChangedInputError):
        circulation.archive_returned_loans(*job_args, date(2024, 3, 2))
    load_tables(*job_args)
    summary = circulation.archive_returned_loans(*job_args, date(2024, 3, 2))
    assert rows(summary) == [
        ("2024-01", 1, 5, 5),
        ("2024-03", 1, 4, 4),
        ("live", 5, 1, 7),
    ]


class ReferenceLibrary:
    """In-memory reference model of the small library's expected loan state after each job."""

    def __init__(self):
        self.live = {loan[0]: loan for loan in TABLES["book_reader"]}
        self.archived, self.latest = {}, {}

    def merge(self, messages: list[tuple]) -> None:
        for message_id, event_time, loan, book, reader, *dates in messages:
            if loan and (
                loan not in self.latest or (event_time, message_id) > self.latest[loan]
            ):
                self.latest[loan] = (event_time, message_id)
                self.live[loan] = (
                    loan,
                    book,
                    reader,
                    *(d and date.fromisoformat(d) for d in dates),
                )
                self.archived.pop(loan, None)

    def take_out(self, predicate) -> dict:
        return {
            key: self.live.pop(key)
            for key, loan in list(self.live.items())
            if predicate(loan)
        }


def test_upkeep_jobs_match_reference_model_after_each_step(spark, small_dir, store_for):
    data_dir = small_dir(loan_feed=None, withdrawal=[(1, None, None, None, None, 2)])
    job_args = (spark, data_dir, store_for(data_dir))
    model, cutoff = ReferenceLibrary(), date(2024, 3, 5)

    def run_and_verify(job, *extra_args):
        result = job(*job_args, *extra_args)
        store = Store(spark, store_for(data_dir))
        assert rows(store.read("book_reader")) == rows(model.live.values())
        archived = rows(store.read("archived_loan")) if "archived_loan" in store else []
        assert [row[:5] for row in archived] == rows(model.archived.values())
        return result

    def merge_and_verify(messages):
        append_file(data_dir, "loan_feed", messages)
        model.merge(messages)
        run_and_verify(circulation.merge_loan_feed)

    run_and_verify(load_tables)
    merge_and_verify(FIRST_FEED)
    model.take_out(lambda loan: loan[1] == 2)
    run_and_verify(integrity.cascade_delete)
    model.archived = model.take_out(lambda loan: loan[4] and loan[4] < cutoff)
    run_and_verify(circulation.archive_returned_loans, cutoff)
    # Replayed messages must not restore deleted loan 9, but a new one reopens archived loan 4.
    later_feed = [*FIRST_FEED, message(6, 8, 10, 1, None), message(7, 8, 4, 3, None)]
    merge_and_verify(later_feed)
    assert 9 not in model.live and list(model.archived) == [1, 5]
    counts = run_and_verify(circulation.refresh_loan_counts).select("book_id", "loans")
    assert dict(rows(counts)) == Counter(loan[1] for loan in model.live.values())

    model = ReferenceLibrary()
    run_and_verify(load_tables)
    model.merge(later_feed)
    run_and_verify(circulation.merge_loan_feed)


def test_reopened_loans_are_removed_from_multi_run_archive(spark, small_dir, tmp_path):
    data_dir = small_dir(loan_feed=None)
    job_args = (spark, data_dir, str(tmp_path / "a store"))
    for cutoff in (date(2024, 3, 2), date(2024, 4, 1)):
        circulation.archive_returned_loans(*job_args, cutoff)
    for loan in (1, 5, 1):
        append_file(data_dir, "loan_feed", [message(loan, 1, loan, 1, None)])
        circulation.merge_loan_feed(*job_args)
    summary = circulation.archive_returned_loans(*job_args, cutoff)
    assert rows(summary) == [("2024-03", 2, 2, 4), ("live", 3, 1, 5)]


def test_small_feed_rewrites_only_affected_files(cluster, small_dir, out_dir):
    loans = [(loan, 1, 1, None, None) for loan in range(1000)]
    data_dir = small_dir(book_reader=loans, loan_feed=None)
    append_file(
        data_dir,
        "loan_feed",
        [message(loan, 1, loan, 2, None) for loan in range(0, 1000, 5)],
    )
    circulation.merge_loan_feed(cluster, data_dir, out_dir)
    before = Store(cluster, out_dir)
    append_file(
        data_dir, "loan_feed", [message(loan, 2, loan, 3, None) for loan in (995, 1001)]
    )
    merged = circulation.merge_loan_feed(cluster, data_dir, out_dir)
    assert rows(merged.groupBy("book_id").count()) == [(1, 800), (2, 199), (3, 2)]
    for name in ("book_reader", "merged_message"):
        old_files, new_files = (
            set(store.read(name).inputFiles())
            for store in (before, Store(cluster, out_dir))
        )
        assert len(old_files) == 5 and len(old_files - new_files) == 1


def test_upkeep_resumed_after_each_stage_matches_uninterrupted_run(spark, small_dir):
    feed = [*FIRST_FEED, message(6, 20, 4, 3, "2024-03-02")]
    library_dir = small_dir(loan_feed=feed, withdrawal=[(1, None, None, None, None, 1)])
    job_args = (spark, library_dir, library_dir, date(2025, 1, 20))
    for _ in range(6):
        with interrupted(commit_no=1, after_publishing=True):
            run_loan_upkeep(*job_args)
    result = run_loan_upkeep(*job_args).select(
        "book_reader_id", "destination", "live_book_loans"
    )
    assert rows(result) == [
        (3, "2025-01", 1),
        (4, "live", 1),
        (5, "2024-01", 0),
        (9, "live", 1),
    ]
    assert Store(spark, library_dir).version == 6


def test_loan_history_supports_point_in_time_queries(spark, small_dir):
    unchanged = message(6, 8, 9, 4, None)
    tied = message(0, 7, 9, 1, None)
    data_dir = small_dir(loan_feed=[*FIRST_FEED, *SECOND_FEED, unchanged, tied])
    history = circulation.loan_state_history(spark, data_dir)
    versions = history.filter("book_reader_id = 9").select(
        "version_no", "book_id", "valid_to"
    )
    assert rows(versions) == [(1, 2, datetime(2025, 1, 7)), (2, 4, None)]

    def get_snapshot(day: int) -> list[tuple]:
        return rows(loans_as_of(history, datetime(2025, 1, day, tzinfo=timezone.utc)))

    assert get_snapshot(1) == TABLES["book_reader"] and get_snapshot(2)[2][:2] == (3, 5)
    assert get_snapshot(31) == rows(circulation.merge_loan_feed(spark, data_dir))
