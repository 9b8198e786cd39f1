"""Tests that jobs bound per-task input size even when the session has few partitions."""

import random
from datetime import date, timedelta

import pytest

from lendlake.circulation.jobs import monthly_genre_circulation
from lendlake.integrity import jobs as integrity
from lendlake.operators import sizing
from lendlake.registry import sql_definition
from lendlake.sources.jobs import export_sql_dump
from lendlake.sources.store import Store
from tests.support import (
    assert_matches_definition,
    measure_job,
    load,
    rows,
    run_sql,
    write_tables,
)

NUM_LOANS = 30_000


@pytest.fixture
def library(tmp_path, monkeypatch) -> str:
    """Write loans sized for about 20 tasks, with a hot reader ID, nulls, orphans and duplicates."""
    rng = random.Random(0)

    def generate_loan() -> tuple:
        day = date(2023, 1, 1) + timedelta(rng.randrange(60))
        reader_id = rng.choice([1, None, *rng.sample(range(3000), 18)])
        return (
            rng.randrange(3000),
            reader_id,
            day,
            rng.choice([None, day + timedelta(20), day]),
        )

    loans = [generate_loan() for _ in range(NUM_LOANS - 2000)]
    loans += [
        (book_id, reader_id, None, None)
        for book_id in range(10)
        for reader_id in range(5000, 5010)
    ]
    loans += loans[:400] + [(7, 7, date(2023, 1, 7), None)] * 1500
    tables = {
        "book_reader": [
            (loan_id, *loan)
            for loan_id, loan in enumerate(rng.sample(loans, NUM_LOANS))
        ],
        "book": [
            (book_id, "Title", book_id % 3 or None, None, 2020, 1)
            for book_id in range(2990)
        ],
        "reader": [(reader_id, "Name") for reader_id in range(2990)],
        "genre": [(1, "Tales"), (2, "Verse")],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    size_bytes = (tmp_path / "data" / "book_reader.parquet").stat().st_size
    monkeypatch.setattr(sizing, "TASK_BYTES", size_bytes // 20)
    return data_dir


def assert_correct_with_bounded_tasks(
    cluster, tmp_path, job, data_dir, *job_args
) -> None:
    """Check output and task size. With the session's five partitions, a task would read 20%."""

    def run_and_validate():
        assert_matches_definition(job(cluster, data_dir, *job_args), job, data_dir)
        return cluster.range(0)

    assert (
        measure_job(cluster, tmp_path, run_and_validate).most_rows_in_a_task
        < NUM_LOANS / 7
    )


def test_export_writes_only_sql_dump_and_altered_values(cluster, tmp_path, library):
    metrics = measure_job(cluster, tmp_path, lambda: export_sql_dump(cluster, library))
    id_pairs = [row[1:3] for row in metrics.result if row[0] == "book_reader"]
    assert id_pairs == [(loan_id + 1, loan_id) for loan_id in range(NUM_LOANS)]
    assert metrics.written_rows < 2.1 * len(metrics.result)


def test_monthly_circulation_has_bounded_task_size(cluster, tmp_path, library):
    assert_correct_with_bounded_tasks(
        cluster, tmp_path, monthly_genre_circulation, library
    )


def test_foreign_key_check_has_bounded_task_size(cluster, tmp_path, library):
    assert_correct_with_bounded_tasks(
        cluster, tmp_path, integrity.check_foreign_keys, library
    )


def measure_audit_peak_memory(session, work_dir, loans: int, readers: int) -> int:
    """Return peak task memory for the foreign key check, with every 1,000th reader missing."""
    reader_ids = [reader_id for reader_id in range(readers) if reader_id % 1000]
    tables = {
        "book_reader": [
            (n, n % 100 or None, n % readers, None, None) for n in range(loans)
        ],
        "book": [(book_id, "Title", None, None, 2020, 1) for book_id in range(99)],
        "reader": [
            (reader_id, "Name") for reader_id in [*reader_ids, *reader_ids[:10], None]
        ],
    }
    job = integrity.check_foreign_keys
    data_dir = write_tables(work_dir, tables)
    metrics = measure_job(session, work_dir, lambda: job(session, data_dir))
    assert metrics.result == rows(run_sql(data_dir, sql_definition(job)))
    return metrics.most_memory_in_a_task


def test_foreign_key_check_memory_is_bounded_as_loan_count_grows(cluster, tmp_path):
    baseline_peak = measure_audit_peak_memory(
        cluster, tmp_path / "few", loans=10_000, readers=2000
    )
    scaled_peak = measure_audit_peak_memory(
        cluster, tmp_path / "many", loans=500_000, readers=2000
    )
    assert scaled_peak < 1.2 * baseline_peak


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
def test_foreign_key_check_memory_is_bounded_as_reader_count_grows(
    spark, tmp_path, monkeypatch, broadcast_threshold
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    monkeypatch.setattr(sizing, "TASK_KEYS", 10_000)
    baseline_peak = measure_audit_peak_memory(
        session, tmp_path / "few", loans=5000, readers=80_000
    )
    scaled_peak = measure_audit_peak_memory(
        session, tmp_path / "many", loans=5000, readers=400_000
    )
    assert scaled_peak < 1.2 * baseline_peak


def test_loan_deduplication_has_bounded_task_size(cluster, tmp_path, library, out_dir):
    job = integrity.remove_repeated_loans
    assert_correct_with_bounded_tasks(cluster, tmp_path, job, library, out_dir)
    deduped_df, duplicates_df = map(
        Store(cluster, out_dir).read, ["book_reader", "repeated_loan"]
    )
    assert rows(deduped_df.union(duplicates_df.drop("kept_id"))) == load(
        library, "book_reader"
    )
