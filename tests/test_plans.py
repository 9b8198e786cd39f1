"""Tests for the pipeline entry points and the CLI."""

import pytest
from lendlake.circulation.jobs import long_loans
from lendlake.integrity.jobs import cascade_delete
from lendlake.plans import jobs
from lendlake.plans.tasks import read_section
from lendlake.registry import all_jobs
from lendlake.sources.store import Store
from tests.support import dump_lines, in_order, interrupted, rows

EXPECTED_SUMMARY = [
    (1, "long_loans", 2, 46),
    (2, "author_stockouts", 3, 2),
    (3, "most_borrowed", 2, 4),
    (4, "restock_add", 6, 36),
    (5, "stock_vs_mean", 4, 2),
]

# Synthetic SQL dump template.
BRANCH_SQL = """\
INSERT INTO author (author_name) VALUES
('Ada');
INSERT INTO reader (reader_name) VALUES
('Rae');
INSERT INTO genre (genre_name) VALUES
('{}'),
('{}');
INSERT INTO publisher (publisher_name) VALUES
('{}');
INSERT INTO book (title, genre_id, publisher_id, year_publication) VALUES
('Old', 1, 1, 2000),
('Alpha', 1, 1, 2001),
('Beta', 2, 1, 2002);"""


def test_run_resumed_after_each_commit_matches_uninterrupted_run(
    spark, small_dir, out_dir
):
    data_dir = small_dir()
    # The restock commits twice: once to stage the delivery and once to apply it.
    for commit_no in (1, 1, 1, 1, 2, 1):
        with interrupted(commit_no, after_publishing=True):
            jobs.run_all_tasks(spark, data_dir, out_dir)
    final_store = Store(spark, out_dir)
    assert rows(jobs.run_all_tasks(spark, data_dir, out_dir)) == EXPECTED_SUMMARY
    assert Store(spark, out_dir).version == final_store.version
    assert final_store.read("author_stockouts").columns == ["Автор", "Количество"]
    assert ("Beta", "novel", "North", "больше на 3.0") in rows(
        final_store.read("stock_vs_mean")
    )


def test_runs_only_selected_tasks(spark, small_dir, out_dir):
    summary = jobs.run_all_tasks(spark, small_dir(), out_dir, tasks=(5, 1))
    assert rows(summary) == [EXPECTED_SUMMARY[0], (5, "stock_vs_mean", 4, 1)]
    assert "book" not in Store(spark, out_dir)
    with pytest.raises(ValueError, match="choose among"):
        jobs.run_all_tasks(spark, small_dir(), out_dir, tasks=(6,))


def test_earlier_tasks_ignore_out_of_order_restock(spark, small_dir, store_for):
    data_dir = small_dir()
    job_args = (spark, data_dir, store_for(data_dir))
    jobs.run_all_tasks(*job_args, tasks=(4,))
    assert rows(jobs.run_all_tasks(*job_args, tasks=(2, 5))) == EXPECTED_SUMMARY[1::3]


def test_report_is_recomputed_when_upstream_table_changes(spark, small_dir, store_for):
    data_dir = small_dir(withdrawal=[(1, None, None, None, 2, None)])
    job_args = (spark, data_dir, store_for(data_dir))
    jobs.run_all_tasks(*job_args, tasks=(5,))
    assert rows(jobs.run_all_tasks(*job_args)) == EXPECTED_SUMMARY
    cascade_delete(*job_args)
    assert rows(jobs.run_all_tasks(*job_args, tasks=(1,))) == [(1, "long_loans", 1, 31)]


def test_published_sections_persist_across_interruptions_and_sessions(spark, small_dir):
    data_dir = small_dir()
    with interrupted(commit_no=6, after_publishing=True):
        jobs.publish_task_reports(spark, data_dir, data_dir)
    report_lines = jobs.publish_task_reports(spark, data_dir, data_dir)
    books = report_lines.filter("book_id IS NOT NULL")
    stock = rows(books.select("section", "line_no", "available_numbers"))
    assert [row[2] for row in stock] == [2, 2, 3, 6, 15, 4, 5] + [0, 1, 3, 6, 15]

    store = Store(spark.newSession(), data_dir)
    assert store.read("stock_vs_mean_by_title").columns[-1] == "Отклонение"
    assert rows(read_section(store, "long_loans").drop("section")) == [
        (1, "Alpha", "Sam", 15.0),
        (2, "Gamma", "Rae", 31.0),
    ]


def test_multi_file_report_preserves_row_order(cluster, sample_dir, out_dir):
    session = cluster.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "700")
    jobs.run_all_tasks(session, sample_dir, out_dir, tasks=(1,))
    store = Store(cluster, out_dir)
    assert len(store.read("long_loans").inputFiles()) > 16
    expected = enumerate(in_order(long_loans(session, sample_dir)), start=1)
    saved_df = read_section(store, "long_loans").drop("section")
    assert rows(saved_df) == [(line_no, *row) for line_no, row in expected]


def test_search_joins_within_each_branch_and_restart_skips_load(
    spark, small_dir, out_dir
):
    lines = dump_lines(1, BRANCH_SQL.format("novel", "poetry", "North"))
    lines += dump_lines(2, BRANCH_SQL.format("poetry", "novel", "South"))
    job_args = (spark, small_dir(dump_line=lines), out_dir, "novel", "poetry", 2000)
    with interrupted(commit_no=2):
        jobs.load_and_search(*job_args)
    assert jobs.load_and_search(*job_args).count() == 4

    store = Store(spark, out_dir)
    assert store.version == 2
    assert rows(store.read("author_listing")) == [(1, 1, "Ada"), (2, 1, "Ada")]
    assert rows(store.read("reader_listing")) == [(1, 1, "Rae"), (2, 1, "Rae")]
    assert rows(store.read("first_search")) == [
        ("Alpha", "North", 2001),
        ("Beta", "South", 2002),
    ]
    assert rows(store.read("second_search")) == [
        ("Alpha", "South", 2001),
        ("Beta", "North", 2002),
    ]
    assert store.read("second_search").columns == ["Название", "Издательство", "Год"]
