"""Streaming jobs that process all available data in a data folder and then stop.

When rerun with the same ``out_dir``, a job resumes from its checkpoint and reads only new files.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import LOAN_LIMIT_DAYS
from lendlake.sources.store import open_store
from lendlake.sources.tables import read_table, read_tables
from lendlake.streaming import deliveries, desk, loans, returns, visits
from lendlake.streaming.runtime import run_available_now, read_stream


def stream_long_loans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int = LOAN_LIMIT_DAYS,
) -> DataFrame:
    """Report long loans as their records arrive."""
    store = open_store(spark, out_dir)
    stream = read_stream(spark, data_dir, "book_reader")
    book, reader = read_tables(spark, data_dir, "book", "reader")
    writer = loans.report_long_loans(stream, book, reader, store, limit)
    return loans.LONG_LOANS.read(run_available_now(writer, store))


def stream_most_borrowed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running loan counts per book and flag the most borrowed books."""
    store = open_store(spark, out_dir)
    stream = read_stream(spark, data_dir, "book_reader")
    return loans.current_loan_counts(
        run_available_now(loans.count_loans(stream, store), store)
    )


def stream_restock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add delivered copies to the stock, applying each delivery line exactly once."""
    store = open_store(spark, out_dir)
    lines = read_stream(spark, data_dir, "new_book")
    writer = deliveries.add_deliveries(
        lines, read_table(spark, data_dir, "book"), store
    )
    return deliveries.current_stock(run_available_now(writer, store))


def stream_feed_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and ingest desk messages, parsing valid ones and quarantining the rest."""
    store = open_store(spark, out_dir)
    feed = read_stream(spark, data_dir, "loan_feed")
    writer = desk.ingest_messages(
        feed, *read_tables(spark, data_dir, "book", "reader"), store
    )
    return desk.intake_log(run_available_now(writer, store))


def stream_open_loans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track open loans per reader, accounting for corrections and late messages."""
    store = open_store(spark, out_dir)
    feed = read_stream(spark, data_dir, "loan_feed")
    writer = desk.track_loans(feed, read_table(spark, data_dir, "book_reader"), store)
    return desk.open_loans_by_reader(run_available_now(writer, store))


def stream_hourly_desk_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count lending and return events by genre and event hour."""
    store = open_store(spark, out_dir)
    feed = read_stream(spark, data_dir, "loan_feed")
    writer = desk.count_hourly(feed, read_table(spark, data_dir, "book"), store)
    return desk.HOURLY_ACTIVITY.read(run_available_now(writer, store))


def stream_borrow_return_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int = LOAN_LIMIT_DAYS,
) -> DataFrame:
    """Match lending events to returns and flag overdue loans."""
    store = open_store(spark, out_dir)
    feed = read_stream(spark, data_dir, "loan_feed")
    return returns.STATUSES.read(
        run_available_now(returns.match_returns(feed, store, limit), store)
    )


def stream_reader_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each reader's desk messages into visits, split at gaps over ``gap_minutes``."""
    store = open_store(spark, out_dir)
    feed = read_stream(spark, data_dir, "loan_feed")
    writer = visits.track_visits(feed, store, timedelta(minutes=gap_minutes))
    return visits.current_visits(run_available_now(writer, store))
