"""Loan report and maintenance jobs that read their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.circulation import (
    archive,
    feed,
    history,
    loans,
    popularity,
    readers,
    timelines,
)
from lendlake.defaults import LOAN_LIMIT_DAYS, YEAR_END, YEAR_START
from lendlake.sources.batches import Batch
from lendlake.sources.store import open_store
from lendlake.sources.tables import read_table, read_tables


def long_loans(
    spark: SparkSession, data_dir: str, limit: int = LOAN_LIMIT_DAYS
) -> DataFrame:
    """List returned loans that exceeded the loan limit, with their book and reader."""
    return loans.long_loans(
        *read_tables(spark, data_dir, "book_reader", "book", "reader"), limit
    )


def overdue_open_loans(
    spark: SparkSession,
    data_dir: str,
    report_day: date = YEAR_END,
    limit: int = LOAN_LIMIT_DAYS,
) -> DataFrame:
    """List open loans that have exceeded the loan limit."""
    tables = read_tables(spark, data_dir, "book_reader", "book", "reader")
    return loans.overdue_open_loans(*tables, report_day, limit)


def overlapping_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loans that started while the reader already held a copy of the same book."""
    return loans.overlapping_loans(read_table(spark, data_dir, "book_reader"))


def most_borrowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the editions tied for the most loans."""
    tables = read_tables(spark, data_dir, "book_reader", "book", "publisher")
    return popularity.most_borrowed(*tables)


def most_borrowed_by_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most borrowed editions per genre and year."""
    tables = read_tables(spark, data_dir, "book_reader", "book", "genre")
    return popularity.most_borrowed_by_genre_year(*tables)


def author_loan_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by loan count, and count their distinct readers."""
    tables = read_tables(
        spark, data_dir, "author", "book_author", "book", "book_reader"
    )
    return popularity.author_loan_ranking(*tables)


def reader_loan_summary(
    spark: SparkSession, data_dir: str, limit: int = LOAN_LIMIT_DAYS
) -> DataFrame:
    """Summarize each reader's loan counts, loan duration and top genre."""
    tables = read_tables(spark, data_dir, "reader", "book_reader", "book", "genre")
    return readers.reader_loan_summary(*tables, limit)


def reader_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new readers."""
    return readers.reader_cohort_retention(
        *read_tables(spark, data_dir, "book_reader", "reader")
    )


def monthly_genre_circulation(
    spark: SparkSession, data_dir: str, limit: int = LOAN_LIMIT_DAYS
) -> DataFrame:
    """Report monthly loan and reader counts per genre."""
    tables = read_tables(spark, data_dir, "book_reader", "book")
    return timelines.monthly_genre_circulation(*tables, limit)


def daily_loans_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returned and outstanding loans per day."""
    return timelines.daily_loans_outstanding(read_table(spark, data_dir, "book_reader"))


def peak_copies_on_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each book's stock with its peak number of concurrent loans."""
    return timelines.peak_copies_on_loan(
        *read_tables(spark, data_dir, "book", "book_reader")
    )


def loan_return_curve(
    spark: SparkSession, data_dir: str, report_day: date = YEAR_END
) -> DataFrame:
    """Estimate time to return per genre, accounting for open loans."""
    tables = read_tables(spark, data_dir, "book_reader", "book", "genre")
    return timelines.loan_return_curve(*tables, report_day)


def merge_loan_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge checkouts, returns and corrections from the change feed into the loan table."""
    store = open_store(spark, out_dir)
    feed.merge_feed(store, data_dir, Batch.of(spark, data_dir, "loan_feed"))
    return store.read("book_reader")


def refresh_loan_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the saved loan counts per book from the change feed."""
    store = open_store(spark, out_dir)
    feed.refresh_counts(store, data_dir, Batch.of(spark, data_dir, "loan_feed"))
    return store.read("loan_count")


def archive_returned_loans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = YEAR_START,
) -> DataFrame:
    """Archive old returned loans by month, and summarize the live table and archive partitions."""
    store = open_store(spark, out_dir)
    archive.archive_loans(store, data_dir, cutoff)
    return archive.summarize_destinations(store)


def loan_state_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every loan version and its validity interval to ``loan_history``."""
    store = open_store(spark, out_dir)
    tables = ("book_reader", "loan_feed")
    store.commit(
        {
            "loan_history": history.build_state_history(
                *read_tables(spark, data_dir, *tables)
            )
        }
    )
    return store.read("loan_history")
