"""Listings of loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.circulation.popularity import loans_per_book
from lendlake.functions.dates import is_open, loan_days
from lendlake.functions.nulls import all_not_null
from lendlake.operators.joins import natural_lookup_join
from lendlake.sources.tables import read_table, read_tables


def loan_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loans that have a matching book and reader, with the title and reader name."""
    loans, reader, book = read_tables(spark, data_dir, "book_reader", "reader", "book")
    enriched = natural_lookup_join(loans, reader, book.select("book_id", "title"))
    return enriched.select(
        "book_reader_id", "title", "reader_name", "borrow_date", "return_date"
    )


def open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loans that have a borrow date and have not been returned."""
    loans = read_table(spark, data_dir, "book_reader")
    return loans.filter(all_not_null("borrow_date") & is_open()).drop("return_date")


def loan_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's duration in days, including the borrow and return dates."""
    loans = read_table(spark, data_dir, "book_reader")
    return loans.select("book_reader_id", loan_days().cast("double").alias("days"))


def quick_returns(
    spark: SparkSession, data_dir: str, within_days: int = 3
) -> DataFrame:
    """List the loans returned within the given number of days."""
    return loan_lengths(spark, data_dir).filter(F.col("days").between(1, within_days))


def loans_and_returns_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and returned loans per book id."""
    loans = read_table(spark, data_dir, "book_reader")
    return loans.groupBy("book_id").agg(
        F.count("*").alias("loans"), F.count("return_date").alias("returned")
    )


def borrowed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogued books borrowed at least once, with their loan counts."""
    loans, book = read_tables(spark, data_dir, "book_reader", "book")
    return book.select("book_id", "title").join(loans_per_book(loans), "book_id")


def highest_loan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum loan count of any book."""
    loans = read_table(spark, data_dir, "book_reader")
    return loans_per_book(loans).agg(F.max("loans").alias("loans"))


def copies_owned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's total copies (available + on loan) and surplus (available - on loan)."""
    loans, book = read_tables(spark, data_dir, "book_reader", "book")
    inventory = book.join(loans_per_book(loans.filter(is_open())), "book_id", "left")
    in_stock = F.col("available_numbers")
    on_loan = F.coalesce("loans", F.lit(0))
    return inventory.select(
        "book_id",
        (in_stock + on_loan).alias("copies"),
        (in_stock - on_loan).alias("shelf_surplus"),
    )
