"""Reports that list individual loans."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.defaults import LOAN_LIMIT_DAYS
from lendlake.functions.dates import days_inclusive, has_valid_dates, is_open, loan_days
from lendlake.functions.nulls import all_not_null
from lendlake.operators.joins import lookup_join, natural_lookup_join
from lendlake.operators.running import with_running_aggregates


def with_genre(loans: DataFrame, book: DataFrame) -> DataFrame:
    """Add the ``genre_id`` of each loan's book; null if the book is unknown or has none."""
    return lookup_join(loans, book.select("book_id", "genre_id"), "book_id", "left")


def with_valid_genre(loans: DataFrame, book: DataFrame, genre: DataFrame) -> DataFrame:
    """Keep the loans of books whose genre exists, and add its ``genre_id``."""
    classified = lookup_join(
        book.select("book_id", "genre_id"), genre, "genre_id", "semi"
    )
    return lookup_join(loans, classified, "book_id")


def find_long_loans(
    loans: DataFrame, book: DataFrame, reader: DataFrame, limit: int = LOAN_LIMIT_DAYS
) -> DataFrame:
    """Returned loans held for more than ``limit`` days, with their id and in no order."""
    long = loans.filter(loan_days() > limit).select(
        "book_reader_id",
        "book_id",
        "reader_id",
        loan_days().cast("double").alias("days"),
    )
    named = natural_lookup_join(long, reader, book.select("book_id", "title"))
    return named.select("book_reader_id", "title", "reader_name", "days")


def long_loans(
    loans: DataFrame, book: DataFrame, reader: DataFrame, limit: int = LOAN_LIMIT_DAYS
) -> DataFrame:
    """Title, reader and length of the long loans, by title and with the longest first."""
    # The id lets the sort split a run of equal rows over several tasks.
    order = ["title", F.desc("days"), "reader_name", "book_reader_id"]
    return (
        find_long_loans(loans, book, reader, limit)
        .orderBy(order)
        .drop("book_reader_id")
    )


def overdue_open_loans(
    loans: DataFrame,
    book: DataFrame,
    reader: DataFrame,
    report_day: date,
    limit: int = LOAN_LIMIT_DAYS,
) -> DataFrame:
    """Loans still out after more than ``limit`` days, even if their book or reader is unknown."""
    overdue = loans.withColumn(
        "days_out", days_inclusive("borrow_date", F.lit(report_day))
    ).filter(is_open() & (F.col("days_out") > limit))
    return natural_lookup_join(
        overdue, reader, book.select("book_id", "title"), how="left"
    ).select(
        "book_reader_id",
        "book_id",
        "title",
        "reader_id",
        "reader_name",
        "borrow_date",
        "days_out",
    )


def overlapping_loans(loans: DataFrame) -> DataFrame:
    """Loans taken while the reader held other copies of the book, and how many they held.

    A copy returned on the day of the new loan is a renewal and does not count. Loans are never
    paired: the count is a running balance of copies taken and brought back.
    """
    holder = ["reader_id", "book_id"]
    # A copy that comes back on the day it left is never held against another loan.
    kept = (is_open() | (loan_days() > 1)).cast("int")
    taken = F.struct(F.col("borrow_date").alias("day"), kept.alias("change"))
    brought_back = F.struct(
        F.col("return_date").alias("day"), F.lit(-1).alias("change")
    )
    movements = F.array(taken, F.when(loan_days() > 1, brought_back))
    is_loan = F.col("change") >= 0
    balances = with_running_aggregates(
        loans.filter(all_not_null(*holder) & has_valid_dates())
        .select("book_reader_id", *holder, F.inline(movements))
        .filter(all_not_null("day")),
        {"balance": (F.sum, F.col("change"))},
        order=["day", is_loan, "book_reader_id"],
        group=holder,
    )
    held = F.col("balance") - F.col("change")
    return balances.filter(is_loan & (held > 0)).select(
        "book_reader_id",
        *holder,
        F.col("day").alias("borrow_date"),
        held.alias("copies_held")
    )
