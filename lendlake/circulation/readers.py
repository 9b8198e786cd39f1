"""Reader activity and retention reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.defaults import LOAN_LIMIT_DAYS
from lendlake.functions.dates import is_open, loan_days
from lendlake.functions.nulls import all_not_null
from lendlake.operators.joins import lookup_join


def reader_loan_summary(
    reader: DataFrame,
    loans: DataFrame,
    book: DataFrame,
    genre: DataFrame,
    limit: int = LOAN_LIMIT_DAYS,
) -> DataFrame:
    """Return each reader's loan counts, mean loan duration, last borrow date and top genre.

    Loans are scanned once and aggregated in three stages: by reader and book, by reader and genre,
    and by reader. Only the last stage is keyed by reader alone, and it receives one row per genre.
    """
    duration = F.when(loan_days() >= 1, loan_days())
    per_book = (
        loans.filter(all_not_null("reader_id"))
        .groupBy("reader_id", "book_id")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(is_open()).alias("open_loans"),
            F.count_if(duration > limit).alias("long_loans"),
            F.sum(duration).alias("days"),
            F.count(duration).alias("measured"),
            F.max("borrow_date").alias("last_borrowed"),
        )
        .withColumn("books", all_not_null("book_id").cast("long"))
    )
    count_cols = ["loans", "books", "open_loans", "long_loans"]
    agg_exprs = [
        *(F.sum(name).alias(name) for name in [*count_cols, "days", "measured"]),
        F.max("last_borrowed").alias("last_borrowed"),
    ]
    book_genres = lookup_join(
        book.select("book_id", "genre_id"), genre, "genre_id", "semi"
    )
    genre_sort_key = F.when(
        all_not_null("genre_id"), F.struct(-F.col("loans"), "genre_id")
    )
    per_reader = (
        lookup_join(per_book, book_genres, "book_id", "left", keys_from=loans)
        .groupBy("reader_id", "genre_id")
        .agg(*agg_exprs)
        .groupBy("reader_id")
        .agg(*agg_exprs, F.min(genre_sort_key)["genre_id"].alias("top_genre_id"))
    )
    mean_days = F.try_divide("days", "measured").alias("mean_days")
    return (
        reader.join(per_reader, "reader_id", "left")
        .select("reader_id", *count_cols, mean_days, "last_borrowed", "top_genre_id")
        .fillna(0, count_cols)
    )


def reader_cohort_retention(loans: DataFrame, reader: DataFrame) -> DataFrame:
    """Compute monthly retention rates for reader cohorts defined by month of first loan."""
    # The collected set has at most one entry per calendar month, regardless of loan volume.
    active_months = (
        loans.filter(all_not_null("reader_id", "borrow_date"))
        .groupBy("reader_id")
        .agg(F.collect_set(F.trunc("borrow_date", "month")).alias("months"))
        .join(reader.select("reader_id"), "reader_id")
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_readers"))
        .withColumn(
            "cohort_size",
            F.max("active_readers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_readers") / F.col("cohort_size"))
    )
