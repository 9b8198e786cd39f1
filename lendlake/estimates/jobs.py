"""Jobs that compute approximate metrics from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.estimates import sketches
from lendlake.sources.tables import read_table, read_tables


def approx_distinct_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's distinct readers per month, per year and overall."""
    return sketches.distinct_readers(
        *read_tables(spark, data_dir, "book_reader", "book")
    )


def approx_loan_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loan duration percentiles per genre to help evaluate the loan limit."""
    return sketches.loan_days_quantiles(
        *read_tables(spark, data_dir, "book_reader", "book")
    )


def approx_popular_books(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find books that account for at least a given share of all loans, with estimated counts."""
    return sketches.popular_books(read_table(spark, data_dir, "book_reader"), share)


def approx_genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of readers shared by each pair of genres."""
    return sketches.genre_overlap(
        *read_tables(spark, data_dir, "book_reader", "book", "genre")
    )
