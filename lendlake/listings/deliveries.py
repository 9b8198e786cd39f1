"""Listings that compare a delivery with the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.nulls import select_non_null
from lendlake.operators.joins import lookup_join, not_in
from lendlake.restocking.delivery import TITLE_AND_YEAR
from lendlake.sources.tables import read_table, read_tables


def cataloguing_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a pending status and a null genre placeholder to each delivery line."""
    return read_table(spark, data_dir, "new_book").withColumns(
        {"genre_id": F.lit(None).cast("long"), "status": F.lit("pending")}
    )


def books_receiving_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the books that match the delivery on title and year, with line and copy counts."""
    book, delivery_lines = read_tables(spark, data_dir, "book", "new_book")
    delivery_totals = delivery_lines.groupBy(TITLE_AND_YEAR).agg(
        F.count("*").alias("line_count"), F.sum("amount").alias("copies")
    )
    return lookup_join(
        book.select("book_id", *TITLE_AND_YEAR), delivery_totals, TITLE_AND_YEAR
    )


def editions_of_delivered_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every catalogued edition whose title occurs in the delivery."""
    book, delivery_lines = read_tables(spark, data_dir, "book", "new_book")
    return lookup_join(book, delivery_lines.select("title").distinct(), "title", "semi")


def lines_with_unknown_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivery lines whose title is not in the catalogue, using SQL NOT IN semantics."""
    book, delivery_lines = read_tables(spark, data_dir, "book", "new_book")
    return not_in(delivery_lines, "title", select_non_null(book, "title"))


def titles_held_or_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct title and year pairs in the union of the catalogue and the delivery."""
    book, delivery_lines = read_tables(spark, data_dir, "book", "new_book")
    return (
        book.select(TITLE_AND_YEAR)
        .union(delivery_lines.select(TITLE_AND_YEAR))
        .distinct()
    )
