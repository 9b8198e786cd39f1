"""Book stock listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake import wording
from lendlake.catalogue.stock import STOCK_COLUMN
from lendlake.defaults import AFTER_YEAR, YEAR_END
from lendlake.functions.numbers import round_half_away, rounded_mean
from lendlake.operators.grouping import top_with_ties, with_aggregates
from lendlake.sources.tables import read_table


def sold_out_recent_books(
    spark: SparkSession,
    data_dir: str,
    after_year: int = AFTER_YEAR,
    before_year: int = YEAR_END.year + 1,
) -> DataFrame:
    """List sold-out books published between two years (exclusive), which may still be in print."""
    year = F.col("year_publication")
    books = read_table(spark, data_dir, "book")
    return books.filter(
        (F.col(STOCK_COLUMN) == 0) & (year > after_year) & (year < before_year)
    )


def stock_levels(spark: SparkSession, data_dir: str, low_below: int = 3) -> DataFrame:
    """Classify each book's stock as ample, low, sold out or in need of a recount."""
    stock = F.col(STOCK_COLUMN)
    level = (
        F.when(stock >= low_below, "ample")
        .when(stock > 0, "low")
        .when(stock == 0, "sold_out")
        .otherwise("recount")
    )
    return _read_stock(spark, data_dir).withColumn("stock_level", level)


def stock_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each book's stock as a display caption, which is null if the stock is null."""
    return _read_stock(spark, data_dir).withColumn(
        "caption", F.concat(F.lit(wording.IN_STOCK), STOCK_COLUMN)
    )


def copies_or_none(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each title's distinct stock counts as strings, replacing zero with ``wording.NONE``."""
    books = read_table(spark, data_dir, "book")
    in_stock = books.filter(F.col(STOCK_COLUMN) != 0).select(
        "title", F.col(STOCK_COLUMN).cast("string")
    )
    sold_out = books.filter(F.col(STOCK_COLUMN) == 0).select(
        "title", F.lit(wording.NONE)
    )
    return in_stock.union(sold_out).distinct().toDF("title", "copies")


def best_stocked_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all books tied for the largest stock."""
    return top_with_ties(read_table(spark, data_dir, "book"), STOCK_COLUMN)


def mean_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean stock across all books, ignoring nulls."""
    return _read_stock(spark, data_dir).agg(F.avg(STOCK_COLUMN).alias("mean_stock"))


def rounded_title_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's mean stock per edition in whole copies, rounding half away from zero."""
    mean = round_half_away(F.avg(STOCK_COLUMN))
    return _read_stock(spark, data_dir).groupBy("title").agg(mean.alias("mean_stock"))


def stock_beside_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each book's stock with the catalogue-wide mean."""
    return with_aggregates(_read_stock(spark, data_dir), mean_stock=F.avg(STOCK_COLUMN))


def stock_beside_title_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each in-stock book with the mean stock across its title's in-stock editions."""
    in_stock = _read_stock(spark, data_dir).filter(F.col(STOCK_COLUMN) > 0)
    return with_aggregates(in_stock, ["title"], title_mean=F.avg(STOCK_COLUMN))


def books_above_mean_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the books with more copies than the mean."""
    books = stock_beside_mean(spark, data_dir)
    return books.filter(F.col(STOCK_COLUMN) > F.col("mean_stock")).drop("mean_stock")


def distance_from_mean_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute difference between each book's stock and the rounded mean."""
    books = with_aggregates(
        _read_stock(spark, data_dir), mean=rounded_mean(STOCK_COLUMN)
    )
    return books.withColumn(
        "distance", F.abs(F.col(STOCK_COLUMN) - F.col("mean"))
    ).drop("mean")


def _read_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book").select("book_id", "title", STOCK_COLUMN)
