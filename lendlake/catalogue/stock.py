"""Stock level reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake import wording
from lendlake.functions.nulls import all_not_null
from lendlake.functions.numbers import plain_decimal, rounded_mean
from lendlake.operators.grouping import with_aggregates
from lendlake.operators.joins import lookup_join, natural_lookup_join
from lendlake.operators.lineage import materialize
from lendlake.operators.running import with_row_number

STOCK_COLUMN = "available_numbers"


def author_stockouts(
    author: DataFrame, book_author: DataFrame, book: DataFrame
) -> DataFrame:
    """Count out-of-stock books per author name, showing ``wording.NONE`` for a zero count.

    Zero counts are reported only when certain. A null name could match any author, so a stockout
    under a null name suppresses all zero-count rows, and the null name gets a zero-count row only
    if no author has a stockout.
    """
    stock_levels = book.filter(F.col(STOCK_COLUMN) >= 0).select("book_id", STOCK_COLUMN)
    counts_by_name = (
        lookup_join(book_author.select("book_id", "author_id"), stock_levels, "book_id")
        .groupBy("author_id")
        .agg(F.count_if(F.col(STOCK_COLUMN) == 0).alias("sold_out"))
        .join(author, "author_id")
        .groupBy("author_name")
        .agg(F.sum("sold_out").alias("sold_out"))
    )
    has_stockout = F.col("sold_out") > 0
    is_null_name = F.col("author_name").isNull()
    # Null if there are no stockouts; otherwise whether any falls under a null author name.
    null_name_stockout = counts_by_name.agg(
        F.bool_or(F.when(has_stockout, is_null_name))
    ).scalar()
    can_report_zero = null_name_stockout.isNull() | ~(null_name_stockout | is_null_name)
    label = F.when(has_stockout, F.col("sold_out").cast("string")).otherwise(
        wording.NONE
    )
    return (
        counts_by_name.filter(has_stockout | can_report_zero)
        .select("author_name", label.alias("out_of_stock"))
        .orderBy("author_name")
    )


def stock_vs_mean(book: DataFrame, genre: DataFrame, publisher: DataFrame) -> DataFrame:
    """Label books that have a genre and publisher by deviation from their rounded mean stock."""
    books = with_aggregates(
        natural_lookup_join(book, genre, publisher), mean=rounded_mean(STOCK_COLUMN)
    )
    diff = F.col(STOCK_COLUMN) - F.col("mean")
    return (
        books.withColumn(
            "deviation", _format_deviation(diff, F.concat(F.abs(diff), F.lit(".0")))
        )
        .orderBy("title", "deviation", "book_id")
        .select("title", "genre_name", "publisher_name", "deviation")
    )


def stock_vs_mean_by_title(
    book: DataFrame, genre: DataFrame, publisher: DataFrame
) -> DataFrame:
    """Label stock by its deviation from the rounded catalogue mean, without duplicate rows.

    The deviation is averaged over the title's editions on the same side of the mean.
    """
    book_deviations = (
        with_aggregates(
            book.filter(all_not_null(STOCK_COLUMN)), mean=rounded_mean(STOCK_COLUMN)
        )
        .withColumn("gap", F.col(STOCK_COLUMN) - F.col("mean"))
        .withColumn("side", F.signum("gap").cast("int"))
    )
    grouped = (
        natural_lookup_join(book_deviations, genre, publisher)
        .groupBy("title", "side", "genre_name", "publisher_name")
        .agg(F.sum(F.abs("gap")).alias("gaps"), F.count("*").alias("books"))
    )
    # Pre-aggregation limits each window partition to one row per genre and publisher.
    title_window = Window.partitionBy("title", "side")
    total_deviation, book_count = (
        F.sum(name).over(title_window) for name in ("gaps", "books")
    )
    grouped = grouped.withColumn("mean_gap", total_deviation / book_count)
    deviation = _format_deviation(F.col("side"), plain_decimal(F.col("mean_gap")))
    return grouped.select(
        "title", "genre_name", "publisher_name", deviation.alias("deviation")
    )


def stock_vs_genre_mean(book: DataFrame, genre: DataFrame) -> DataFrame:
    """Compare each book's stock with the rounded mean for its genre."""
    books = lookup_join(
        book.select("book_id", "genre_id", STOCK_COLUMN), genre, "genre_id", "semi"
    )
    return with_aggregates(
        books, ["genre_id"], genre_mean=rounded_mean(STOCK_COLUMN)
    ).withColumn("gap", F.col(STOCK_COLUMN) - F.col("genre_mean"))


def stock_totals(book: DataFrame) -> DataFrame:
    """Aggregate stock by genre and publisher, with subtotals for each and a grand total."""
    grouping_labels = F.lit(["genre_publisher", "genre", "publisher", "all"])
    totals = book.cube("genre_id", "publisher_id").agg(
        grouping_labels[F.grouping_id().cast("int")].alias("grouped_by"),
        F.count("*").alias("books"),
        F.count_distinct("title").alias("titles"),
        F.sum(STOCK_COLUMN).alias("copies"),
        F.avg(STOCK_COLUMN).alias("mean_stock"),
        F.count_if(F.col(STOCK_COLUMN) == 0).alias("sold_out"),
    )
    return totals.select("grouped_by", *totals.drop("grouped_by").columns)


def idle_stock(book: DataFrame, loans: DataFrame, since: date) -> DataFrame:
    """Return in-stock books that have not been borrowed on or after ``since``."""
    loan_stats = loans.groupBy("book_id").agg(
        F.count("*").alias("loans"), F.max("borrow_date").alias("last_borrowed")
    )
    return (
        book.filter(F.col(STOCK_COLUMN) > 0)
        .join(loan_stats, "book_id", "left")
        .filter(F.col("last_borrowed").isNull() | (F.col("last_borrowed") < since))
        .select("book_id", "title", STOCK_COLUMN, "loans", "last_borrowed")
        .fillna(0, "loans")
    )


def reorder_list(
    book: DataFrame, loans: DataFrame, delivery: DataFrame, since: date
) -> DataFrame:
    """Return out-of-stock books borrowed on or after ``since`` that the delivery does not restock.

    ``priority`` ranks each publisher's books by their recent loan count.
    """
    demand = (
        loans.filter(F.col("borrow_date") >= since)
        .groupBy("book_id")
        .agg(F.count("*").alias("recent_loans"))
    )
    join_keys = ["title", "year_publication"]
    replenished = (
        delivery.groupBy(join_keys)
        .agg(F.sum("amount").alias("copies"))
        .filter("copies > 0")
    )
    candidates = (
        lookup_join(
            book.filter(F.col(STOCK_COLUMN) == 0).drop("genre_id"),
            replenished,
            join_keys,
            "anti",
        )
        .join(demand, "book_id")
        .select("book_id", "title", "publisher_id", "recent_loans")
    )
    order = [F.desc("recent_loans"), "book_id"]
    return with_row_number(
        materialize(candidates), "priority", order, group=["publisher_id"]
    )


def _format_deviation(sign: Column, magnitude: Column) -> Column:
    return (
        F.when(sign == 0, wording.AT_MEAN)
        .when(sign > 0, F.concat(F.lit(wording.ABOVE_MEAN), magnitude))
        .when(sign < 0, F.concat(F.lit(wording.BELOW_MEAN), magnitude))
    )
