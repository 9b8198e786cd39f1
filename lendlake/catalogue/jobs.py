"""Catalogue report jobs that read their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.catalogue import records, search, stock
from lendlake.defaults import AFTER_YEAR, FIRST_GENRE, SECOND_GENRE, YEAR_START
from lendlake.sources.store import open_store
from lendlake.sources.tables import read_library, read_table, read_tables
from lendlake.wording import with_headings


def books_by_genre(
    spark: SparkSession,
    data_dir: str,
    genre_name: str = FIRST_GENRE,
    after_year: int = AFTER_YEAR,
) -> DataFrame:
    """Search for books in a genre published after ``after_year``, newest first."""
    tables = read_tables(spark, data_dir, "book", "genre", "publisher")
    return search.books_by_genre(*tables, genre_name, after_year)


def books_by_genre_labelled(
    spark: SparkSession,
    data_dir: str,
    genre_name: str = SECOND_GENRE,
    after_year: int = AFTER_YEAR,
) -> DataFrame:
    """Search by genre and year, and return the results with Russian column headers."""
    return with_headings(
        books_by_genre(spark, data_dir, genre_name, after_year), "books_by_genre"
    )


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the search results for every combination of genre and year."""
    return search.search_hit_counts(
        *read_tables(spark, data_dir, "book", "genre", "publisher")
    )


def substitute_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an in-stock edition with the same title and author for each out-of-stock book."""
    return search.substitute_editions(
        *read_tables(spark, data_dir, "book", "book_author")
    )


def author_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's out-of-stock books."""
    return stock.author_stockouts(
        *read_tables(spark, data_dir, "author", "book_author", "book")
    )


def stock_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each book's deviation from the mean stock."""
    return stock.stock_vs_mean(
        *read_tables(spark, data_dir, "book", "genre", "publisher")
    )


def stock_vs_mean_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average deviation of each title's editions above or below the mean stock."""
    return stock.stock_vs_mean_by_title(
        *read_tables(spark, data_dir, "book", "genre", "publisher")
    )


def stock_vs_genre_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each book's stock with the mean for its genre."""
    return stock.stock_vs_genre_mean(*read_tables(spark, data_dir, "book", "genre"))


def stock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books, titles and copies by genre and publisher, with subtotals."""
    return stock.stock_totals(read_table(spark, data_dir, "book"))


def idle_stock(
    spark: SparkSession, data_dir: str, since: date = YEAR_START
) -> DataFrame:
    """List in-stock books with no recent loans as candidates for withdrawal."""
    return stock.idle_stock(*read_tables(spark, data_dir, "book", "book_reader"), since)


def reorder_list(
    spark: SparkSession, data_dir: str, since: date = YEAR_START
) -> DataFrame:
    """Rank out-of-stock books with recent demand and no incoming delivery, per publisher."""
    tables = read_tables(spark, data_dir, "book", "book_reader", "new_book")
    return stock.reorder_list(*tables, since)


def catalogue_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a denormalised record for every edition, overwriting the previous export."""
    store = open_store(spark, out_dir)
    store.commit(
        {"edition_record": records.build_edition_records(read_library(spark, data_dir))}
    )
    return store.read("edition_record")
