"""Catalogue search queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.nulls import all_not_null, select_non_null
from lendlake.operators.joins import lookup_join, natural_lookup_join
from lendlake.operators.lineage import materialize


def search_books_by_genre(
    book: DataFrame,
    genre: DataFrame,
    publisher: DataFrame,
    genre_names: Sequence[str],
    after_year: int,
) -> DataFrame:
    """Return books in the given genres published after ``after_year``, with genre and publisher.

    All shared columns are used as join keys, so multiple libraries can be searched at once if
    every table has a column that identifies the library.
    """
    recent_books = book.filter(F.col("year_publication") > after_year)
    return natural_lookup_join(
        recent_books, genre.filter(F.col("genre_name").isin(*genre_names)), publisher
    )


def sort_search_results(results: DataFrame) -> DataFrame:
    """Sort search results by publication year descending, then by title."""
    return results.orderBy(F.desc("year_publication"), "title", "book_id")


def books_by_genre(
    book: DataFrame,
    genre: DataFrame,
    publisher: DataFrame,
    genre_name: str,
    after_year: int,
) -> DataFrame:
    """Return the title, publisher and year of books in a genre published after ``after_year``."""
    results = sort_search_results(
        search_books_by_genre(book, genre, publisher, [genre_name], after_year)
    )
    return results.select("title", "publisher_name", "year_publication")


def search_hit_counts(
    book: DataFrame, genre: DataFrame, publisher: DataFrame
) -> DataFrame:
    """Count the ``books_by_genre`` results for every genre name and year in the catalogue.

    Books are counted once per genre and year; the counts are then summed over later years. Genres
    are a small lookup table, so the genre-year grid does not grow with the catalogue.
    """
    named_genres = genre.filter(all_not_null("genre_name"))
    dated_books = book.withColumnRenamed("year_publication", "after_year").filter(
        all_not_null("after_year")
    )
    yearly_counts = (
        natural_lookup_join(dated_books, named_genres, publisher)
        .groupBy("genre_name", "after_year")
        .agg(
            F.count("*").alias("books"),
            F.count_if(F.col("available_numbers") > 0).alias("in_stock"),
        )
    )
    genre_names = named_genres.agg(F.collect_set("genre_name")).scalar()
    grid = (
        dated_books.select("after_year")
        .distinct()
        .withColumn("genre_name", genre_names)
    )
    grid = grid.withColumn("genre_name", F.explode("genre_name"))

    later_years_window = (
        Window.partitionBy("genre_name")
        .orderBy(F.desc("after_year"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return grid.join(yearly_counts, ["genre_name", "after_year"], "left").withColumns(
        {
            name: F.coalesce(F.sum(name).over(later_years_window), F.lit(0))
            for name in ("books", "in_stock")
        }
    )


def substitute_editions(book: DataFrame, book_author: DataFrame) -> DataFrame:
    """Find the best in-stock substitute (same title, shared author) for each out-of-stock book.

    Candidates are first aggregated per title and author to avoid a pairwise join of editions.
    """
    stock = F.col("available_numbers")
    valid_books = book.filter(all_not_null("title") & (stock >= 0))
    valid_books = valid_books.select("book_id", "title", "year_publication", stock)
    links = select_non_null(book_author, "book_id", "author_id")
    links = materialize(lookup_join(links, valid_books, "book_id"))
    # The max of this struct picks the highest stock, then the latest year, then the lowest id.
    sort_key = F.struct(
        stock, "year_publication", F.bitwise_not("book_id").alias("rank"), "book_id"
    )
    candidates = (
        links.filter(stock > 0)
        .groupBy("title", "author_id")
        .agg(F.max(sort_key).alias("best"))
    )
    substitutes = (
        lookup_join(links.filter(stock == 0), candidates, ["title", "author_id"])
        .groupBy("book_id")
        .agg(F.max("best").alias("best"))
    )
    return (
        book.filter(stock == 0)
        .join(substitutes, "book_id", "left")
        .select(
            "book_id",
            "title",
            F.col("best.book_id").alias("substitute_id"),
            F.col("best.available_numbers").alias("substitute_stock"),
        )
    )
