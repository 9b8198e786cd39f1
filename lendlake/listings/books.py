"""Listings of books and their authors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake import wording
from lendlake.defaults import AFTER_YEAR, FIRST_GENRE, YEAR_END
from lendlake.operators.joins import lookup_join, natural_lookup_join
from lendlake.sources.tables import read_table, read_tables


def catalogue_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every book's title, publisher and year with Russian column headings."""
    book, publisher = read_tables(spark, data_dir, "book", "publisher")
    books_with_publisher = lookup_join(book, publisher, "publisher_id", "left")
    cards = books_with_publisher.select("title", "publisher_name", "year_publication")
    return wording.with_headings(cards, "books_by_genre")


def shelf_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the books sorted by title, with the newest edition first."""
    book = read_table(spark, data_dir, "book")
    return book.orderBy("title", F.desc("year_publication"), "book_id")


def classified_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the books that have both a genre and a publisher, with the names of both."""
    return natural_lookup_join(
        *read_tables(spark, data_dir, "book", "genre", "publisher")
    )


def books_of_period(
    spark: SparkSession,
    data_dir: str,
    genre_name: str = FIRST_GENRE,
    first_year: int = AFTER_YEAR + 1,
    last_year: int = YEAR_END.year,
) -> DataFrame:
    """List a genre's books published within a year range, using a parameterized SQL query."""
    book, genre = read_tables(spark, data_dir, "book", "genre")
    return spark.sql(
        """
        SELECT book_id, title, year_publication
        FROM {books}
        WHERE genre_name = :genre_name AND year_publication BETWEEN :first_year AND :last_year
        """,
        args={
            "genre_name": genre_name,
            "first_year": first_year,
            "last_year": last_year,
        },
        books=lookup_join(book, genre, "genre_id"),
    )


def reissued_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles that are catalogued in more than one edition."""
    book = read_table(spark, data_dir, "book")
    return (
        book.groupBy("title")
        .agg(F.count("title").alias("editions"))
        .filter("editions > 1")
    )


def author_bibliography(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each author's books; a co-authored book appears under each of its authors."""
    book_author, author, book = read_tables(
        spark, data_dir, "book_author", "author", "book"
    )
    bibliography = natural_lookup_join(
        book_author, author, book.select("book_id", "title")
    )
    return bibliography.select("author_id", "author_name", "book_id", "title")


def credited_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct names of authors credited on at least one book."""
    book_author, author = read_tables(spark, data_dir, "book_author", "author")
    credited_authors = author.join(
        book_author.select("author_id").distinct(), "author_id"
    )
    return credited_authors.select("author_name").distinct()


def authors_with_sold_out_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the authors of out-of-stock books, with the number of such books."""
    book_author, author, book = read_tables(
        spark, data_dir, "book_author", "author", "book"
    )
    out_of_stock = book.filter("available_numbers = 0").select("book_id")
    counts_by_author = (
        lookup_join(book_author, out_of_stock, "book_id")
        .groupBy("author_id")
        .agg(F.count_distinct("book_id").alias("sold_out_books"))
    )
    return author.join(counts_by_author, "author_id")


def name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct author and reader names with their roles, sorted alphabetically."""
    authors, readers = (
        read_table(spark, data_dir, role).select(
            F.col(f"{role}_name").alias("person_name"), F.lit(role).alias("role")
        )
        for role in ("author", "reader")
    )
    return authors.union(readers).distinct().orderBy("person_name", "role")
