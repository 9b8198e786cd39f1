"""Book and author rankings by loan count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.catalogue.records import get_valid_book_authors
from lendlake.functions.nulls import all_not_null, select_non_null
from lendlake.operators.cooccurrence import reach
from lendlake.operators.grouping import top_with_ties
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize
from lendlake.operators.running import with_cumulative_sum


def loans_per_book(loans: DataFrame) -> DataFrame:
    """Count ``loans`` per borrowed book, including books missing from the catalogue."""
    return (
        loans.filter(all_not_null("book_id"))
        .groupBy("book_id")
        .agg(F.count("*").alias("loans"))
    )


def most_borrowed(loans: DataFrame, book: DataFrame, publisher: DataFrame) -> DataFrame:
    """Return all editions tied for the most loans.

    The maximum is computed from the loans before joining. A top edition with no matching book or
    publisher row is dropped and is not replaced by the runner-up.
    """
    top_books = book.join(top_with_ties(loans_per_book(loans), "loans"), "book_id")
    return (
        lookup_join(top_books, publisher, "publisher_id", keys_from=book)
        .orderBy("title", "publisher_name", F.desc("year_publication"), "book_id")
        .select("title", "publisher_name", "year_publication", "loans")
    )


def most_borrowed_by_genre_year(
    loans: DataFrame, book: DataFrame, genre: DataFrame
) -> DataFrame:
    """Return the editions tied for the most loans in each genre and calendar year."""
    yearly_counts = (
        loans.filter(all_not_null("book_id", "borrow_date"))
        .groupBy("book_id", F.year("borrow_date").alias("borrow_year"))
        .agg(F.count("*").alias("loans"))
    )
    book_genres = lookup_join(
        book.select("book_id", "genre_id"), genre, "genre_id", "semi"
    )
    top_books = top_with_ties(
        materialize(yearly_counts.join(book_genres, "book_id")),
        "loans",
        ["genre_id", "borrow_year"],
    )
    return top_books.join(book.select("book_id", "title"), "book_id").select(
        "genre_id", "borrow_year", "book_id", "title", "loans"
    )


def author_loan_ranking(
    author: DataFrame, book_author: DataFrame, book: DataFrame, loans: DataFrame
) -> DataFrame:
    """Count books, loans and distinct readers per author, and rank by loans. Ties share a rank."""
    links = materialize(get_valid_book_authors(book_author, author, book))
    loan_counts = (
        lookup_join(links, loans_per_book(loans), "book_id", "left")
        .groupBy("author_id")
        .agg(F.count("*").alias("books"), F.sum("loans").alias("loans"))
    )
    book_readers = materialize(
        select_non_null(loans, "book_id", "reader_id").distinct()
    )
    reader_counts = reach(links.select("book_id", "author_id"), book_readers).toDF(
        "author_id", "readers"
    )
    totals = materialize(
        author.join(loan_counts, "author_id", "left")
        .join(reader_counts, "author_id", "left")
        .fillna(0, ["books", "loans", "readers"])
    )

    # Authors with equal loan counts share a rank, so only the distinct counts need sorting.
    tie_counts = totals.groupBy("loans").agg(F.count("*").alias("tied"))
    ranks = with_cumulative_sum(
        tie_counts, "at_or_above", F.col("tied"), [F.desc("loans")]
    )
    return lookup_join(
        totals,
        ranks.selectExpr("loans", "at_or_above - tied + 1 AS loan_rank"),
        "loans",
    )
