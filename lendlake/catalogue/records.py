"""Denormalised edition records built from the library tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.dates import is_open
from lendlake.functions.nulls import all_not_null
from lendlake.operators.joins import lookup_join, natural_lookup_join


def get_valid_book_authors(
    book_author: DataFrame, author: DataFrame, book: DataFrame
) -> DataFrame:
    """Return the distinct book-author pairs where both the book and the author exist."""
    links = book_author.select("book_id", "author_id")
    valid_links = natural_lookup_join(
        links, author.select("author_id"), book.select("book_id"), how="semi"
    )
    return valid_links.distinct()


def build_edition_records(library: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per book with its genre, publisher, author names and loan counts."""
    links = library["book_author"].select("book_id", "author_id")
    authors = (
        lookup_join(
            links, library["author"].filter(all_not_null("author_name")), "author_id"
        )
        .groupBy("book_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("author_id", "author_name"))).alias(
                "credited"
            )
        )
    )
    loan_counts = (
        library["book_reader"]
        .groupBy("book_id")
        .agg(F.count("*").alias("loans"), F.count_if(is_open()).alias("open_loans"))
    )
    return (
        natural_lookup_join(
            library["book"], library["genre"], library["publisher"], how="left"
        )
        .join(authors, "book_id", "left")
        .join(loan_counts, "book_id", "left")
        .select(
            "book_id",
            "title",
            "genre_name",
            "publisher_name",
            "year_publication",
            "available_numbers",
            F.coalesce("credited.author_name", F.array()).alias("authors"),
            "loans",
            "open_loans",
        )
        .fillna(0, ["loans", "open_loans"])
    )
