"""Deduplication of books and loans."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.circulation.popularity import loans_per_book
from lendlake.functions.nulls import all_not_null
from lendlake.functions.text import clean_title
from lendlake.operators.changes import update_from
from lendlake.operators.grouping import aggregate_by
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize

_LOAN_DEDUP_COLUMNS = ["book_id", "reader_id", "borrow_date", "return_date"]


class EditionMergeResult(NamedTuple):
    """The three merged tables, and a mapping from each original ``book_id`` to ``surviving_id``."""

    book: DataFrame
    book_author: DataFrame
    book_reader: DataFrame
    book_id_mapping: DataFrame


def merge_editions(
    book: DataFrame, book_author: DataFrame, loans: DataFrame
) -> EditionMergeResult:
    """Merge books with the same publisher, year and cleaned title into the one with the lowest id.

    The surviving record gets the combined stock and all author credits and loans. Books missing any
    of the three match keys are never merged.
    """
    match_keys = ["publisher_id", "year_publication", "title"]
    candidates = materialize(
        book.withColumn("title", F.nullif(clean_title(F.col("title")), F.lit("")))
        .select("book_id", *match_keys, "available_numbers")
        .filter(all_not_null(*match_keys))
    )
    groups = (
        candidates.groupBy(match_keys)
        .agg(
            F.min("book_id").alias("surviving_id"),
            F.sum("available_numbers").alias("pooled"),
            F.count("*").alias("books"),
        )
        .filter("books > 1")
    )
    # Map only the duplicated books to keep the lookup table for the loans join small.
    merge_mapping = materialize(
        lookup_join(candidates, groups, match_keys).select(
            "book_id", "surviving_id", "pooled"
        )
    )
    duplicates = merge_mapping.filter("book_id <> surviving_id").drop("pooled")
    survivors = book.join(duplicates, "book_id", "anti")
    surviving_id = F.coalesce("surviving_id", "book_id").alias("surviving_id")
    return EditionMergeResult(
        update_from(
            survivors, merge_mapping, "book_id", available_numbers=F.col("pooled")
        ),
        update_from(book_author, duplicates, "book_id", book_id=F.col("surviving_id")),
        update_from(loans, duplicates, "book_id", book_id=F.col("surviving_id")),
        book.join(duplicates, "book_id", "left").select("book_id", surviving_id),
    )


def summarize_merge(result: EditionMergeResult) -> DataFrame:
    """Return each surviving book with its counts of merged books, loans and distinct authors."""
    group_sizes = result.book_id_mapping.groupBy(
        F.col("surviving_id").alias("book_id")
    ).agg(F.count("*").alias("merged_books"))
    author_counts = result.book_author.groupBy("book_id").agg(
        F.count_distinct("author_id").alias("authors")
    )
    return (
        result.book.join(group_sizes, "book_id")
        .join(loans_per_book(result.book_reader), "book_id", "left")
        .join(author_counts, "book_id", "left")
        .select(
            "book_id", "title", "merged_books", "available_numbers", "loans", "authors"
        )
        .fillna(0, ["loans", "authors"])
    )


def deduplicate_loans(loans: DataFrame) -> DataFrame:
    """Deduplicate loans by book, reader and dates, keeping the lowest id and counting ``entries``.

    Null return dates compare as equal. A loan with a null book, reader or borrow date cannot be
    matched and is always treated as unique.
    """
    unique_id = F.when(
        ~all_not_null("book_id", "reader_id", "borrow_date"), F.col("book_reader_id")
    )
    aggs = {
        "book_reader_id": (F.min, F.col("book_reader_id")),
        "entries": (F.sum, F.lit(1)),
    }
    deduped = aggregate_by(
        loans.withColumn("alone", unique_id), [*_LOAN_DEDUP_COLUMNS, "alone"], aggs
    )
    return deduped.select("book_reader_id", *_LOAN_DEDUP_COLUMNS, "entries")


def find_duplicate_loans(loans: DataFrame, deduped: DataFrame) -> DataFrame:
    """Return the loans dropped by ``deduplicate_loans``, each with its survivor's ``kept_id``."""
    survivors = deduped.filter("entries > 1").withColumnRenamed(
        "book_reader_id", "kept_id"
    )
    matches = lookup_join(
        loans,
        materialize(survivors.drop("entries")),
        _LOAN_DEDUP_COLUMNS,
        null_safe=True,
    )
    return matches.filter("book_reader_id <> kept_id")
