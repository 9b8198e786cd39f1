"""Read-only matching of delivery lines against the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.nulls import all_not_null, select_non_null
from lendlake.functions.numbers import sum_or_zero
from lendlake.operators.edit_distance import join_within_two_edits
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize

TITLE_AND_YEAR = ["title", "year_publication"]
EDITION_KEY = ["title", "publisher_name", "year_publication"]


def with_publisher_id(delivery: DataFrame, publisher: DataFrame) -> DataFrame:
    """Add the lowest ``publisher_id`` that exactly matches each line's publisher name, or null."""
    publisher_ids_df = publisher.groupBy("publisher_name").agg(
        F.min("publisher_id").alias("publisher_id")
    )
    return lookup_join(delivery, publisher_ids_df, "publisher_name", "left")


def uncatalogued_editions(
    delivery: DataFrame, book: DataFrame, publisher: DataFrame
) -> DataFrame:
    """Return distinct delivered editions missing from the catalogue, using null-safe equality."""
    catalogue_df = lookup_join(book, publisher, "publisher_id").select(EDITION_KEY)
    # Aggregate the union once, so partial aggregation deduplicates editions before the shuffle.
    return (
        delivery.select(*EDITION_KEY, F.lit(False).alias("is_catalogued"))
        .unionByName(catalogue_df.withColumn("is_catalogued", F.lit(True)))
        .groupBy(EDITION_KEY)
        .agg(F.bool_or("is_catalogued").alias("is_catalogued"))
        .filter("NOT is_catalogued")
        .select(EDITION_KEY)
    )


def new_titles(delivery: DataFrame, book: DataFrame, publisher: DataFrame) -> DataFrame:
    """Return the titles with at least one delivered edition missing from the catalogue."""
    return select_non_null(
        uncatalogued_editions(delivery, book, publisher), "title"
    ).distinct()


def new_lines(delivery: DataFrame, book: DataFrame, publisher: DataFrame) -> DataFrame:
    """Return all delivery lines for new titles, including duplicates."""
    return lookup_join(delivery, new_titles(delivery, book, publisher), "title", "semi")


def known_lines(
    delivery: DataFrame, book: DataFrame, publisher: DataFrame
) -> DataFrame:
    """Return the distinct delivery lines not selected by ``new_lines``."""
    return lookup_join(
        delivery, new_titles(delivery, book, publisher), "title", "anti"
    ).distinct()


def unmatched_lines(
    delivery: DataFrame, book: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the delivery lines with no matching book on ``join_keys``; null keys never match."""
    return lookup_join(delivery, book.select(join_keys).distinct(), join_keys, "anti")


def reconcile_delivery(
    delivery: DataFrame, book: DataFrame, publisher: DataFrame
) -> DataFrame:
    """Count lines and copies by supplier and expected outcome of ``add_by_title_and_year``."""
    # Each collected set is bounded by the publisher table, however many books share the title.
    catalogue_df = (
        lookup_join(
            book.select(*TITLE_AND_YEAR, "publisher_id"),
            publisher,
            "publisher_id",
            "left",
        )
        .groupBy(TITLE_AND_YEAR)
        .agg(F.collect_set("publisher_name").alias("publishers"))
    )
    lines_df = with_publisher_id(delivery, publisher)
    outcome = (
        F.when(F.array_contains("publishers", F.col("publisher_name")), "same_edition")
        .when(all_not_null("publishers"), "other_publisher")
        .when(all_not_null("publisher_id"), "inserted")
        .otherwise("rejected")
    )
    return (
        lookup_join(lines_df, catalogue_df, TITLE_AND_YEAR, "left", keys_from=delivery)
        .groupBy("publisher_name", outcome.alias("outcome"))
        .agg(F.count("*").alias("line_count"), sum_or_zero("amount").alias("copies"))
    )


def near_matches(delivery: DataFrame, book: DataFrame) -> DataFrame:
    """Fuzzy-match each unmatched title to the closest same-year title within edit distance 2."""
    catalogue_df = materialize(
        book.filter(all_not_null(*TITLE_AND_YEAR))
        .groupBy(TITLE_AND_YEAR)
        .agg(F.min("book_id").alias("book_id"))
    )
    delivered_df = select_non_null(delivery, *TITLE_AND_YEAR).distinct()
    unmatched_df = materialize(delivered_df.join(catalogue_df, TITLE_AND_YEAR, "anti"))
    candidates_df = join_within_two_edits(
        unmatched_df.toDF("text", "block"),
        catalogue_df.toDF("text", "block", "book_id"),
    )
    return (
        candidates_df.groupBy(
            F.col("text").alias("title"), F.col("block").alias("year_publication")
        )
        .agg(
            F.min(
                F.struct("edits", "book_id", F.col("match").alias("book_title"))
            ).alias("best")
        )
        .select(*TITLE_AND_YEAR, "best.book_id", "best.book_title", "best.edits")
    )
