"""Restocking rules for applying a delivery to the catalogue.

Each rule takes the book, delivery and publisher DataFrames. It returns the existing books with
updated stock, and the delivery lines to insert as new books.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.nulls import all_not_null
from lendlake.operators.changes import update_from
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize
from lendlake.restocking.delivery import (
    EDITION_KEY,
    TITLE_AND_YEAR,
    new_titles,
    unmatched_lines,
)


class RuleResult(NamedTuple):
    """The existing ``books`` with updated stock, and the delivery ``lines`` to insert."""

    books: DataFrame
    lines: DataFrame


Rule = Callable[[DataFrame, DataFrame, DataFrame], RuleResult]


def add_by_title_and_year(
    book: DataFrame, delivery: DataFrame, publisher: DataFrame
) -> RuleResult:
    """Add delivered copies to every book matching on title and year, regardless of publisher."""
    return _add_stock(book, delivery, TITLE_AND_YEAR)


def add_by_edition(
    book: DataFrame, delivery: DataFrame, publisher: DataFrame
) -> RuleResult:
    """Add delivered copies to books matching on title, year and publisher."""
    books, lines = _add_stock(
        lookup_join(book, publisher, "publisher_id", "left"), delivery, EDITION_KEY
    )
    return RuleResult(books.select(book.columns), lines)


def overwrite_by_title(
    book: DataFrame, delivery: DataFrame, publisher: DataFrame
) -> RuleResult:
    """Overwrite stock for all editions of known titles, and return new titles' lines to insert.

    A title is known if all of its delivered editions are in the catalogue. If it has multiple
    delivery lines, the greatest by (publisher, year, amount) sets the stock.
    """
    new_titles_df = materialize(new_titles(delivery, book, publisher))
    max_line = F.max(F.struct("publisher_name", "year_publication", "amount"))
    amounts = (
        lookup_join(delivery, new_titles_df, "title", "anti")
        .groupBy("title")
        .agg(max_line.alias("line"))
    )
    return RuleResult(
        update_from(book, amounts, "title", available_numbers=F.col("line.amount")),
        lookup_join(delivery, new_titles_df, "title", "semi"),
    )


def append_all(
    book: DataFrame, delivery: DataFrame, publisher: DataFrame
) -> RuleResult:
    """Treat every delivery line as a new book, without matching existing editions."""
    return RuleResult(book, delivery)


def compare_rules(
    book: DataFrame, delivery: DataFrame, publisher: DataFrame
) -> DataFrame:
    """Return the existing books whose stock would differ between the add and overwrite rules."""
    stock = F.col("available_numbers")
    restocked = add_by_title_and_year(
        book.withColumn("stock_before", stock), delivery, publisher
    ).books
    baseline = restocked.withColumns(
        {"stock_added": stock, "available_numbers": F.col("stock_before")}
    )
    return (
        overwrite_by_title(materialize(baseline), delivery, publisher)
        .books.filter(~stock.eqNullSafe(F.col("stock_added")))
        .select(
            "book_id", "stock_before", "stock_added", stock.alias("stock_overwritten")
        )
    )


def _add_stock(
    book: DataFrame, delivery: DataFrame, join_keys: list[str]
) -> RuleResult:
    totals = (
        delivery.filter(all_not_null(*join_keys))
        .groupBy(join_keys)
        .agg(F.sum("amount").alias("delivered"))
    )
    updated_stock = F.col("available_numbers") + F.col("delivered")
    return RuleResult(
        update_from(book, totals, join_keys, available_numbers=updated_stock),
        unmatched_lines(delivery, book, join_keys),
    )
