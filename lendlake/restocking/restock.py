"""Apply a restock: assign ids to new books and commit the result exactly once."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.changes import conform_to_schema, insert, with_new_ids
from lendlake.restocking.delivery import unmatched_lines, with_publisher_id
from lendlake.restocking.rules import Rule
from lendlake.schema import SCHEMAS
from lendlake.sources.batches import Batch
from lendlake.sources.store import Store
from lendlake.sources.tables import copy_run_id, current_tables

# New book ids are assigned in this order, so they do not depend on how the delivery is partitioned.
LINE_ORDER = ["title", "publisher_name", "year_publication", "amount"]
_PURPOSE = "restock"


class UnknownPublisherError(ValueError):
    """Raised in strict mode when a line to be inserted has an unknown publisher."""


class OtherRuleError(ValueError):
    """Raised when the delivery was already applied with a different rule."""


class Restock(NamedTuple):
    """The full updated ``catalogue``, the ``added`` books, and the ``rejected`` delivery lines."""

    catalogue: DataFrame
    added: DataFrame
    rejected: DataFrame


def restock(
    book: DataFrame, delivery: DataFrame, publisher: DataFrame, rule: Rule
) -> Restock:
    """Apply a rule. New books get a null genre; lines with an unknown publisher are rejected."""
    updated_df, lines_df = rule(book, delivery, publisher)
    # Sort rejected lines last so that they consume no ids and the lines are joined only once.
    is_rejected = F.isnull("publisher_id")
    lines_df = with_publisher_id(lines_df, publisher)
    lines_df = with_new_ids(lines_df, book, "book_id", [is_rejected, *LINE_ORDER])
    accepted_df = lines_df.filter(~is_rejected).withColumnRenamed(
        "amount", "available_numbers"
    )
    added_df = conform_to_schema(accepted_df, book.schema)
    return Restock(
        insert(updated_df, added_df),
        added_df,
        lines_df.filter(is_rejected).select(delivery.columns),
    )


def stage_delivery(store: Store, delivery: DataFrame) -> DataFrame:
    """Overwrite the ``new_book`` staging table with the delivery and read it back."""
    store.commit({"new_book": conform_to_schema(delivery, SCHEMAS["new_book"])})
    return store.read("new_book")


def apply_delivery(
    store: Store, data_dir: str, delivery: Batch, rule: Rule, strict: bool = False
) -> Store:
    """Stage and apply the unprocessed part of a delivery, and return the resulting store snapshot.

    If the store has no catalogue, the one in ``data_dir`` is saved to it first. ``book``,
    ``added_book`` and ``rejected_line`` are then written in a single commit. With ``strict``, a
    line that would be rejected raises an error before anything is written.
    """
    book, publisher = current_tables(store, data_dir, "book", "publisher")
    if pending_batch := delivery.unseen(store, _PURPOSE):
        if strict:
            lines_df = rule(book, pending_batch.read(), publisher).lines
            if invalid_line := unmatched_lines(
                lines_df, publisher, ["publisher_name"]
            ).first():
                raise UnknownPublisherError(
                    f"unknown publisher in delivery line {invalid_line.asDict()}"
                )
        if "book" in store:
            store.commit({"new_book": pending_batch.read()})
        else:
            store.commit(
                {"new_book": pending_batch.read(), "book": book}, copy_run_id("book")
            )
        catalogue_df, added_df, rejected_df = restock(
            book, store.read("new_book"), publisher, rule
        )
        tables = {
            "book": catalogue_df,
            "added_book": added_df,
            "rejected_line": rejected_df,
        }
        store.notes["restock rule"] = rule.__name__
        store.commit(tables, *pending_batch.run_ids(_PURPOSE))
    snapshot_after = delivery.outcome(store, _PURPOSE)
    if (applied_rule := snapshot_after.notes["restock rule"]) != rule.__name__:
        raise OtherRuleError(
            f"the delivery was applied by {applied_rule}, not by {rule.__name__}"
        )
    return snapshot_after


def snapshots_around_delivery(store: Store, delivery: Batch) -> tuple[Store, Store]:
    """Return snapshots just before and after a delivery, or the current store twice if pending."""
    if delivery.unseen(store, _PURPOSE):
        return store, store
    snapshot_after = delivery.outcome(store, _PURPOSE)
    return snapshot_after.at(snapshot_after.version - 1), snapshot_after
