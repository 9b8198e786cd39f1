"""Cascading deletes across foreign keys."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.nulls import all_not_null, select_non_null
from lendlake.integrity.audits import row_identifier_columns
from lendlake.operators.grouping import union_all
from lendlake.operators.joins import is_small, natural_lookup_join
from lendlake.operators.lineage import materialize
from lendlake.schema import FOREIGN_KEYS, STORED_TABLES, parents, primary_key
from lendlake.sources.batches import Batch
from lendlake.sources.store import Store
from lendlake.sources.tables import current_tables


class DeletionResult(NamedTuple):
    """The ``remaining`` tables by name, and a ``log`` with one row for each deleted row."""

    remaining: dict[str, DataFrame]
    log: DataFrame


def cascade_delete(
    tables: Mapping[str, DataFrame], requests: DataFrame
) -> DeletionResult:
    """Delete the rows whose primary keys appear in ``requests``, cascading to dependent rows.

    A request for a nonexistent row deletes nothing, not even orphaned rows that still reference it.
    Tables are joined only to the ids being deleted, so small deletes never shuffle large tables.
    """
    remaining, logs, deleted_ids = {}, [], {}
    for name in STORED_TABLES:
        table, key = tables[name], primary_key(name)
        ids_by_reason = {
            f"lost_{parent}": deleted_ids[parent] for parent in parents(name)
        }
        if key in requests.columns:
            ids_by_reason["requested"] = select_non_null(requests, key).distinct()

        lookups = (
            ids.withColumn(reason, F.lit(True)) for reason, ids in ids_by_reason.items()
        )
        flagged = natural_lookup_join(table, *lookups, how="left")
        if not all(map(is_small, ids_by_reason.values())):
            # Materialize so the log and the remaining rows do not each repeat the shuffles.
            flagged = materialize(flagged)
        is_deleted = F.coalesce(*ids_by_reason, F.lit(False))
        is_requested = (
            all_not_null("requested") if "requested" in ids_by_reason else F.lit(False)
        )
        log = flagged.filter(is_deleted).select(
            *row_identifier_columns(name), is_requested.alias("requested")
        )
        if any(fk.parent == name for fk in FOREIGN_KEYS):
            log = materialize(log)
            deleted_ids[name] = log.select(F.col("row_id").alias(key))
        logs.append(log)
        remaining[name] = flagged.filter(~is_deleted).select(table.columns)
    return DeletionResult(remaining, union_all(logs))


def apply_deletion_requests(store: Store, data_dir: str, requests: Batch) -> DataFrame:
    """Apply unprocessed deletion requests in a single commit and return its ``deleted_row`` log.

    Tables already in the store are not rewritten if none of their rows are deleted.
    """
    tables = dict(zip(STORED_TABLES, current_tables(store, data_dir, *STORED_TABLES)))
    if new_requests := requests.unseen(store, "withdraw"):
        remaining, log = cascade_delete(tables, new_requests.read())
        if stored := {name for name in remaining if name in store}:
            log = store.prepare("deleted_row", log)
            for name in stored - {
                name for name, in log.select("table_name").distinct().collect()
            }:
                del remaining[name]
        store.commit(
            {**remaining, "deleted_row": log}, *new_requests.run_ids("withdraw")
        )
    return requests.outcome(store, "withdraw").read("deleted_row")
