"""Match lending events to returns in the desk feed and flag overdue loans.

A late lending event can shift a loan's start and deadline, making an earlier return eligible. All
events are therefore stored, and each batch recomputes the status of its own loans and of those
whose deadline passes as it advances event time. Events are clustered by loan ID, so a batch scans
only the ID ranges of the affected loans and the lending days that have just become due.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendlake.defaults import LOAN_LIMIT_DAYS
from lendlake.functions.dates import floor_time, is_open, shift_time
from lendlake.functions.nulls import all_not_null
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize
from lendlake.operators.pruning import cluster_by_range, key_range_filter
from lendlake.sources.store import Store
from lendlake.streaming.runtime import Changes, LiveTable, save_batches

EVENTS = LiveTable("loan_event")
CLOCK = LiveTable("feed_clock")
STATUSES = LiveTable("loan_status", key=("book_reader_id",))


def compute_loan_statuses(
    events: DataFrame, as_of: Column, limit: int = LOAN_LIMIT_DAYS
) -> DataFrame:
    """Compute the status at ``as_of`` of each loan with a lending event, given all its events.

    The deadline is midnight UTC at the end of day ``limit``, counting the lending day as day 1.
    """
    loans = (
        events.filter("is_lending")
        .groupBy("book_reader_id")
        .agg(F.min("changed_at").alias("lent_at"))
        .withColumn(
            "deadline", shift_time(_truncate_to_day("lent_at"), timedelta(days=limit))
        )
    )
    returns = (
        lookup_join(events.filter("NOT is_lending"), loans, "book_reader_id")
        .filter("changed_at >= lent_at AND changed_at < deadline")
        .groupBy("book_reader_id")
        .agg(F.min("changed_at").alias("returned_at"))
    )
    status = (
        F.when(all_not_null("returned_at"), "returned")
        .when(as_of >= F.col("deadline"), "overdue")
        .otherwise("pending")
    )
    return loans.join(returns, "book_reader_id", "left").select(
        "book_reader_id", "lent_at", "returned_at", status.alias("status")
    )


def match_returns(
    feed: DataFrame, store: Store, limit: int = LOAN_LIMIT_DAYS
) -> DataStreamWriter:
    """Maintain ``STATUSES`` as of the latest event time (``changed_at``) seen in any message."""

    def compute_changes(batch: DataFrame, snapshot: Store) -> Changes:
        incoming = materialize(
            batch.filter(all_not_null("book_reader_id"))
            .select("book_reader_id", "changed_at", is_open().alias("is_lending"))
            .distinct()
            # Parquet has min/max statistics for numbers, but not for Spark's default timestamps.
            .withColumn("day", F.unix_micros(_truncate_to_day("changed_at")))
        )
        batch_max_time = batch.agg(F.max("changed_at").alias("changed_at"))
        events, as_of = incoming, _latest_time_literal(batch_max_time)
        if snapshot.folders(EVENTS.name):
            history = EVENTS.read(snapshot)
            prev_as_of = _latest_time_literal(CLOCK.read(snapshot))
            as_of = F.greatest(prev_as_of, as_of)
            prev_cutoff, cutoff = (
                F.unix_micros(
                    shift_time(_truncate_to_day(timestamp), timedelta(days=1 - limit))
                )
                for timestamp in (prev_as_of, as_of)
            )
            event_day = F.col("day")
            newly_due = history.filter("is_lending").filter(
                (prev_cutoff < cutoff)
                & (event_day >= prev_cutoff)
                & (event_day < cutoff)
            )
            affected_ids = materialize(
                incoming.union(newly_due).select("book_reader_id").distinct()
            )
            candidates = history.filter(
                key_range_filter(affected_ids, "book_reader_id")
            )
            events = materialize(
                incoming.union(
                    lookup_join(candidates, affected_ids, "book_reader_id", "semi")
                )
            )
        clustered = cluster_by_range(incoming, "book_reader_id", "changed_at")
        return {
            EVENTS: clustered,
            CLOCK: batch_max_time,
            STATUSES: compute_loan_statuses(events, as_of, limit),
        }

    return save_batches("returns", feed, store, compute_changes)


def _latest_time_literal(df: DataFrame) -> Column:
    """Return the latest ``changed_at`` as a literal, so scans can prune on min/max statistics."""
    micros = df.agg(F.unix_micros(F.max("changed_at"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _truncate_to_day(timestamp: Column | str) -> Column:
    return floor_time(timestamp, timedelta(days=1))
