"""Sessionize each reader's desk messages into visits.

Spark's session windows emit a session only after the watermark closes it, and then drop its late
messages. Here visits are written immediately, and a late message can extend or merge them at any
time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendlake.functions.dates import floor_time, is_open, shift_time
from lendlake.functions.nulls import all_not_null
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize
from lendlake.sources.store import Store
from lendlake.streaming.desk import deduplicate_messages
from lendlake.streaming.runtime import Changes, LiveTable, save_batches

# A visit merged into another is superseded by a tombstone row with a message count of zero.
VISITS = LiveTable("visit", key=("reader_id", "first_at"))


def merge_visits(visits: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each reader's visits that overlap or are at most ``gap`` apart.

    Visits that start in the same ``gap``-sized time bucket always merge. Pre-aggregating them
    limits the window's input to one row per bucket, even for a very active reader.
    """
    buckets = _aggregate_visits(visits, floor_time("first_at", gap))
    window = Window.partitionBy("reader_id").orderBy("first_at")
    prev_end = F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = buckets.withColumn(
        "is_start", F.col("first_at") > shift_time(prev_end, gap)
    )
    numbered = flagged.withColumn("visit_no", F.count_if("is_start").over(window))
    return _aggregate_visits(numbered, F.col("visit_no"))


def track_visits(feed: DataFrame, store: Store, gap: timedelta) -> DataStreamWriter:
    """Maintain ``VISITS``, rewriting only visits that a batch may affect by reader and time."""

    def compute_changes(batch: DataFrame, snapshot: Store) -> Changes:
        incoming = batch.select(
            "reader_id",
            F.col("changed_at").alias("first_at"),
            F.col("changed_at").alias("last_at"),
            F.lit(1).alias("messages"),
            F.col("is_return").cast("int").alias("return_messages"),
        )
        if not snapshot.folders(VISITS.name):
            return {VISITS: merge_visits(incoming, gap)}

        # A visit's end time never decreases, so this filter cannot hide its latest version.
        cutoff = shift_time(batch.agg(F.min("changed_at")).scalar(), -gap)
        recent = VISITS.history(snapshot).filter(F.col("last_at") >= cutoff)
        reader_ids = batch.select("reader_id").distinct()
        candidates = VISITS.resolve(
            lookup_join(recent, reader_ids, "reader_id", "semi")
        )
        candidates = materialize(candidates.filter("messages > 0"))
        merged = materialize(merge_visits(incoming.unionByName(candidates), gap))
        tombstones = candidates.join(merged, list(VISITS.key), "anti").withColumn(
            "messages", F.lit(0)
        )
        return {VISITS: merged.unionByName(tombstones)}

    messages = feed.filter(all_not_null("reader_id")).select(
        "message_id", "reader_id", "changed_at", (~is_open()).alias("is_return")
    )
    return save_batches(
        "visits", deduplicate_messages(messages), store, compute_changes
    )


def current_visits(store: Store) -> DataFrame:
    """Return all visits so far, including those that may still be in progress."""
    return VISITS.read(store).filter("messages > 0")


def _aggregate_visits(visits: DataFrame, group_key: Column) -> DataFrame:
    return (
        visits.groupBy("reader_id", group_key.alias("together"))
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("messages").alias("messages"),
            F.sum("return_messages").alias("return_messages"),
        )
        .drop("together")
    )
