"""Incremental table updates from the lending desks' message feed.

Messages can arrive days late or as duplicates, and each must be counted exactly once. These jobs
therefore set no watermark, because a watermark bounds state by dropping late data.
"""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendlake.circulation.feed import get_latest_messages, parse_message_dates
from lendlake.circulation.loans import with_genre
from lendlake.functions.dates import floor_time, is_open, parse_date
from lendlake.operators.joins import natural_lookup_join
from lendlake.sources.store import Store
from lendlake.streaming.runtime import Changes, LiveTable, save_batches

ACCEPTED = LiveTable("accepted_message")
QUARANTINED = LiveTable("quarantined_message")
LOAN_STATES = LiveTable("loan_state", key=("book_reader_id",))
HOURLY_ACTIVITY = LiveTable(
    "hourly_activity", key=("hour_start", "genre_id"), summed=True
)


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``message_id``, keeping every ID seen in streaming state.

    Each Arrow batch is deduplicated before the shuffle, so that a desk repeatedly resending one
    message cannot overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(batch["message_id"].unique(), batch["message_id"])
            )

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["message_id"]
    )


def with_status(messages: DataFrame, book: DataFrame, reader: DataFrame) -> DataFrame:
    """Add a ``status`` column with each message's first validation failure, or ``ok``."""
    lookups = [
        table.select(f"{name}_id", F.lit(True).alias(f"{name}_exists"))
        for name, table in (("book", book), ("reader", reader))
    ]
    borrow_date = parse_date("borrow_date")
    return_date = parse_date("return_date")
    status = (
        F.when(F.col("book_reader_id").isNull(), "no_loan_id")
        .when(borrow_date.isNull() | (~is_open() & return_date.isNull()), "bad_date")
        .when(return_date < borrow_date, "return_before_borrow")
        .when(F.col("book_exists").isNull(), "unknown_book")
        .when(F.col("reader_exists").isNull(), "unknown_reader")
        .otherwise("ok")
    )
    joined = natural_lookup_join(messages, *lookups, how="left")
    return joined.select(*messages.columns, status.alias("status"))


def ingest_messages(
    feed: DataFrame, book: DataFrame, reader: DataFrame, store: Store
) -> DataStreamWriter:
    """Append parsed valid messages to ``ACCEPTED`` and raw invalid ones to ``QUARANTINED``."""

    def compute_changes(messages: DataFrame, _: Store) -> Changes:
        validated = with_status(messages, book, reader)
        return {
            ACCEPTED: parse_message_dates(validated.filter("status = 'ok'")).drop(
                "status"
            ),
            QUARANTINED: validated.filter("status <> 'ok'"),
        }

    return save_batches("intake", deduplicate_messages(feed), store, compute_changes)


def intake_log(store: Store) -> DataFrame:
    """Return every ingested message with its parsed dates and validation status."""
    accepted = ACCEPTED.read(store).withColumn("status", F.lit("ok"))
    return accepted.unionByName(parse_message_dates(QUARANTINED.read(store))).select(
        "message_id", "book_reader_id", "borrow_date", "return_date", "status"
    )


def track_loans(feed: DataFrame, loans: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each loan's latest message into ``LOAN_STATES``, seeded from the stored loans.

    Closed loans are not seeded, because a message that reopens one carries its full state.
    """

    def to_state_changes(df: DataFrame) -> Changes:
        states = df.select(
            "book_reader_id", "book_id", "reader_id", is_open().alias("is_open")
        )
        return {LOAN_STATES: states}

    return save_batches(
        "loan_states",
        get_latest_messages(feed),
        store,
        lambda latest_messages, _: to_state_changes(latest_messages),
        initial=to_state_changes(loans.filter(is_open())),
    )


def open_loans_by_reader(store: Store) -> DataFrame:
    """Count the open loans and distinct books on loan for each reader."""
    return (
        LOAN_STATES.read(store)
        .filter("is_open AND reader_id IS NOT NULL")
        .groupBy("reader_id")
        .agg(
            F.count("*").alias("open_loans"), F.count_distinct("book_id").alias("books")
        )
    )


def count_hourly(feed: DataFrame, book: DataFrame, store: Store) -> DataStreamWriter:
    """Count lending and return events in ``HOURLY_ACTIVITY`` by genre and UTC event hour."""

    def compute_changes(messages: DataFrame, _: Store) -> Changes:
        hour = floor_time("changed_at", timedelta(hours=1)).alias("hour_start")
        grouped = with_genre(messages, book).groupBy(hour, "genre_id")
        return {
            HOURLY_ACTIVITY: grouped.agg(
                F.count_if(is_open()).alias("lend_messages"),
                F.count("return_date").alias("return_messages"),
            )
        }

    return save_batches(
        "hourly_activity", deduplicate_messages(feed), store, compute_changes
    )
