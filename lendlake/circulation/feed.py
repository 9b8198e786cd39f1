"""Apply the lending desks' change feed to the loan table and its derived counts.

Each message contains the full state of one loan. Messages can be late, out of order or duplicated,
so conflicts are resolved by latest event time, with ties broken by the highest message id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.circulation.archive import build_archive_removals
from lendlake.functions.dates import is_open, parse_date
from lendlake.functions.nulls import all_not_null
from lendlake.operators.changes import conform_to_schema, upsert
from lendlake.operators.lineage import materialize, scratch_scope
from lendlake.operators.pruning import cluster_by_range, key_range_filter
from lendlake.sources.batches import Batch
from lendlake.sources.saved_tables import prepare_upsert
from lendlake.sources.store import Append, Store
from lendlake.sources.tables import current_tables, table_version

_KEY = "book_reader_id"
_ORDERING_COLUMNS = ("changed_at", "message_id")
STATE_COLUMNS = ("book_id", "reader_id", "borrow_date", "return_date")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each loan. Supports batch and streaming DataFrames."""
    return (
        feed.filter(all_not_null("book_reader_id"))
        .groupBy("book_reader_id")
        .agg(F.max(F.struct(*_ORDERING_COLUMNS, *STATE_COLUMNS)).alias("winner"))
        .select("book_reader_id", "winner.*")
    )


def parse_message_dates(messages: DataFrame) -> DataFrame:
    """Parse the borrow and return date strings; malformed values become null."""
    return messages.withColumns(
        {name: parse_date(name) for name in ("borrow_date", "return_date")}
    )


def merge_feed(store: Store, data_dir: str, feed: Batch) -> None:
    """Upsert unprocessed messages into the store's loans, initialised from ``data_dir`` if absent.

    ``merged_message`` tracks the latest message per loan, and only newer messages are applied.
    Stale messages therefore cannot revert a loan, and a deleted or archived loan is restored only
    by a newer message. Messages with a null loan id are written to ``message_without_loan``.
    """
    (loans,) = current_tables(store, data_dir, "book_reader")
    if not (pending := feed.unseen(store, "merge")):
        return
    with scratch_scope():
        latest = _filter_newer_messages(
            store, "merged_message", materialize(get_latest_messages(pending.read()))
        )
        updates = conform_to_schema(parse_message_dates(latest), loans.schema)
        if "book_reader" in store:
            merged = prepare_upsert(store, "book_reader", updates, _KEY)
        else:
            merged = cluster_by_range(upsert(loans, updates, _KEY), _KEY)

        null_key_rows = pending.read().filter(F.col(_KEY).isNull()).distinct()
        if "message_without_loan" in store:
            null_key_rows = null_key_rows.join(
                store.read("message_without_loan"), "message_id", "anti"
            )
        tables = {
            "book_reader": merged,
            "merged_message": prepare_upsert(store, "merged_message", latest, _KEY),
            "message_without_loan": Append(null_key_rows),
        }
        store.commit(
            tables | build_archive_removals(store, updates), *pending.run_ids("merge")
        )


def count_loans(store: Store, data_dir: str) -> DataFrame:
    """Fully recompute ``loan_count`` if it is missing or stale, and return the current loans."""
    (loans,) = current_tables(store, data_dir, "book_reader")
    version = table_version(store, "book_reader")
    if store.notes.get("counted loans") != version:
        store.notes |= {
            "counted loans": version,
            "counted in version": store.version + 1,
        }
        store.commit(
            {"loan_count": _sum_count_deltas(_build_count_deltas(loans, +1, before=1))}
        )
    return loans


def refresh_counts(store: Store, data_dir: str, feed: Batch) -> None:
    """Incrementally update ``loan_count`` to reflect this feed and all previously counted feeds.

    Only loans with a newer message are affected: their previous state is subtracted and their new
    state is added. Messages already merged into the loan table are included in the base count.
    """
    loans = count_loans(store, data_dir)
    run_key = f"count since version {store.notes['counted in version']}"
    if not (pending := feed.unseen(store, run_key)):
        return
    with scratch_scope():
        messages, has_prior_run = pending.read(), store.has_run(run_key)
        if "counted_message" in store and not has_prior_run:
            messages = messages.unionByName(store.read("counted_message"))
        latest = _filter_newer_messages(
            store, "merged_message", materialize(get_latest_messages(messages))
        )
        if has_prior_run:
            latest = _filter_newer_messages(store, "counted_message", latest)
        in_key_range = key_range_filter(latest, _KEY)
        previous = loans.filter(in_key_range)
        if has_prior_run:
            previous = upsert(
                previous,
                parse_message_dates(store.read("counted_message").filter(in_key_range)),
                _KEY,
            )

        counts = _sum_count_deltas(
            store.read("loan_count")
            .unionByName(_build_count_deltas(previous.join(latest, _KEY, "semi"), -1))
            .unionByName(_build_count_deltas(parse_message_dates(latest), +1))
        ).filter("loans_before > 0 OR loans > 0")
        counted_messages = (
            prepare_upsert(store, "counted_message", latest, _KEY)
            if has_prior_run
            else latest
        )
        tables = {"loan_count": counts, "counted_message": counted_messages}
        store.commit(tables, run_key, *pending.run_ids(run_key))


def _filter_newer_messages(store: Store, table: str, messages: DataFrame) -> DataFrame:
    """Keep messages that are newer than the one saved in ``table`` for the same loan, if any."""
    if table not in store:
        return messages
    saved = store.read(table).filter(key_range_filter(messages, _KEY))
    saved_versions = saved.select(_KEY, F.struct(*_ORDERING_COLUMNS).alias("standing"))
    is_newer = F.col("standing").isNull() | (
        F.struct(*_ORDERING_COLUMNS) > F.col("standing")
    )
    return materialize(
        messages.join(saved_versions, _KEY, "left").filter(is_newer).drop("standing")
    )


def _build_count_deltas(loans: DataFrame, sign: int, before: int = 0) -> DataFrame:
    return loans.filter(all_not_null("book_id")).select(
        "book_id",
        F.lit(before).alias("loans_before"),
        F.lit(sign).alias("loans"),
        F.when(is_open(), sign).otherwise(0).alias("open_loans"),
    )


def _sum_count_deltas(deltas: DataFrame) -> DataFrame:
    count_cols = ("loans_before", "loans", "open_loans")
    return deltas.groupBy("book_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
