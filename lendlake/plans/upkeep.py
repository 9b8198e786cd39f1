"""Month-end close: load, merge pre-cutoff changes, delete, archive, merge the rest, count loans."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake import files
from lendlake.circulation import archive, feed
from lendlake.functions.nulls import all_not_null
from lendlake.integrity import deletion
from lendlake.operators.joins import lookup_join
from lendlake.schema import SCHEMAS, STORED_TABLES
from lendlake.sources import bulk_load
from lendlake.sources.batches import Batch
from lendlake.sources.store import Store
from lendlake.sources.tables import table_path


def close_month(store: Store, data_dir: str, closing_day: date) -> None:
    """Run the month-end stages on a store. A restart with the same files skips completed stages."""
    spark = store.spark
    input_tables = (*STORED_TABLES, "loan_feed", "withdrawal")
    fingerprints = (
        files.fingerprint_files(spark, table_path(data_dir, name))
        for name in input_tables
    )
    run_id = " ".join((f"close {closing_day}", *fingerprints))
    feed_batch = Batch.of(spark, data_dir, "loan_feed")
    is_before_cutoff = f"changed_at < TIMESTAMP '{closing_day} 00:00:00Z'"

    if not store.has_run(run_id):
        bulk_load.load(store, data_dir, run_id)
    feed.merge_feed(store, data_dir, feed_batch.where(is_before_cutoff))
    deletion.apply_deletion_requests(
        store, data_dir, Batch.of(spark, data_dir, "withdrawal")
    )
    if not store.has_run(archive_run_id := f"archive for {run_id}"):
        archive.archive_loans(store, data_dir, closing_day, archive_run_id)
    feed.merge_feed(store, data_dir, feed_batch.where(f"NOT ({is_before_cutoff})"))
    feed.count_loans(store, data_dir)


def live_and_archived_loans(store: Store) -> DataFrame:
    """Return each live or archived loan with its ``destination`` and its book's live loan count."""
    loans_df = archive.read_loans_with_destination(store)
    joined_df = lookup_join(
        loans_df, store.read("loan_count").select("book_id", "loans"), "book_id", "left"
    )
    live_loan_count = F.when(
        all_not_null("book_id"), F.coalesce("loans", F.lit(0))
    ).alias("live_book_loans")
    return joined_df.select(
        *SCHEMAS["book_reader"].names, "destination", live_loan_count
    )
