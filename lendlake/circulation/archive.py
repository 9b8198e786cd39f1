"""Archive old returned loans from the live table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sources.saved_tables import find_files_to_rewrite
from lendlake.sources.store import Append, Store
from lendlake.sources.tables import current_tables


def archive_loans(store: Store, data_dir: str, cutoff: date, *run_ids: str) -> None:
    """Move loans returned before ``cutoff`` to ``archived_loan``, partitioned by return month.

    Loans are read from the store, falling back to the data directory. Both tables are updated in
    one commit, so each loan is always in exactly one of them and reruns are idempotent.
    """
    (live_loans,) = current_tables(store, data_dir, "book_reader")
    should_archive = F.col("return_date") < cutoff
    to_archive = live_loans.filter(should_archive).withColumn(
        "return_month", F.date_format("return_date", "yyyy-MM")
    )
    tables = {
        "book_reader": live_loans.filter(
            F.col("return_date").isNull() | ~should_archive
        ),
        # Rebalance to avoid small files while still splitting months too large for one task.
        "archived_loan": Append(
            to_archive.hint("rebalance", "return_month"), "return_month"
        ),
    }
    store.commit(
        {} if "archived_loan" in store and to_archive.isEmpty() else tables, *run_ids
    )


def build_archive_removals(store: Store, loans: DataFrame) -> dict[str, Append]:
    """Build the archive deletes to commit when ``loans`` are written to the live table."""
    if "archived_loan" not in store:
        return {}
    remaining_rows, affected_files = find_files_to_rewrite(
        store, "archived_loan", loans, "book_reader_id"
    )
    rewrite = Append(remaining_rows, "return_month", without_files=affected_files)
    return {"archived_loan": rewrite} if affected_files else {}


def read_loans_with_destination(store: Store) -> DataFrame:
    """Read all loans, with ``destination`` set to ``live`` or to the archive month."""
    archived = store.read("archived_loan").withColumnRenamed(
        "return_month", "destination"
    )
    return archived.unionByName(
        store.read("book_reader").withColumn("destination", F.lit("live"))
    )


def summarize_destinations(store: Store) -> DataFrame:
    """Return the loan count and id range for the live table and each archive partition."""
    return (
        read_loans_with_destination(store)
        .groupBy("destination")
        .agg(
            F.count("*").alias("loans"),
            F.min("book_reader_id").alias("first_id"),
            F.max("book_reader_id").alias("last_id"),
        )
    )
