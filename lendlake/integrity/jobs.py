"""Jobs that audit and repair a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.integrity import audits, deletion, duplicates
from lendlake.schema import STORED_TABLES, primary_key
from lendlake.sources.batches import Batch
from lendlake.sources.store import Append, open_store
from lendlake.sources.tables import current_tables, read_library, read_table


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate keys in the stored tables and the loan feed."""
    tables = read_library(spark, data_dir) | {
        "loan_feed": read_table(spark, data_dir, "loan_feed")
    }
    keys = [(name, primary_key(name)) for name in STORED_TABLES]
    keys += [("loan_feed", "message_id"), ("loan_feed", "book_reader_id")]
    return audits.find_key_violations(tables, keys)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching parent row."""
    return audits.find_foreign_key_violations(read_library(spark, data_dir))


def check_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlong or blank text, invalid stock counts and invalid loan dates."""
    return audits.find_value_violations(read_library(spark, data_dir))


def unreferenced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genres, publishers, authors, readers and books that a child table never references."""
    return audits.find_unreferenced_rows(read_library(spark, data_dir))


def cascade_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply withdrawal requests to all seven tables atomically and list the deleted rows."""
    requests = Batch.of(spark, data_dir, "withdrawal")
    return deletion.apply_deletion_requests(
        open_store(spark, out_dir), data_dir, requests
    )


def merge_duplicate_editions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate editions, consolidating their stock, loans and author credits."""
    store = open_store(spark, out_dir)
    run_id = "merge editions"
    if not store.is_last_run(run_id):
        tables = current_tables(store, data_dir, "book", "book_author", "book_reader")
        store.commit(duplicates.merge_editions(*tables)._asdict(), run_id)
    merged_tables = map(store.read, duplicates.EditionMergeResult._fields)
    return duplicates.summarize_merge(duplicates.EditionMergeResult(*merged_tables))


def remove_repeated_loans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the deduplicated loans and append the removed duplicates to ``repeated_loan``."""
    store = open_store(spark, out_dir)
    run_id = "remove repeated loans"
    (loans,) = current_tables(store, data_dir, "book_reader")
    if not store.is_last_run(run_id):
        deduped = store.prepare("distinct_loan", duplicates.deduplicate_loans(loans))
        tables = {
            "book_reader": deduped.select(loans.columns),
            "distinct_loan": deduped,
            "repeated_loan": Append(duplicates.find_duplicate_loans(loans, deduped)),
        }
        store.commit(tables, run_id)
    return store.read("distinct_loan")
