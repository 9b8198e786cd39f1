"""Jobs for loading, saving and exporting tables."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.schema import SCHEMAS, STORED_TABLES
from lendlake.sources import bulk_load, dump_export, pooling, sql_dump
from lendlake.sources.scripts import read_dumps
from lendlake.sources.store import Append, Store, open_store
from lendlake.sources.tables import current_tables, read_validated, read_table


def scan_table(
    spark: SparkSession, data_dir: str, table: str = "book_reader"
) -> DataFrame:
    """Read one table in full."""
    return read_table(spark, data_dir, table)


def save_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, table: str = "book"
) -> DataFrame:
    """Save one table as a new version of the store, and read it back."""
    store = open_store(spark, out_dir)
    store.commit({table: _read_validated_table(store, data_dir, table)})
    return store.read(table)


def recreate_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "book_author",
) -> DataFrame:
    """Drop a saved table, recreate it with its declared schema, and reload its rows."""
    store = open_store(spark, out_dir)
    truncate_run_id = f"empty {table}"
    # If the last run was interrupted between the two commits, recover from the previous version.
    source_store = (
        store.at(store.version - 1) if store.is_last_run(truncate_run_id) else store
    )
    df = _read_validated_table(source_store, data_dir, table)
    if source_store is store:
        store.commit({table: SCHEMAS[table]}, truncate_run_id)
    store.commit({table: Append(df)})
    return store.read(table)


def load_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and load the seven tables, and return a column profile of the stored data."""
    store = open_store(spark, out_dir)
    bulk_load.load(store, data_dir)
    return bulk_load.profile(store, STORED_TABLES)


def load_sql_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load SQL dump scripts into seven typed tables, and return every loaded value."""
    parsed_rows = sql_dump.parse_rows(read_dumps(spark, data_dir))
    sql_dump.save_tables(open_store(spark, out_dir), parsed_rows)
    return sql_dump.loaded_values(parsed_rows)


def check_sql_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a SQL dump load, and return a summary per branch and table."""
    return sql_dump.load_summary(sql_dump.parse_rows(read_dumps(spark, data_dir)))


def pool_branches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge branch dumps into one dataset for all jobs, and return each branch's ID ranges."""
    store = open_store(spark, out_dir)
    parsed_rows = sql_dump.parse_rows(read_dumps(spark, data_dir))
    pooling.save_pooled(store, parsed_rows)
    return store.read("branch_ids")


def export_sql_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the seven tables as a reloadable SQL dump, and return the exported rows."""
    store = open_store(spark, out_dir)
    tables = current_tables(store, data_dir, *STORED_TABLES)
    dump_export.export(store, dict(zip(STORED_TABLES, tables)))
    return store.read("exported_row")


def _read_validated_table(store: Store, data_dir: str, table: str) -> DataFrame:
    """Read a table with all committed changes, validating it if it still comes from raw files."""
    if table not in STORED_TABLES:
        return read_validated(store.spark, data_dir, table)
    if table not in store and table not in Store(store.spark, data_dir):
        read_validated(store.spark, data_dir, table)
    return current_tables(store, data_dir, table)[0]
