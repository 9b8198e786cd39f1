"""Bulk load tables into a store and profile the loaded data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.integrity.audits import find_key_violations
from lendlake.operators.grouping import union_all
from lendlake.schema import STORED_TABLES, primary_key
from lendlake.sources.store import Store
from lendlake.sources.tables import read_and_track_source


class PrimaryKeyError(ValueError):
    """Raised when a source table has a null or duplicate primary key."""


def load(store: Store, data_dir: str, *run_ids: str) -> None:
    """Fully reload the store from ``data_dir``, failing on null or duplicate primary keys.

    Previously derived data and the history of applied batches are not carried over, but remain
    available in earlier versions.
    """
    store.start_afresh()
    tables = {
        name: read_and_track_source(store, data_dir, name) for name in STORED_TABLES
    }
    if violation := find_key_violations(
        tables, [(name, primary_key(name)) for name in tables]
    ).first():
        raise PrimaryKeyError(
            f"{violation.table_name}.{violation.key_column} is {violation.key_value} in {violation.row_count} rows"
        )
    store.commit(tables, *run_ids)


def profile(store: Store, table_names: Iterable[str]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, scanning each table once.

    ``load`` has validated primary key uniqueness, so keys use a plain count. This avoids the
    largest shuffle.
    """
    profiles = []
    for table_name in table_names:
        df, key = store.read(table_name), primary_key(table_name)
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(column).isNull()).alias("null_count"),
                (F.count if column == key else F.count_distinct)(column).alias(
                    "distinct_count"
                ),
            )
            for column in df.columns
        ]
        profiles.append(
            df.agg(F.array(column_stats).alias("columns")).select(F.inline("columns"))
        )
    return union_all(profiles)
