"""Reads and upserts that depend on the physical file layout of saved tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.changes import insert
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize
from lendlake.operators.pruning import cluster_by_range, key_range_filter
from lendlake.sources.store import Append, Store, path_in_store

# Spark part file names contain the partition index and a file counter within that partition.
_PART_FILE_PATTERN = r"^part-([0-9]+)-.*[-.]c([0-9]+)\."


def read_in_order(store: Store, table_name: str) -> DataFrame:
    """Read a table that was written sorted, prepending a ``line_no`` column with that order.

    Line numbers are derived from per-file row counts, which avoids sorting the rows.
    """
    file_indices = (
        F.regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, group)
        for group in (1, 2)
    )
    file_key = F.array(*(index.cast("int") for index in file_indices)).alias("_file")
    df = store.read(
        table_name, extra=[file_key, F.col("_metadata.row_index").alias("_index")]
    )
    row_offset = F.sum("count").over(Window.orderBy("_file")) - F.col("count")
    file_offsets = materialize(
        df.groupBy("_file").count().select("_file", row_offset.alias("_earlier"))
    )
    line_no = (F.col("_earlier") + F.col("_index") + 1).alias("line_no")
    return lookup_join(df, file_offsets, "_file").select(line_no, *df.columns[:-2])


def prepare_upsert(
    store: Store, table_name: str, updates: DataFrame, key: str
) -> Append:
    """Build an ``Append`` that upserts ``updates`` into a saved table by primary ``key``.

    Only files containing a matching key are rewritten. Files are clustered by key, so recent keys
    are concentrated in a few files. ``updates`` is evaluated multiple times and should be cheap to
    read.
    """
    if not store.folders(table_name):
        return Append(cluster_by_range(updates, key))
    unchanged_rows, affected_files = find_files_to_rewrite(
        store, table_name, updates, key
    )
    return Append(
        cluster_by_range(insert(unchanged_rows, updates), key),
        without_files=affected_files,
    )


def find_files_to_rewrite(
    store: Store, table_name: str, updates: DataFrame, key: str
) -> tuple[DataFrame, set[str]]:
    """Find the files containing a key in ``updates``, and return their unmatched rows and paths."""
    target = store.read(table_name, extra=[F.col("_metadata.file_path").alias("_file")])
    keys = updates.select(key)
    matched_rows = target.filter(key_range_filter(keys, key)).join(keys, key, "semi")
    affected_files = [
        path for path, in matched_rows.select("_file").distinct().collect()
    ]
    unchanged_rows = target.filter(F.col("_file").isin(affected_files)).join(
        keys, key, "anti"
    )
    return unchanged_rows.select(target.columns).drop("_file"), set(
        map(path_in_store, affected_files)
    )
