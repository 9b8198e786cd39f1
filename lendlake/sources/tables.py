"""Readers for the library's tables in a data folder.

Each table is a file or folder called ``NAME.parquet``. If the same folder contains a store, the
seven stored tables are read from its current version instead. Incoming data, such as a delivery
or the desk feed, is always read from the source files.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from lendlake import files
from lendlake.schema import SCHEMAS, STORED_TABLES
from lendlake.sources.store import Store


class SchemaMismatchError(ValueError):
    """Raised when a table does not match its declared schema."""


class ChangedInputError(ValueError):
    """Raised when a source table has changed since a store was initialised from it."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables with their declared schemas from a single snapshot, in the order given."""
    source = Store(spark, data_dir)
    return [_read(source, name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_tables(spark, data_dir, name)[0]


def read_library(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the seven stored tables, keyed by name."""
    return dict(zip(STORED_TABLES, read_tables(spark, data_dir, *STORED_TABLES)))


def read_validated(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files, raising ``SchemaMismatchError`` for mistyped or missing columns.

    A missing column would otherwise be read as all null.
    """
    dtypes = dict(
        spark.read.parquet(table_path(data_dir, name), mergeSchema=True).dtypes
    )
    mismatches = [
        f"{field.name} is {dtypes.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in SCHEMAS[name]
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return _read_files(spark, data_dir, name)


def current_tables(store: Store, data_dir: str, *names: str) -> list[DataFrame]:
    """Read a job's input tables from its output ``store``, falling back to the data folder.

    The store records a fingerprint of each table's source. A changed source raises
    ``ChangedInputError``, because its rows would otherwise be silently ignored.
    """
    source, tables = Store(store.spark, data_dir), []
    for name in names:
        if name in store:
            _check_source_unchanged(store, source, name)
            tables.append(_read_saved(store, name))
        else:
            store.notes[f"origin of {name}"] = _source_fingerprint(source, name)
            tables.append(_read(source, name))
    return tables


def read_and_track_source(store: Store, data_dir: str, name: str) -> DataFrame:
    """Read a table with ``read_validated`` and record its source fingerprint in the store."""
    df = read_validated(store.spark, data_dir, name)
    path = table_path(data_dir, name)
    store.notes[f"origin of {name}"] = {
        path: files.fingerprint_files(store.spark, path)
    }
    return df


def table_version(store: Store, name: str) -> str:
    """Return a version hash that changes whenever the table from ``current_tables`` does."""
    folders = store.folders(name)
    run_id = copy_run_id(name)
    is_copy = store.has_run(run_id) and store.after(run_id).folders(name) == folders
    parts = (
        store.notes[f"origin of {name}"].values()
        if is_copy or name not in store
        else folders
    )
    return sha256(
        " ".join(part.removeprefix(store.root) for part in parts).encode()
    ).hexdigest()


def copy_run_id(name: str) -> str:
    """Return the run ID that marks a committed table as an unmodified copy of its source."""
    return f"copy {name}"


def _source_fingerprint(source: Store, name: str) -> dict[str, str]:
    paths = (
        source.folders(name)
        if _is_saved(source, name)
        else [table_path(source.root, name)]
    )
    return {path: files.fingerprint_files(source.spark, path) for path in paths}


def _check_source_unchanged(store: Store, source: Store, name: str) -> None:
    spark = store.spark
    origin = store.notes.get(f"origin of {name}")
    source_exists = _is_saved(source, name) or files.exists(
        spark, table_path(source.root, name)
    )
    if (
        not origin
        or not source_exists
        or files.is_same_path(spark, source.root, store.root)
    ):
        return
    if set(_source_fingerprint(source, name).values()) == set(origin.values()):
        return
    # Accept identical rows in another folder. This check needs the original files to be intact.
    if all(
        files.exists(spark, path)
        and files.fingerprint_files(spark, path) == origin[path]
        for path in origin
    ):
        original = spark.read.schema(SCHEMAS[name]).parquet(*origin)
        current = _read(source, name)
        if original.exceptAll(current).union(current.exceptAll(original)).isEmpty():
            return
    raise ChangedInputError(
        f"{name} in {source.root} is not what {store.root} started from: run load_tables to start "
        "afresh, or take the table out of the data folder to go on with the saved one"
    )


def _read(source: Store, name: str) -> DataFrame:
    if _is_saved(source, name):
        return _read_saved(source, name)
    return _read_files(source.spark, source.root, name)


def _is_saved(store: Store, name: str) -> bool:
    return name in STORED_TABLES and name in store


def _read_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _read_saved(store: Store, name: str) -> DataFrame:
    df = store.read(name)
    if df.columns != SCHEMAS[name].names:
        raise SchemaMismatchError(
            f"{name} has the columns {df.columns}; see pool_branches"
        )
    return df
