"""Versioned storage with atomic commits across multiple Parquet tables.

Spark cannot overwrite a table that it is reading, and an interrupted overwrite loses the old
rows. A job therefore writes to new folders and then publishes a small manifest that lists the
folders of every table::

    ROOT/tables/NAME/ID/      immutable Parquet files written by Spark
    ROOT/versions/N.json      manifest of each table's folders and the runs committed so far

Nothing is ever deleted, so earlier versions stay readable.
"""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake import files
from lendlake.operators.grouping import union_all
from lendlake.session import shared_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Append:
    """Rows to append to a table, optionally replacing some of its existing data.

    The rows replace the last ``in_place_of`` folders and the data files in ``without_files``.
    """

    rows: DataFrame
    partition_by: str | None = None
    in_place_of: int = 0
    without_files: Collection[str] = ()


@dataclass(frozen=True)
class TextOutput:
    """A single-column DataFrame to write as UTF-8 text files instead of Parquet."""

    lines: DataFrame


TableContent = DataFrame | Append | TextOutput | StructType


class Store:
    """A snapshot of the tables under ``root`` at ``version``, which defaults to the latest.

    The snapshot advances only with its own commits. If another writer has committed in the
    meantime, ``commit`` raises ``FileExistsError`` to prevent a lost update.
    ``notes`` holds small metadata values shared between jobs and is saved with every commit.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root
        self.version = self._latest_version() if version is None else version
        self._tables = {}
        self._runs = {}
        self.notes = {}
        self._prepared = {}
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._version_path(self.version))
            )
            self._tables = manifest["tables"]
            self._runs = manifest["runs"]
            self.notes = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def has_run(self, run_id: str, step: int = 0) -> bool:
        """Return whether the run has committed ``step`` or a later step."""
        return run_id in self._runs and self._runs[run_id]["step"] >= step

    def is_last_run(self, run_id: str) -> bool:
        """Return whether the run committed the current version, so nothing has changed since."""
        return run_id in self._runs and self._runs[run_id]["version"] == self.version

    def at(self, version: int) -> "Store":
        """Return a snapshot of the store at an earlier version."""
        return Store(self.spark, self.root, version)

    def after(self, *run_ids: str) -> "Store":
        """Return a snapshot of the store as of the latest commit by any of the given runs."""
        return self.at(max(self._runs[run_id]["version"] for run_id in run_ids))

    def folders(self, name: str) -> list[str]:
        """List a table's folders, oldest first. Partly replaced folders are listed file by file."""
        folders = self._tables[name]["folders"] if name in self else []
        return [f"{self.root}/{folder}" for folder in folders]

    def read(
        self, name: str, last_n: int | None = None, extra: Sequence[Column] = ()
    ) -> DataFrame:
        """Read a stored table, or only its ``last_n`` most recent folders.

        The ``extra`` columns are added at the scan, where they can use Spark's ``_metadata``.
        """
        schema = self._schema(name)
        entry = self._tables[name]
        paths = entry["folders"][-last_n:] if last_n else entry["folders"]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)

        def load(relative_paths: Collection[str], **options: str) -> DataFrame:
            full_paths = [f"{self.root}/{path}" for path in relative_paths]
            fmt = entry.get("format", "parquet")
            return self.spark.read.load(full_paths, fmt, schema, **options).select(
                "*", *extra
            )

        if not entry["partition_by"]:
            return load(paths)
        by_folder = groupby(paths, lambda path: "/".join(path.split("/")[:3]))
        return union_all(
            load(group, basePath=f"{self.root}/{base}") for base, group in by_folder
        )

    def read_or(self, name: str, default: DataFrame) -> DataFrame:
        """Read a stored table, or return ``default`` if it does not exist yet."""
        df = self.read(name) if name in self else default
        if df.columns != default.columns:
            raise ValueError(
                f"the saved {name} has columns {df.columns}, not {default.columns}"
            )
        return df

    def prepare(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Stage a table before its commit and read it back, so other tables can derive from it.

        Committing the returned DataFrame publishes the staged files without rewriting them.
        """
        folder = self._new_folder(name, df, compression=compression)
        staged = self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}")
        self._prepared[staged] = folder
        return staged

    def start_afresh(self) -> None:
        """Exclude all existing tables, runs and notes from the next commit, for a full reload."""
        self._tables, self._runs, self.notes = (
            {},
            {},
            {"started_in_version": self.version + 1},
        )

    def commit(
        self, tables: Mapping[str, TableContent], *run_ids: str, step: int = 0
    ) -> None:
        """Write the tables in parallel and publish them atomically as a new version.

        A DataFrame overwrites the named table, and a bare schema recreates it empty. Other tables
        are left unchanged. ``run_ids`` and ``step`` are recorded for ``has_run``.
        """
        with ThreadPoolExecutor() as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(self._write), name, content
                )
                for name, content in tables.items()
            }
        run = {"step": step, "version": self.version + 1}
        manifest = {
            "tables": self._tables
            | {name: future.result() for name, future in futures.items()},
            "runs": self._runs | dict.fromkeys(run_ids, run),
            "notes": self.notes,
        }
        files.publish_text(
            self.spark, self._version_path(self.version + 1), json.dumps(manifest)
        )
        self._tables, self._runs = manifest["tables"], manifest["runs"]
        self.version += 1

    def _write(self, name: str, content: TableContent) -> dict:
        folders, partition_by, fmt = [], None, "parquet"
        if isinstance(content, TextOutput):
            content, fmt = content.lines, "text"
        if isinstance(content, Append):
            existing = self._tables[name]["folders"] if name in self else []
            if (
                existing
                and content.rows.schema.toNullable() != self._schema(name).toNullable()
            ):
                raise ValueError(f"cannot append {content.rows.dtypes} to table {name}")
            for folder in existing[: len(existing) - content.in_place_of]:
                folders += self._without(folder, content.without_files)
            content, partition_by = content.rows, content.partition_by
        if isinstance(content, DataFrame):
            staged_folder = self._prepared.get(content)
            folders.append(
                staged_folder or self._new_folder(name, content, partition_by, fmt)
            )
            content = content.schema
        schema = content.jsonValue()
        return {
            "folders": folders,
            "schema": schema,
            "partition_by": partition_by,
            "format": fmt,
        }

    def _without(self, folder: str, excluded_files: Collection[str]) -> list[str]:
        """Return the folder itself, or its remaining files if it contains any excluded files."""
        if not any(path.startswith(folder) for path in excluded_files):
            return [folder]
        paths = map(
            path_in_store,
            files.list_data_files(self.spark, f"{self.root}/{folder}").values(),
        )
        return [path for path in paths if path not in excluded_files]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _new_folder(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        fmt: str = "parquet",
        compression: str | None = None,
    ) -> str:
        folder = f"tables/{name}/{uuid4().hex}"
        writer = (
            df.write.option("compression", compression) if compression else df.write
        )
        writer.save(f"{self.root}/{folder}", fmt, partitionBy=partition_by)
        return folder

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def _latest_version(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        version, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._version_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def path_in_store(uri: str) -> str:
    """Return a data file's path relative to the store root."""
    return "".join(uri.rpartition("/tables/")[1:]).lstrip("/")


def open_store(spark: SparkSession, out_dir: str | None) -> Store:
    """The store in ``out_dir``, or a new one in the cluster's shared folder."""
    if not out_dir:
        out_dir = f"{shared_dir(spark)}/lendlake-output/{uuid4().hex}"
        log.info("saving to a new store in %s", out_dir)
    return Store(spark, out_dir)
