"""Cutting lineage with tables in the cluster's shared folder.

A written table survives the loss of any executor. Unlike an RDD checkpoint it also has a true
size for the planner to check before a broadcast, and lets later steps prune columns.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendlake import files
from lendlake.session import shared_dir

_scratch_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame]] = ContextVar("scope")


def materialize(
    df: DataFrame,
    replacing: DataFrame | None = None,
    session: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back. It is deleted when the application ends.

    ``replacing`` is the previous iteration's scratch table, which is discarded after the write.
    ``session`` is used to read the table back, and defaults to the session of ``df``.
    ``partition_by`` names a low-cardinality column for partition pruning; it must be the last one.
    """
    spark = session or df.sparkSession
    scratch_dir = f"{shared_dir(spark)}/lendlake-scratch/{uuid4().hex}"
    df.write.parquet(scratch_dir, partitionBy=partition_by)
    fs, path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.deleteOnExit(path)
    table = spark.read.schema(df.schema).parquet(scratch_dir)
    _scratch_dirs[table] = scratch_dir
    _scope.get([]).append(table)
    if replacing is not None:
        discard(replacing)
    return table


def materialize_with_aggregates(df: DataFrame, *aggregates: Column) -> tuple:
    """Materialize ``df`` and return the table, followed by aggregates observed during the write."""
    observation = Observation()
    agg_exprs = [
        aggregate.alias(f"value_{i}") for i, aggregate in enumerate(aggregates)
    ]
    table = materialize(df.observe(observation, *agg_exprs))
    return table, *(observation.get[f"value_{i}"] for i in range(len(agg_exprs)))


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return the table and its row count."""
    return materialize_with_aggregates(df, F.count("*"))


def discard(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if scratch_dir := _scratch_dirs.pop(table, None):
            fs, path = files.resolve_hadoop_path(table.sparkSession, scratch_dir)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Discard the tables materialized in this scope on exit, as long-running applications require.

    Yields a function that retains a table by transferring it to the enclosing scope.
    """
    outer_tables = _scope.get([])
    tables = []
    retained = set()

    def retain(table: DataFrame) -> DataFrame:
        retained.add(table)
        outer_tables.append(table)
        return table

    token = _scope.set(tables)
    try:
        yield retain
    finally:
        _scope.reset(token)
        discard(*(table for table in tables if table not in retained))
