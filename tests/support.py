"""Helpers for building small test tables and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake import files
from lendlake.registry import sql_definition
from lendlake.schema import SCHEMAS


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def interrupted(commit_no: int, after_publishing: bool = False):
    """Inject a crash at the n-th commit, after the data is written; expect the block to raise."""
    publish = files.publish_text
    call_counter = count(1)

    def publish_with_crash(*args):
        should_crash = next(call_counter) == commit_no
        if after_publishing or not should_crash:
            publish(*args)
        if should_crash:
            raise SimulatedCrash("interrupted")

    expect_crash = pytest.raises(Exception, match="interrupted")
    with patch.object(files, "publish_text", publish_with_crash), expect_crash:
        yield


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan as text. Capturing ``explain`` output would not be thread-safe."""
    explain = result.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(result._jdf.queryExecution(), "formatted")


def max_partition_fraction(result: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        row[0] for row in in_order(result.select(F.spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


class JobMetrics(NamedTuple):
    result: list[tuple]
    shuffled_bytes: int
    shuffled_rows: int
    written_rows: int
    most_rows_in_a_task: int
    most_memory_in_a_task: int


def measure_job(
    spark: SparkSession, log_dir: Path, job: Callable[[], DataFrame]
) -> JobMetrics:
    """Run a job and aggregate its task metrics from an event log written to ``log_dir``."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        result = rows(job())
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as lines:
        end_events = (
            line for line in lines if line.startswith('{"Event":"SparkListenerTaskEnd"')
        )
        tasks = [
            task
            for line in end_events
            if (task := json.loads(line).get("Task Metrics"))
        ]
    return JobMetrics(
        result,
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks),
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks),
        sum(task["Output Metrics"]["Records Written"] for task in tasks),
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
        max(task["Peak Execution Memory"] for task in tasks),
    )


def arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a known table name or a DDL string."""
    struct = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(struct, rows), struct)


def dump_lines(dump_id: int, script: str) -> list[tuple]:
    """Split a SQL script into ``dump_line`` rows."""
    return [
        (dump_id, line_no, line)
        for line_no, line in enumerate(script.split("\n"), start=1)
    ]


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple] | None]) -> str:
    """Write all tables as Parquet. Omitted ones are empty; None creates a directory for appends."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        if (records := tables.get(name, [])) is None:
            (data_dir / f"{name}.parquet").mkdir()
        else:
            pq.write_table(arrow_table(schema, records), data_dir / f"{name}.parquet")
    return str(data_dir)


def append_file(data_dir: str, table: str, records: Iterable[tuple]) -> None:
    """Add a Parquet file to a table's directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    file_no = len(list(table_dir.iterdir()))
    pq.write_table(
        arrow_table(SCHEMAS[table], records), table_dir / f"{file_no}.parquet"
    )


def in_order(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in their existing order, with timestamps as naive UTC."""
    table = _strip_timezones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    records = in_order(result) if isinstance(result, DataFrame | pa.Table) else result
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def load(data_dir: str, name: str) -> list[tuple]:
    """Read the rows of a table in ``data_dir``."""
    return in_order(pq.read_table(Path(data_dir, f"{name}.parquet")))


def ids(data_dir: str, name: str) -> set[int]:
    """Read the primary keys of a table in ``data_dir``."""
    return {row[0] for row in load(data_dir, name)}


class Loan(NamedTuple):
    id: int
    book: int | None
    reader: int | None
    start: date | None
    end: date | None
    genre: int | None
    days: int


def load_loans(data_dir: str) -> list[Loan]:
    """Load loans with their book's genre. ``days`` is below 1 for null or reversed dates."""
    genres = {book[0]: book[2] for book in load(data_dir, "book")}
    return [
        Loan(
            *row,
            genres.get(row[1]),
            (row[4] - row[3]).days + 1 if row[3] and row[4] else 0,
        )
        for row in load(data_dir, "book_reader")
    ]


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).to_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_definition(result: DataFrame, job, data_dir: Path | str) -> None:
    """Assert that column names, types and rows match the job's SQL, in order if the SQL sorts."""
    sql = sql_definition(job)
    actual = _strip_timezones(result.toArrow())
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    collect_rows = in_order if "ORDER BY" in sql.rpartition(")")[2] else rows
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(collect_rows(actual), collect_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"[{dtype.value_type}]"
                if pa.types.is_list(dtype := field.type)
                else str(dtype)
            ),
        )
        for field in table.schema
    ]


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))
