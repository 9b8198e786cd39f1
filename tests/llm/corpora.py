"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.registry import sql_definition
from tests.support import make_df, physical_plan, rows

# Column names used internally by the operators that could collide with a caller's columns.
CLASHING_COLUMNS = """
    block count component_id entities host ids item_id keep_id kept key length name place position
    row rule score size spans start template verdict width words
""".split()


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random lowercase words. Different seeds share no word sequences."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éñü"
    return [
        "".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(num_words)
    ]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (name for name in CLASHING_COLUMNS if name not in df.columns)
    return df.withColumns({name: F.lit(f"my {name}") for name in extra_columns})


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame that includes all CLASHING_COLUMNS."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string", records).repartition(3)
    )


def collect_doc_ids(df: DataFrame) -> list[int | None]:
    return [doc_id for doc_id, in rows(df.select("doc_id"))]


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )


def assert_matches_sql(spark: SparkSession, job, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").to_view("documents")
        expected = pa.table(connection.sql(sql_definition(job)))
    actual = job(spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert rows(actual) == rows(expected)
