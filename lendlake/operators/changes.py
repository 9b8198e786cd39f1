"""INSERT, UPDATE and upsert operations that return the modified table as a new DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.operators.joins import lookup_join
from lendlake.operators.running import Order, with_row_number


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with nulls."""
    padded_df = df.withColumns(
        {name: F.lit(None) for name in set(schema.names) - set(df.columns)}
    )
    return padded_df.select(
        [F.col(field.name).cast(field.dataType) for field in schema]
    )


def with_new_ids(df: DataFrame, target: DataFrame, key: str, order: Order) -> DataFrame:
    """Assign consecutive ``key`` values in ``order``, starting after the maximum in ``target``."""
    max_id = target.agg(F.max(key)).first()[0] or 0
    return with_row_number(df, key, order).withColumn(key, max_id + F.col(key))


def insert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append ``source`` to ``target``, matching columns by name."""
    return target.unionByName(conform_to_schema(source, target.schema))


def update_from(
    target: DataFrame, source: DataFrame, on: str | Sequence[str], **assignments: Column
) -> DataFrame:
    """Apply the equivalent of ``UPDATE target SET assignments FROM source``.

    ``source`` must have at most one row per join key. Assignments can reference columns from both
    sides, and may set a matched row's values to null.
    """
    joined_df = lookup_join(
        target, source.withColumn("_matched", F.lit(True)), on, "left"
    )
    updates = {
        name: F.when(F.col("_matched"), value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return joined_df.withColumns(updates).select(target.columns)


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert ``source`` into ``target`` by primary key: replace matching rows, insert the rest."""
    return insert(
        target.join(source.select(key), key, "anti").select(target.columns), source
    )


def before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union two versions of a table, labelled by a leading ``phase`` column."""
    return before.select(F.lit("before").alias("phase"), "*").unionByName(
        after.select(F.lit("after").alias("phase"), "*")
    )
