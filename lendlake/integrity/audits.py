"""Audits for key and value constraint violations. Each takes a mapping of table name to table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.nulls import all_not_null, select_non_null
from lendlake.operators.grouping import union_all
from lendlake.operators.joins import lookup_join
from lendlake.schema import FOREIGN_KEYS, TEXT_LIMITS, primary_key

Tables = Mapping[str, DataFrame]


def find_key_violations(tables: Tables, keys: Iterable[tuple[str, str]]) -> DataFrame:
    """Find null and duplicate values of each ``(table, column)`` key, with their row counts."""
    return union_all(
        tables[name]
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count("*").alias("row_count"))
        .filter("key_value IS NULL OR row_count > 1")
        .select(F.lit(name).alias("table_name"), F.lit(column).alias("key_column"), "*")
        for name, column in keys
    )


def find_foreign_key_violations(tables: Tables) -> DataFrame:
    """Find non-null foreign keys with no matching parent row."""
    counts = _row_counts({fk.parent: tables[fk.parent] for fk in FOREIGN_KEYS})
    violations = []
    for fk in FOREIGN_KEYS:
        children = select_non_null(tables[fk.child], primary_key(fk.child), fk.column)
        parent_keys = tables[fk.parent].select(fk.column)
        orphans = lookup_join(
            children, parent_keys, fk.column, "anti", key_count=counts[fk.parent]
        )
        violations.append(
            orphans.select(
                *row_identifier_columns(fk.child),
                F.lit(fk.column).alias("key_column"),
                F.col(fk.column).alias("missing_id"),
            )
        )
    return union_all(violations)


def find_unreferenced_rows(tables: Tables) -> DataFrame:
    """Find parent rows that a child table never references, reported once per such child table."""
    return union_all(
        tables[fk.parent]
        .join(tables[fk.child].select(fk.column).distinct(), fk.column, "anti")
        .select(
            *row_identifier_columns(fk.parent), F.lit(fk.child).alias("absent_from")
        )
        for fk in FOREIGN_KEYS
    )


def find_value_violations(tables: Tables) -> DataFrame:
    """Return one row per record and violated value rule, scanning each table once."""
    violations = []
    for name, rules in _value_rules().items():
        failed_rules = F.array(
            *(F.when(is_violated, rule) for rule, is_violated in rules.items())
        )
        violations.append(
            tables[name].select(
                *row_identifier_columns(name), F.explode(failed_rules).alias("rule")
            )
        )
    return union_all(violations).filter(all_not_null("rule"))


def row_identifier_columns(table_name: str) -> list[Column]:
    """Return the ``table_name`` and ``row_id`` columns that identify a record in audit results."""
    return [
        F.lit(table_name).alias("table_name"),
        F.col(primary_key(table_name)).alias("row_id"),
    ]


def _row_counts(tables: Tables) -> dict[str, int]:
    counts = (
        table.agg(F.lit(name).alias("name"), F.count("*"))
        for name, table in tables.items()
    )
    return dict(union_all(counts).collect())


def _value_rules() -> dict[str, dict[str, Column]]:
    rules = {
        table_name: {
            "too_long": F.length(column) > max_length,
            "blank_text": F.col(column).isNull() | (F.trim(column) == ""),
        }
        for table_name, (column, max_length) in TEXT_LIMITS.items()
    }
    stock = F.col("available_numbers")
    rules["book"]["bad_stock"] = stock.isNull() | (stock < 0)
    rules["book_reader"] = {
        "no_borrow_date": F.col("borrow_date").isNull(),
        "return_before_borrow": F.col("return_date") < F.col("borrow_date"),
    }
    return rules
