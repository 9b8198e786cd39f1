"""Export the library's tables as a SQL dump script, preserving foreign key relationships.

Dumps omit primary key values, and foreign keys refer to row positions. Each table is therefore
numbered in primary key order, and foreign keys are remapped to those row numbers.
"""

from collections.abc import Mapping
from contextlib import ExitStack
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, StructField

from lendlake.functions.nulls import all_not_null
from lendlake.operators.grouping import union_all
from lendlake.operators.joins import lookup_join
from lendlake.operators.running import numbered_in_order
from lendlake.schema import SCHEMAS, STORED_TABLES, TEXT_LIMITS, parents, primary_key
from lendlake.sources.store import Store, TextOutput


def export(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Export ``tables`` as a SQL dump, overwriting three output tables in one commit.

    ``sql_dump`` is the script, as text files to be read in filename order. ``exported_row`` holds
    each row's source ID, position and SQL text. ``altered_value`` records the original values that
    a dump cannot represent: orphaned foreign keys and strings with line breaks.
    """
    with ExitStack() as cache_stack:
        numbered_tables = {}
        for name in TopologicalSorter(
            {name: parents(name) for name in tables}
        ).static_order():
            remapped = _with_parent_positions(name, tables[name], numbered_tables)
            numbering_context = numbered_in_order(
                remapped, "row_id", [primary_key(name)]
            )
            numbered_tables[name] = cache_stack.enter_context(numbering_context)
        rendered = {name: _rows(name, numbered_tables[name]) for name in STORED_TABLES}
        rows = union_all(rendered.values())
        altered_values = rows.select(
            "table_name", "row_id", "source_id", F.inline("altered")
        )
        store.commit(
            {
                "sql_dump": TextOutput(
                    union_all(_build_table_script(*item) for item in rendered.items())
                ),
                "exported_row": store.prepare(
                    "exported_row", rows.drop("altered"), "zstd"
                ),
                "altered_value": altered_values.filter(all_not_null("column_name")),
            }
        )


def _with_parent_positions(
    table_name: str, df: DataFrame, numbered_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each parent's row number, keeping the original foreign key only if it is orphaned."""
    result = df
    for parent in parents(table_name):
        key = primary_key(parent)
        positions = numbered_tables[parent].select(
            key, F.col("row_id").alias(f"position_of_{key}")
        )
        result = lookup_join(result, positions, key, "left", keys_from=df)
        result = result.withColumn(
            key, F.when(F.isnull(f"position_of_{key}"), F.col(key))
        )
    return result


def _rows(table_name: str, numbered_df: DataFrame) -> DataFrame:
    foreign_keys = [primary_key(parent) for parent in parents(table_name)]
    literals, altered_values = [], []
    for field in SCHEMAS[table_name][1:]:
        exported_value = source_value = F.col(field.name)
        if field.name in foreign_keys:
            exported_value = F.col(f"position_of_{field.name}")
            is_altered = all_not_null(field.name) & exported_value.isNull()
        elif isinstance(field.dataType, StringType):
            exported_value = F.regexp_replace(source_value, "[\n\r]", " ")
            is_altered = exported_value != source_value
        else:
            is_altered = F.lit(False)
        audit_fields = (
            F.lit(field.name).alias("column_name"),
            source_value.cast("string").alias("original"),
        )
        altered_values.append(F.when(is_altered, F.struct(*audit_fields)))
        literals.append(_to_sql_literal(exported_value, field))
    return numbered_df.select(
        F.lit(table_name).alias("table_name"),
        "row_id",
        F.col(primary_key(table_name)).alias("source_id"),
        F.concat(F.lit("("), F.concat_ws(", ", *literals), F.lit(")")).alias(
            "row_text"
        ),
        F.array(*altered_values).alias("altered"),
    )


def _to_sql_literal(value: Column, field: StructField) -> Column:
    text, quote = value.cast("string"), F.lit("'")
    if not isinstance(field.dataType, IntegralType):
        text = F.concat(quote, F.replace(text, quote, F.lit("''")), quote)
    return F.coalesce(text, F.lit("NULL"))


def _build_table_script(table_name: str, rows: DataFrame) -> DataFrame:
    """Build one table's script lines. ``rows`` is already sorted, and union preserves its order."""
    row_count = rows.count()
    statements = rows.sparkSession.tvf.explode(
        F.lit(_build_statements(table_name, row_count > 0))
    ).toDF("line")
    line = F.concat(
        "row_text", F.when(F.col("row_id") == row_count, ";").otherwise(",")
    )
    return statements.union(rows.select(line))


def _build_statements(table_name: str, has_rows: bool) -> list[str]:
    def build_column_ddl(field: StructField) -> str:
        if isinstance(field.dataType, StringType):
            return f"{field.name} VARCHAR({TEXT_LIMITS[table_name][1]})"
        return (
            f"{field.name} {'DATE' if isinstance(field.dataType, DateType) else 'INT'}"
        )

    fields = SCHEMAS[table_name][1:]
    definitions = [
        f"{primary_key(table_name)} INTEGER PRIMARY KEY AUTOINCREMENT",
        *map(build_column_ddl, fields),
    ]
    for parent in parents(table_name):
        key = primary_key(parent)
        definitions.append(
            f"FOREIGN KEY ({key}) REFERENCES {parent} ({key}) ON DELETE CASCADE"
        )
    statements = [
        f"DROP TABLE IF EXISTS {table_name};",
        f"CREATE TABLE {table_name} ({', '.join(definitions)});",
    ]
    if has_rows:
        statements.append(
            f"INSERT INTO {table_name} ({', '.join(fields.names)}) VALUES"
        )
    return statements
