"""Parse and load branch SQL dumps from a table with one row per script line.

Each script drops, creates and populates one branch's tables. Three line types are parsed::

    DROP TABLE IF EXISTS book;                          discards the table's earlier rows
    INSERT INTO book (title, genre_id) VALUES           header for the data rows that follow
    ('Title', 3),                                       one data row

Dumps omit primary key values. Foreign keys refer to a row's position in its table since the last
DROP, so a malformed row still consumes an ID. Lines are parsed with regular expressions and
processed in blocks, so even a single large script is distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField

from lendlake.functions.dates import parse_date
from lendlake.functions.nulls import all_not_null
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize
from lendlake.operators.running import with_running_aggregates
from lendlake.schema import SCHEMAS, STORED_TABLES, primary_key
from lendlake.session import shuffle_partitions
from lendlake.sources.store import Store

_BLOCKS_PER_PARTITION = 16
_FAULTY = "faulty"

# Use possessive quantifiers: backtracking would overflow the stack on long quoted strings.
_WHITESPACE = r"[\p{IsWhite_Space}\x{FEFF}]"
_OPTIONAL_WHITESPACE = f"{_WHITESPACE}*+"
_IDENTIFIER = r"[\p{L}\p{N}_]++"
_VALUE = r"""(?:[+-]?[0-9]++|(?i:NULL)|'(?:[^']++|'')*+'|"(?:[^"]++|"")*+")"""
_DROP = f"(?i)^{_OPTIONAL_WHITESPACE}DROP{_WHITESPACE}++TABLE{_WHITESPACE}++IF{_WHITESPACE}++EXISTS{_WHITESPACE}++({_IDENTIFIER}){_OPTIONAL_WHITESPACE};{_OPTIONAL_WHITESPACE}$"
_HEADER = rf"(?i)^{_OPTIONAL_WHITESPACE}INSERT{_WHITESPACE}++INTO{_WHITESPACE}++({_IDENTIFIER}){_OPTIONAL_WHITESPACE}\(([^()]*+)\){_OPTIONAL_WHITESPACE}VALUES{_OPTIONAL_WHITESPACE}$"
_ROW_START = rf"^{_OPTIONAL_WHITESPACE}\("
_WHOLE_ROW = rf"{_ROW_START}{_OPTIONAL_WHITESPACE}{_VALUE}{_OPTIONAL_WHITESPACE}(?:,{_OPTIONAL_WHITESPACE}{_VALUE}{_OPTIONAL_WHITESPACE})*+\){_OPTIONAL_WHITESPACE}[,;]{_OPTIONAL_WHITESPACE}$"
_LINE_PATTERNS = {"row": _ROW_START, "header": _HEADER, "drop": _DROP}


def parse_rows(lines: DataFrame) -> DataFrame:
    """Parse each data row into its ``table_name``, ``row_id``, ``columns`` and SQL ``literals``.

    ``fault`` holds the rejection reason. ``row_id`` is null for rejected lines and for rows
    discarded by a later DROP. A well-formed line has a ``name_fault`` if its table or a column is
    unknown.
    """
    num_blocks = shuffle_partitions(lines.sparkSession) * _BLOCKS_PER_PARTITION
    lines_per_block = lines.count() // num_blocks + 1
    classified_lines = _scan_lines(lines, lines_per_block)
    rows = lookup_join(
        classified_lines.filter("is_row").select(
            "dump_id", "line_no", "line_text", "header_no", "ordinal"
        ),
        _parse_insert_statements(classified_lines, lines_per_block),
        ["dump_id", "header_no"],
        "left",
    ).withColumn("literals", F.regexp_extract_all("line_text", F.lit(_VALUE), 0))
    parse_error = (
        F.when(F.col("table_name").isNull(), "no_header")
        .when(~F.col("line_text").rlike(_WHOLE_ROW), "malformed")
        .when(F.size("literals") != F.size("columns"), "wrong_value_count")
    )
    is_loaded = F.col("fault").isNull() & (F.col("ordinal") > F.col("dropped_through"))
    rows = rows.withColumn("fault", parse_error).select(
        "dump_id",
        "line_no",
        "table_name",
        F.when(is_loaded, F.col("ordinal") + F.col("id_shift")).alias("row_id"),
        "columns",
        "literals",
        "fault",
        "name_fault",
        F.when(
            all_not_null("fault") | all_not_null("name_fault"), F.col("line_text")
        ).alias("line_text"),
    )
    # Partition valid rows by table, so that writing one table prunes the other tables' partitions.
    partition_key = F.when(all_not_null("line_text"), _FAULTY).otherwise(
        F.col("table_name")
    )
    return materialize(rows.withColumn("part", partition_key), partition_by="part")


def loaded_values(parsed_rows: DataFrame) -> DataFrame:
    """Explode the loaded rows into one row per column value, as a string."""
    column_values = F.inline(F.arrays_zip("columns", "literals")).alias(
        "column_name", "value_text"
    )
    values = parsed_rows.filter(all_not_null("row_id")).select(
        "dump_id", "table_name", "row_id", column_values
    )
    return values.withColumn("value_text", _unquote(F.col("value_text")))


def load_summary(parsed_rows: DataFrame) -> DataFrame:
    """Count the rows loaded, discarded by a DROP, or rejected for each dump and table.

    Rows for unknown tables are rejected. ``incomplete`` counts loaded rows that lose a value
    because its column is not in the schema.
    """
    parsed_rows = _with_name_errors(parsed_rows)
    is_incomplete = F.equal_null("fault", F.lit("unknown_column"))
    is_rejected = all_not_null("fault") & ~is_incomplete
    return parsed_rows.groupBy("dump_id", "table_name").agg(
        F.count_if(all_not_null("row_id") & ~is_rejected).alias("loaded"),
        F.count_if(F.isnull("row_id") & ~is_rejected).alias("discarded"),
        F.count_if(is_rejected).alias("rejected"),
        F.min(F.when(is_rejected, F.col("line_no"))).alias("first_rejected_line"),
        F.count_if(is_incomplete).alias("incomplete"),
    )


def typed_table(parsed_rows: DataFrame, table_name: str) -> DataFrame:
    """Build a typed table from all dumps, with ``dump_id``. Missing or invalid values are null."""

    def parse_field(field: StructField) -> Column:
        text = _unquote(
            F.get("literals", F.array_position("columns", field.name).cast("int") - 1)
        )
        is_date = isinstance(field.dataType, DateType)
        return (parse_date(text) if is_date else text.try_cast(field.dataType)).alias(
            field.name
        )

    key = primary_key(table_name)
    candidate_rows = parsed_rows.filter(F.col("part").isin(table_name, _FAULTY))
    return candidate_rows.filter(
        (F.col("table_name") == table_name) & all_not_null("row_id")
    ).select(
        "dump_id",
        F.col("row_id").alias(key),
        *(parse_field(field) for field in SCHEMAS[table_name] if field.name != key),
    )


def rejected(parsed_rows: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their dump ID, line number and ``fault``."""
    invalid_rows = _with_name_errors(
        parsed_rows.filter(F.col("part") == _FAULTY)
    ).filter(all_not_null("fault"))
    return invalid_rows.select("dump_id", "line_no", "line_text", "fault")


def save_tables(store: Store, parsed_rows: DataFrame, *run_ids: str) -> None:
    """Reset the store and commit the seven tables and the ``rejected_dump_line`` quarantine."""
    tables = {name: typed_table(parsed_rows, name) for name in STORED_TABLES}
    store.start_afresh()
    store.commit({**tables, "rejected_dump_line": rejected(parsed_rows)}, *run_ids)


def _with_name_errors(parsed_rows: DataFrame) -> DataFrame:
    loaded_row_error = F.when(all_not_null("row_id"), F.col("name_fault"))
    return parsed_rows.withColumn("fault", F.coalesce("fault", loaded_row_error))


def _name_error(columns: Column) -> Column:
    """Return an error code if an INSERT names an unknown table or column, otherwise null."""
    columns_by_table = F.create_map(
        *(F.lit(x) for t in STORED_TABLES for x in (t, SCHEMAS[t].names[1:]))
    )
    unknown_columns = F.array_except(
        columns, F.try_element_at(columns_by_table, "table_name")
    )
    return F.when(unknown_columns.isNull(), "unknown_table").when(
        F.size(unknown_columns) > 0, "unknown_column"
    )


def _scan_lines(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Keep DROP, INSERT and data lines, with the latest header's line number and a row counter."""
    text = F.col("line_text")
    line_type = F.coalesce(
        *(F.when(text.rlike(pattern), name) for name, pattern in _LINE_PATTERNS.items())
    )
    # Use explode to drop unmatched lines; a filter would make Spark evaluate the regexes again.
    matched_lines = lines.withColumn("kind", F.explode(F.split(line_type, " ")))
    flagged_lines = matched_lines.withColumns(
        {f"is_{name}": F.col("kind") == name for name in ("row", "header")}
    )
    aggregates = {
        "header_no": (F.max, F.when(F.col("is_header"), F.col("line_no"))),
        "ordinal": (F.sum, F.col("is_row").cast("long")),
    }
    return materialize(
        with_running_aggregates(
            flagged_lines.drop("kind"),
            aggregates,
            order=["line_no"],
            group=["dump_id"],
            block=F.floor(F.col("line_no") / lines_per_block),
        )
    )


def _parse_insert_statements(
    classified_lines: DataFrame, lines_per_block: int
) -> DataFrame:
    """Return each INSERT's table, columns and the offset that maps row ordinals to IDs."""
    statement_lines = classified_lines.filter("NOT is_row")
    headers = statement_lines.filter("is_header").select(
        "dump_id",
        "header_no",
        F.regexp_extract("line_text", _HEADER, 1).alias("table_name"),
        F.regexp_extract("line_text", _HEADER, 2).alias("column_list"),
        F.col("ordinal").alias("starts_after"),
    )
    end_ordinals = classified_lines.groupBy("dump_id", "header_no").agg(
        F.max("ordinal").alias("ends_at")
    )
    last_drops = (
        statement_lines.filter("NOT is_header")
        .groupBy("dump_id", F.regexp_extract("line_text", _DROP, 1).alias("table_name"))
        .agg(F.max("ordinal").alias("dropped_through"))
    )
    inserts = materialize(
        lookup_join(headers, last_drops, ["dump_id", "table_name"], "left")
        .join(end_ordinals, ["dump_id", "header_no"])
        .fillna(0, "dropped_through")
    )
    retained_count = F.col("ends_at") - F.greatest("starts_after", "dropped_through")
    columns = F.regexp_extract_all("column_list", F.lit(_IDENTIFIER), 0)
    return with_running_aggregates(
        inserts,
        {"last_id": (F.sum, F.greatest(retained_count, F.lit(0)))},
        order=["header_no"],
        group=["dump_id", "table_name"],
        block=F.floor(F.col("header_no") / lines_per_block),
    ).select(
        "dump_id",
        "header_no",
        "table_name",
        columns.alias("columns"),
        _name_error(columns).alias("name_fault"),
        "dropped_through",
        (F.col("last_id") - F.col("ends_at")).alias("id_shift"),
    )


def _unquote(literal: Column) -> Column:
    quote = F.left(literal, F.lit(1))
    content = F.substring(literal, 2, F.length(literal) - 2)
    return F.when(
        quote.isin("'", '"'), F.replace(content, F.repeat(quote, 2), quote)
    ).when(~quote.isin("N", "n"), literal)
