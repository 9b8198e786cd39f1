"""Merge branch dumps into a single library dataset for downstream jobs.

Row IDs start at 1 in every dump. Each branch is assigned its own ID range per table, and its
primary and foreign keys are offset into that range. The genre and publisher lookup tables are then
deduplicated by exact name, keeping the lowest ID. Books and people are never deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.nulls import all_not_null
from lendlake.operators.changes import update_from
from lendlake.operators.grouping import union_all, with_aggregates
from lendlake.operators.joins import natural_lookup_join
from lendlake.operators.lineage import materialize
from lendlake.operators.running import with_running_aggregates
from lendlake.schema import STORED_TABLES, parents, primary_key
from lendlake.sources.sql_dump import rejected, typed_table
from lendlake.sources.store import Store

_LOOKUP_TABLES = ("genre", "publisher")


def save_pooled(store: Store, parsed_rows: DataFrame) -> None:
    """Reset the store and commit the merged tables, ``branch_ids`` and two quarantine tables.

    ``broken_reference`` lists foreign keys outside their own branch's ID range. They are set to
    null in the merged tables, where they would otherwise reference another branch's rows.
    """
    store.start_afresh()
    ranges = store.prepare("branch_ids", id_ranges(parsed_rows))
    tables, violation_dfs = {}, []
    for name in STORED_TABLES:
        tables[name], fk_violations = _offset_ids(parsed_rows, ranges, name)
        violation_dfs += [fk_violations] if parents(name) else []
    for name in _LOOKUP_TABLES:
        key, name_col = primary_key(name), f"{name}_name"
        with_merged_id = with_aggregates(
            tables[name].filter(all_not_null(name_col)),
            [name_col],
            merged_id=F.min(key),
        )
        duplicates = materialize(
            with_merged_id.filter(f"{key} <> merged_id").select(key, "merged_id")
        )
        tables[name] = tables[name].join(duplicates, key, "anti")
        tables["book"] = update_from(
            tables["book"], duplicates, key, **{key: F.col("merged_id")}
        )
    quarantine = {
        "rejected_dump_line": rejected(parsed_rows),
        "broken_reference": union_all(violation_dfs),
    }
    store.commit({**tables, "branch_ids": ranges, **quarantine})


def id_ranges(parsed_rows: DataFrame) -> DataFrame:
    """Return the ``first_id`` and ``last_id`` assigned to each branch in each table."""
    id_counts = materialize(
        parsed_rows.filter(
            all_not_null("row_id") & F.col("table_name").isin(*STORED_TABLES)
        )
        .groupBy("dump_id", "table_name")
        .agg(F.max("row_id").alias("ids"))
    )
    upper_bounds = with_running_aggregates(
        id_counts, {"last_id": (F.sum, F.col("ids"))}, ["dump_id"], ["table_name"]
    )
    return upper_bounds.selectExpr(
        "dump_id", "table_name", "last_id - ids + 1 AS first_id", "last_id"
    )


def _offset_ids(
    parsed_rows: DataFrame, ranges: DataFrame, table_name: str
) -> tuple[DataFrame, DataFrame]:
    """Return a table with keys offset into each branch's range, and its foreign key violations."""
    typed_df = typed_table(parsed_rows, table_name)
    bounds = []
    remapped_keys = {}
    violation_exprs = []
    for target in (table_name, *parents(table_name)):
        key = primary_key(target)
        offset_col = f"{target}_offset"
        last_id_col = f"{target}_last"
        target_ranges = ranges.filter(F.col("table_name") == target)
        bounds.append(
            target_ranges.selectExpr(
                "dump_id", f"first_id - 1 AS {offset_col}", f"last_id AS {last_id_col}"
            )
        )
        is_in_range = F.col(key).between(1, F.col(last_id_col) - F.col(offset_col))
        remapped_keys[key] = F.when(is_in_range, F.col(key) + F.col(offset_col))
        violation = F.struct(
            F.lit(key).alias("column_name"), F.col(key).alias("written_value")
        )
        violation_exprs.append(
            F.when(all_not_null(key) & remapped_keys[key].isNull(), violation)
        )
    with_bounds = natural_lookup_join(typed_df, *bounds, how="left")
    fk_violations = with_bounds.select(
        "dump_id",
        F.lit(table_name).alias("table_name"),
        remapped_keys[primary_key(table_name)].alias("row_id"),
        F.inline(F.array_compact(F.array(*violation_exprs))),
    )
    return (
        with_bounds.withColumns(remapped_keys).select(typed_df.columns).drop("dump_id"),
        fk_violations,
    )
