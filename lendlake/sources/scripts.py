"""Read SQL dump scripts from plain text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake import files
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize
from lendlake.operators.running import with_row_number, with_running_aggregates
from lendlake.schema import SCHEMAS
from lendlake.sources.tables import read_table, table_path


def read_scripts(spark: SparkSession, scripts_dir: str) -> DataFrame:
    """Read ``*.sql`` entries as ``dump_line`` rows, assigning dump IDs from 1 in name order.

    An entry is a single file, or a directory of one script's part files in name order, as written
    by an export. Large files are read in splits, with line numbers continuing across splits.
    """
    path = F.col("_metadata.file_path")
    lines = spark.read.text(f"{scripts_dir}/*.sql", lineSep="\n").select(
        F.regexp_replace(path, r"(?<=\.sql)/[^/]*$", "").alias("script"),
        F.struct(path, "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    scripts = with_row_number(lines.select("script").distinct(), "dump_id", ["script"])
    aggregates = {"line_no": (F.sum, F.lit(1).cast("long"))}
    numbered_lines = with_running_aggregates(
        lines, aggregates, ["position"], ["script"], block=F.col("split")
    )
    dump_lines = lookup_join(numbered_lines, scripts, "script", keys_from=lines)
    return materialize(dump_lines.select(SCHEMAS["dump_line"].names))


def dump_path(spark: SparkSession, data_dir: str) -> str:
    """Return the ``scripts`` directory if it exists, otherwise the ``dump_line`` table path."""
    scripts_dir = f"{data_dir}/scripts"
    return (
        scripts_dir
        if files.exists(spark, scripts_dir)
        else table_path(data_dir, "dump_line")
    )


def read_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump lines in ``data_dir`` from either SQL scripts or the ``dump_line`` table."""
    path = dump_path(spark, data_dir)
    is_table = path == table_path(data_dir, "dump_line")
    return (
        read_table(spark, data_dir, "dump_line")
        if is_table
        else read_scripts(spark, path)
    )
