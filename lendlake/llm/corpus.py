"""Document table conventions and helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.operators.lineage import materialize
from lendlake.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def to_valid_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null id cannot be referenced and are dropped. Rows that share an id are versions of
    one document: the one with the longest text is kept, with ties broken by the row's values. Text
    is shuffled only if there are duplicate ids.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    window = Window.partitionBy("doc_id").orderBy(
        F.length("row.text").desc(), F.to_json("row")
    )
    ranked = rows.withColumn("place", F.row_number().over(window))
    return ranked.filter("place = 1").select("row.*")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, keeping all columns of ``docs``."""
    # Materialize the ids so Spark has accurate size statistics when deciding whether to broadcast.
    excluded_ids = materialize(excluded_docs.select("doc_id"))
    return docs.join(excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "anti")
