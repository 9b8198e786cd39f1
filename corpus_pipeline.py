"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
Stages that compare documents keep one row per ``doc_id`` and drop rows where it is null. Null text
is treated as empty, text is never truncated, and every stage accepts an empty DataFrame. See the
operators' docstrings for tie-breaking rules.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.corpus import read_corpus
from lendlake.llm.decontamination import drop_contaminated
from lendlake.llm.exact_copies import drop_exact_duplicates
from lendlake.llm.jaccard import drop_near_duplicates
from lendlake.llm.quality import drop_low_quality, fit_quality
from lendlake.llm.tokens import tokenize
from lendlake.operators.lineage import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    return drop_low_quality(
        docs, fit_quality(docs, read_corpus(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by n-gram similarity, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a question from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and the SHA-256 of its decoded text."""
    return tokenize(docs).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as retain:
            docs = retain(materialize(stage(spark, docs, sf_dir), replacing=docs))
    return docs
