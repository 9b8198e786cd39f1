"""Jobs that each apply one corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import (
    block_training,
    decontamination,
    exact_copies,
    jaccard,
    main_text,
    quality,
    repeated_passages,
    sanitisation,
    tokens,
    tool_calls,
    url_filter,
)
from lendlake.llm.corpus import deduplicate_by_doc_id, read_corpus
from lendlake.llm.identifiers import PII_TYPES


def jaccard_join(
    spark: SparkSession,
    data_dir: str,
    width: int = jaccard.NGRAM_WORDS,
    threshold: float = jaccard.THRESHOLD,
    groups_only: bool = False,
) -> DataFrame:
    """Group near-duplicates by word n-gram Jaccard similarity and count each document's links."""
    docs = read_corpus(spark, data_dir)
    return jaccard.find_near_duplicates(
        docs, width, threshold, count_links=not groups_only
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping menus, adverts and other boilerplate."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = main_text.extract_main_text(pages, block_training.fit_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as canonical JSON, validating tool calls against the tools table."""
    conversations, tools = (
        read_corpus(spark, data_dir, name) for name in ("conversations", "tools")
    )
    return tool_calls.format_conversations(conversations, tools)


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = quality.MIN_SCORE
) -> DataFrame:
    """Train a quality model on the 80% training split, then score all documents."""
    docs = read_corpus(spark, data_dir)
    model = quality.fit_quality(docs, read_corpus(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id",
        quality.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= min_score).cast("int").alias("predicted"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained copy among its exact duplicates, ignoring whitespace."""
    docs = read_corpus(spark, data_dir)
    digest = F.sha2(exact_copies.normalised_text(), 256).alias("text_sha256")
    return exact_copies.find_exact_duplicates(docs).join(
        deduplicate_by_doc_id(docs).select("doc_id", digest), "doc_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark question, even with different numbers or names."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read_corpus(spark, data_dir), benchmark)


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str = ""
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = tokens.tokenize(read_corpus(spark, data_dir), model_path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(
    spark: SparkSession,
    data_dir: str,
    min_words: int = repeated_passages.MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Remove long passages that also appear in a document with a smaller id."""
    return repeated_passages.remove_repeated_passages(
        read_corpus(spark, data_dir), min_words
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of PII in each document, and of terms that could disclose it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return sanitisation.sanitise(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*PII_TYPES)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str, rules: str = "") -> DataFrame:
    """Allow or block each page by comma-separated rules, falling back to ``url_blocklist``."""
    pages, blocklist = (
        read_corpus(spark, data_dir, name) for name in ("pages", "url_blocklist")
    )
    parsed_rules = [
        url_filter.Rule.parse(rule.strip()) for rule in rules.split(",") if rule
    ]
    return url_filter.classify_urls(pages, blocklist, parsed_rules)
