"""Detect benchmark contamination in a corpus, including items with changed numbers, names or units.

Documents and benchmark items are converted to templates, and their sliding windows are joined on a
hash key. Windows that place an item at the same document offset form an alignment. An alignment is
contamination if it is long enough and its slots map consistently: each item value maps to a single
document value, and distinct names stay distinct. Uses only DataFrame operations, in a single scan.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.corpus import deduplicate_by_doc_id, to_valid_text, exclude_documents
from lendlake.llm.templates import NAME, fold_case, is_placeholder, with_template
from lendlake.operators.hot_keys import SALT, HotKeys, sample_rows
from lendlake.operators.joins import tiled_join
from lendlake.operators.lineage import materialize
from lendlake.session import shuffle_partitions

WINDOW_WORDS = 8
MIN_MATCHED_WORDS = 13
MIN_ITEM_WORDS = 5
MAX_BROADCAST_BYTES = 1 << 27
# Windows with fewer non-placeholder words are too generic, so their slot values must also match.
_MIN_FIXED_WORDS = 4
_BYTES_PER_WORD = 48


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, ``item_id`` and word ``offset`` where an item matches.

    A match covers at least ``MIN_MATCHED_WORDS`` words of the item, or all of a shorter item,
    ignoring case and punctuation. ``matched_words`` is the number of words covered, and
    ``reparameterised`` indicates that a slot value changed.

    Null and empty texts never match. Items shorter than ``MIN_ITEM_WORDS`` are skipped because they
    occur in ordinary text by chance. Long texts are not truncated. Duplicate items count once, and
    items with a null id still match. Documents with a null id are dropped and duplicate ids count
    once (see ``deduplicate_by_doc_id``). Other columns are ignored; empty input returns no rows.
    """
    return _match_benchmark_items(deduplicate_by_doc_id(docs), benchmark)


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag and the items ``find_contamination`` matches."""
    docs = deduplicate_by_doc_id(docs)
    matches = (
        _match_benchmark_items(docs, benchmark)
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched_words").alias("matched_words"),
        )
    )
    return (
        docs.select("doc_id")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            F.col("matched_words").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("matched_words", F.lit(0)).alias("matched_words"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents matched by ``find_contamination``, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(docs, _match_benchmark_items(docs, benchmark))


def _match_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    word = F.posexplode(F.arrays_zip("tokens", "theirs", "ours")).alias("step", "word")
    words = _join_windows(docs, _build_benchmark_windows(benchmark)).select(
        "doc_id",
        "item",
        (F.col("start") - F.col("item_start")).alias("offset"),
        "item_start",
        (F.col("ours") == F.col("theirs")).alias("is_verbatim"),
        word,
    )
    position = (F.col("item_start") + F.col("step")).alias("place")
    # The sets collected for an alignment are bounded by the length of one item.
    alignments = words.groupBy("doc_id", "item", "offset").agg(
        F.size(F.collect_set(position)).alias("matched_words"),
        F.size(F.collect_set(F.when(F.col("is_verbatim"), position))).alias(
            "verbatim_words"
        ),
        F.collect_set(
            F.when(is_placeholder(F.col("word.tokens")), F.col("word"))
        ).alias("slots"),
    )
    min_words = _required_word_count()
    fits_template = (F.col("matched_words") >= min_words) & _is_consistent_mapping(
        F.col("slots")
    )
    matches = alignments.filter((F.col("verbatim_words") >= min_words) | fits_template)
    return matches.groupBy("doc_id", "item.item_id", "offset").agg(
        F.max("matched_words").alias("matched_words"),
        (F.max("verbatim_words") < F.max("matched_words")).alias("reparameterised"),
    )


def _is_consistent_mapping(slots: Column) -> Column:
    """Check that each item value maps to one document value, and that names map one-to-one."""

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    name_slots = F.filter(slots, lambda slot: slot["tokens"] == NAME)
    item_values = F.arrays_zip(slots["tokens"], slots["theirs"])
    return all_distinct(item_values) & all_distinct(name_slots["ours"])


def _build_benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Build sliding windows over both the original and the lowercased text of each item."""
    case_variants = F.explode(F.array(to_valid_text(), F.lower(to_valid_text()))).alias(
        "text"
    )
    items = with_template(benchmark.select("item_id", case_variants))
    length = F.size("words").alias("length")
    item = F.struct(
        "item_id", length, F.xxhash64(fold_case("words"), "template").alias("variant")
    )
    items = items.filter(length >= MIN_ITEM_WORDS).withColumns(
        {"item": item, "width": F.least(length, F.lit(WINDOW_WORDS))}
    )
    windows = _explode_windows(
        items, list(range(MIN_ITEM_WORDS, WINDOW_WORDS + 1))
    ).select(
        "key",
        "width",
        "item",
        F.col("start").alias("item_start"),
        _slice_window("template").alias("tokens"),
        fold_case(_slice_window("words")).alias("theirs"),
    )
    return materialize(windows.distinct())


def _join_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Join document and item windows, broadcasting the items if they fit and salting otherwise.

    Documents are first joined to the distinct keys, and only sufficiently long matches are joined
    to the items. This avoids join fan-out on phrases common to many documents and many items.
    """
    row_bytes = (
        F.octet_length(F.array_join("theirs", "")) + F.col("width") * _BYTES_PER_WORD
    )
    stats = items.agg(
        F.collect_set("width"), F.sum(row_bytes), F.max("item.length")
    ).first()
    widths = sorted(stats[0]) or [WINDOW_WORDS]
    num_bytes = stats[1] or 0
    max_length = stats[2] or 0

    def build_doc_windows(df: DataFrame) -> DataFrame:
        texts = with_template(df.select("doc_id", to_valid_text()))
        windows = _explode_windows(
            texts.withColumn("width", F.explode(F.lit(widths))), widths
        )
        return windows.select(
            "key", "doc_id", "start", _slice_window("words").alias("ours")
        )

    join_keys = items.groupBy("key").agg(F.min(_required_word_count()).alias("enough"))
    if num_bytes <= MAX_BROADCAST_BYTES:
        matches = build_doc_windows(docs).join(F.broadcast(join_keys), "key")
        return _filter_candidate_matches(matches, max_length).join(
            F.broadcast(items), "key"
        )
    (hot_keys,) = HotKeys.in_sample(build_doc_windows(sample_rows(docs)), ["key"])
    matches = hot_keys.spread(build_doc_windows(docs)).join(
        hot_keys.replicate(join_keys), ["key", SALT]
    )
    return tiled_join(
        materialize(_filter_candidate_matches(matches, max_length)), items, "key"
    )


def _filter_candidate_matches(matches: DataFrame, max_item_length: int) -> DataFrame:
    """Keep runs of matches, at most ``max_item_length`` apart, that could cover ``enough`` words."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    gap = F.col("start") - F.lag("start").over(doc_window)
    is_run_start = F.col("gap") > max_item_length
    added_words = F.when(~is_run_start, F.least("gap", F.lit(WINDOW_WORDS))).otherwise(
        WINDOW_WORDS
    )
    # The next join fans out, so partitions must not be coalesced based on their input size.
    return (
        matches.repartition(shuffle_partitions(matches.sparkSession), "doc_id")
        .withColumn("gap", gap)
        .withColumn("stretch", F.count_if(is_run_start).over(doc_window))
        .withColumn(
            "covered", F.sum(added_words).over(Window.partitionBy("doc_id", "stretch"))
        )
        .filter("covered >= enough")
        .select("key", "doc_id", "start", fold_case("ours").alias("ours"))
    )


def _required_word_count() -> Column:
    return F.least(F.lit(MIN_MATCHED_WORDS), "item.length")


def _explode_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per sliding window of ``width`` words, with its ``start`` and join ``key``."""
    last_start = F.size("template") - F.col("width")
    starts = F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    key = F.coalesce(
        *(F.when(F.col("width") == width, _window_key(width)) for width in widths)
    )
    return texts.withColumn("start", starts).withColumn("key", key)


def _window_key(width: int) -> Column:
    # Unrolling by element allows codegen and reads the document's arrays without copying them.
    positions = [F.col("start") + i for i in range(width)]
    tokens = [F.col("template")[position] for position in positions]
    fixed_words = sum((~is_placeholder(token)).cast("int") for token in tokens)
    verbatim_hash = F.xxhash64(
        *(F.upper(F.col("words")[position]) for position in positions)
    )
    return F.when(fixed_words >= _MIN_FIXED_WORDS, F.xxhash64(*tokens)).otherwise(
        verbatim_hash
    )


def _slice_window(column: str) -> Column:
    return F.slice(column, F.col("start") + 1, F.col("width"))
