"""Exact deduplication by deterministic block ids, using only DataFrame operations.

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer content id
(the ``name`` column). Adjacent ids are then paired and assigned new ids until each document has one
left (Karp, Miller and Rosenberg, 1972). Hashes are used only for partitioning: ids come from
comparing content, so different texts never collide. The text is shuffled once, in bounded blocks,
and each later level shuffles at most half as many integers as the last, plus one per document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.corpus import deduplicate_by_doc_id, to_valid_text, exclude_documents
from lendlake.operators.changes import update_from
from lendlake.operators.grouping import union_all
from lendlake.operators.hot_keys import HotKeys, sample_rows
from lendlake.operators.joins import lookup_join
from lendlake.operators.lineage import materialize, materialize_with_count
from lendlake.session import shuffle_partitions

BLOCK_BYTES = 1024
_BUCKETS = 1 << 24
_WHITE_SPACE = " \t\n\v\f\r"


def normalised_text() -> Column:
    """Return the text normalised for comparison: UTF-8 bytes with ASCII whitespace removed."""
    text = to_valid_text()
    for character in _WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text.cast("binary")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document.

    Texts are duplicates if they are equal ignoring whitespace. Each group keeps the text with the
    most code points, breaking ties by smallest id. Null, empty and blank texts are all equal, and
    long texts are not truncated. Rows with a null id are dropped and duplicate ids count once (see
    ``deduplicate_by_doc_id``). Other columns are ignored; empty input returns no rows.
    """
    return _group_duplicates(
        _compute_content_ids(deduplicate_by_doc_id(docs), block_bytes)
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs,
        _group_duplicates(_compute_content_ids(docs, block_bytes)).filter(
            ~F.col("kept")
        ),
    )


def _group_duplicates(content_ids: DataFrame) -> DataFrame:
    canonical_id = F.min_by("doc_id", F.struct(-F.col("length"), "doc_id"))
    groups = content_ids.groupBy("level", "name").agg(
        canonical_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup_join(content_ids, duplicate_groups, ["level", "name"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def _compute_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Compute each document's final ``name`` and ``level``. Only equal texts share both."""
    (hot_keys,) = HotKeys.in_sample(
        _blocks(sample_rows(docs), block_bytes), ["content"]
    )
    items = _blocks(docs, block_bytes).withColumn("is_hot", hot_keys.is_hot())
    has_hot_keys, finished = bool(hot_keys), []
    while True:
        item_ids = materialize(_assign_content_ids(items))
        if has_hot_keys:
            aliases, has_hot_keys = materialize_with_count(
                _build_hot_content_aliases(item_ids)
            )
            item_ids = update_from(item_ids, aliases, "name", name=F.col("alias"))
        level = F.lit(len(finished)).alias("level")
        finished.append(
            item_ids.filter("items = 1").select("doc_id", "length", level, "name")
        )
        unfinished = item_ids.filter("items > 1")
        if unfinished.isEmpty():
            return union_all(finished)
        items = _pair_adjacent_items(unfinished)


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into one row per block. An empty text yields one empty block."""
    texts = docs.select(
        "doc_id",
        F.length(to_valid_text()).alias("length"),
        normalised_text().alias("bytes"),
    ).withColumn(
        "items",
        F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast("int"),
    )
    blocks = F.transform(
        F.sequence(F.lit(0), F.col("items") - 1),
        lambda block_index: F.substring(
            "bytes", block_index * block_bytes + 1, block_bytes
        ),
    )
    return texts.select(
        "doc_id", "length", "items", F.posexplode(blocks).alias("place", "content")
    )


def _assign_content_ids(items: DataFrame) -> DataFrame:
    """Assign each item an id derived from its bucket and its content's rank within that bucket.

    Hot content is salted across many buckets and gets a different id in each. One row per bucket
    retains the content so that ``_build_hot_content_aliases`` can map those ids to a single one.
    """
    num_salts = 4 * shuffle_partitions(items.sparkSession)
    salt = F.when(F.col("is_hot"), F.pmod(F.xxhash64("doc_id", "place"), num_salts))
    bucket_window = Window.partitionBy("bucket").orderBy("content")
    is_first = F.rank().over(bucket_window) == F.row_number().over(bucket_window)
    return items.withColumn(
        "bucket", F.pmod(F.xxhash64("content", salt), _BUCKETS)
    ).select(
        "doc_id",
        "length",
        "items",
        "place",
        "is_hot",
        (
            F.dense_rank().over(bucket_window).cast("long") * _BUCKETS + F.col("bucket")
        ).alias("name"),
        F.when(F.col("is_hot") & is_first, F.col("content")).alias("hot_content"),
    )


def _build_hot_content_aliases(item_ids: DataFrame) -> DataFrame:
    min_id = F.min("name").over(Window.partitionBy("hot_content"))
    return item_ids.filter(F.col("hot_content").isNotNull()).select(
        "name", min_id.alias("alias")
    )


def _pair_adjacent_items(item_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's items. A pair can be hot only if both ids are."""
    pair_ids = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    return item_ids.groupBy(
        "doc_id",
        "length",
        F.shiftright(F.col("items") + 1, 1).alias("items"),
        F.shiftright("place", 1).alias("place"),
    ).agg(F.struct(*pair_ids).alias("content"), F.bool_and("is_hot").alias("is_hot"))
