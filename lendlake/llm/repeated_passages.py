"""Deduplicate passages across documents using digests of content-defined chunks.

Chunks are a few words long, so passage boundaries are accurate to a few words. Because short
sequences can repeat by chance, each chunk's digest also covers the following chunks, up to passage
length. For each digest, the chunks are kept in the document with the smallest id and removed from
all others.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lendlake.llm.arrays import to_object_array, run_starts, split_batches
from lendlake.llm.chunking import EDGE_WORDS, find_chunk_runs
from lendlake.llm.corpus import deduplicate_by_doc_id, to_valid_text
from lendlake.operators.lineage import materialize

MIN_PASSAGE_WORDS = 50
_DIGEST_CACHE_SIZE = 1 << 20

# A 96-bit digest uses two columns. A span packs its byte offsets as ``start << 32 | end``.
_DIGEST_SCHEMA = "digest long, digest_tail int, doc_id long, span long"
_DIGEST_DTYPE = np.dtype([("head", np.int64), ("tail", np.int32), ("unused", np.int32)])
_OUTPUT_SCHEMA = "doc_id long, text string, removed_chars long, removed_spans array<struct<start:long,end:long>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Return ``doc_id``, remaining ``text``, ``removed_chars`` and ``removed_spans`` per document.

    Any passage of ``min_words`` words that also appears, byte for byte, in a document with a
    smaller id is removed, except for at most ``EDGE_WORDS`` words at its ends. Text is only removed
    as part of such a duplicate of at least ``min_words - EDGE_WORDS`` words. Spans are
    end-exclusive code point offsets.

    Null text becomes empty, long text is not truncated, and repeats within a document are kept.
    Rows with a null id are dropped and duplicate ids count once; see ``deduplicate_by_doc_id``.
    Other columns are ignored; empty input returns no rows.
    """
    if min_words <= EDGE_WORDS:
        raise ValueError(f"min_words must be above {EDGE_WORDS}")
    texts = deduplicate_by_doc_id(docs).select(
        F.col("doc_id").cast("long"), to_valid_text()
    )
    # Sort for determinism, so a retried task produces the same slices and emits the same rows.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    digests = sorted_texts.mapInArrow(
        partial(_compute_digests, min_words - EDGE_WORDS), _DIGEST_SCHEMA
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("digest", "digest_tail"))
    duplicates = digests.withColumn("keeper", min_doc_id).filter(
        "digest_tail IS NULL OR doc_id > keeper"
    )
    spans = materialize(
        duplicates.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans_from_batches, _OUTPUT_SCHEMA
    )


def _compute_digests(run_words: int, batches: Batches) -> Batches:
    """Yield the digest of each run of chunks. Input must be sorted by ``doc_id``.

    A run that the task has already seen under a smaller id is a known duplicate. It is merged with
    adjacent duplicates and emitted with its ``doc_id`` as the digest and a null tail. Recent
    digests are kept in a fixed-size cache, so a hot key receives one document per task.
    """
    digest_cache = np.zeros(_DIGEST_CACHE_SIZE, _DIGEST_DTYPE)
    for batch in split_batches(batches):
        raw_digests, spans = [], []
        for text in to_object_array(batch["text"].cast(pa.large_binary())):
            starts, ends = find_chunk_runs(text, run_words)
            raw_digests += [
                xxh3_128_digest(text[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            spans.append(starts << 32 | ends)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), [len(runs) for runs in spans])
        digests, spans = np.frombuffer(
            b"".join(raw_digests), _DIGEST_DTYPE
        ), np.concatenate(spans)

        slots = digests["head"] % _DIGEST_CACHE_SIZE
        is_new = _is_in_first_document(digests, doc_ids) & (
            digest_cache[slots] != digests
        )
        digest_cache[slots] = digests
        yield _build_digest_batch(
            digests["head"][is_new],
            digests["tail"][is_new],
            doc_ids[is_new],
            spans[is_new],
        )
        dup_doc_ids, dup_spans = _merge_spans(doc_ids[~is_new], spans[~is_new])
        yield _build_digest_batch(
            dup_doc_ids, pa.nulls(len(dup_doc_ids), pa.int32()), dup_doc_ids, dup_spans
        )


def _build_digest_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["digest", "digest_tail", "doc_id", "span"])


def _is_in_first_document(digests: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return whether each run has the smallest document id among runs with the same digest."""
    order = np.argsort(digests["head"])
    group_starts = run_starts(digests["head"][order], digests["tail"][order])
    min_doc_ids = np.minimum.reduceat(doc_ids[order], group_starts)
    is_first = np.empty(len(doc_ids), bool)
    is_first[order] = doc_ids[order] == np.repeat(
        min_doc_ids, np.diff(group_starts, append=len(doc_ids))
    )
    return is_first


def _merge_spans(
    doc_ids: np.ndarray, spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per document. Both starts and ends must be sorted."""
    starts, ends = np.divmod(spans, 1 << 32)
    is_group_start = np.ones(len(spans), bool)
    is_group_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > ends[:-1])
    return (
        doc_ids[is_group_start],
        starts[is_group_start] << 32 | ends[np.roll(is_group_start, -1)],
    )


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        rows = zip(
            to_object_array(batch["text"].cast(pa.large_binary())),
            to_object_array(batch["spans"]),
        )
        texts, removed_spans = zip(*(_without(text, spans) for text, spans in rows))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.string()),
                "removed_chars": [
                    sum(end - start for start, end in spans) for spans in removed_spans
                ],
                "removed_spans": pa.array(removed_spans, _SPANS_ARROW_TYPE),
            }
        )


def _without(
    text: bytes, spans: np.ndarray | None
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove possibly overlapping byte spans; return the text and merged spans in code points."""
    if spans is None:
        return text, []
    starts, ends = np.divmod(np.sort(spans), 1 << 32)
    ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > ends[:-1]
    retained_parts = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in zip(
        starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]
    ):
        retained_parts.append(text[byte_offset:start])
        char_start = char_offset + len(retained_parts[-1].decode())
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode())
        removed_spans.append((char_start, char_offset))
    return b"".join([*retained_parts, text[byte_offset:]]), removed_spans
