"""Build the sparse document-by-n-gram incidence matrix, reduced to what overlap counts need.

Entries are packed into cells and shuffled twice: first by column block, then by row block. Two
reductions are applied in between, and both preserve overlaps. Columns with a single document only
contribute to that document's size, so they are dropped. Columns with the same set of documents,
such as all n-grams of a shared passage, are merged into one weighted column.

Word n-grams and document sets are identified by 64-bit hashes. A collision matters only between two
documents being compared, so its probability does not grow with corpus size.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.arrays import (
    to_list_array,
    distinct,
    hash_strings,
    mixed,
    offsets,
    run_starts,
    split_batches,
    split_words,
)
from lendlake.llm.cells import CELL_SCHEMA, Batches, Layout, iter_block_entries
from lendlake.session import shuffle_partitions

TEXT_BYTES_PER_BLOCK = 1 << 23
# A column with this many documents would overload its block, so it is never grouped by column.
HOT_COLUMN_DOCUMENTS = 1 << 18
MAX_HOT_COLUMNS = 1 << 20
_HOT_SAMPLE_THRESHOLD = 16
_HOT_FREQUENCY = np.iinfo(np.int32).max

_ROW_SCHEMA = (
    "doc_id long, size long, anchor long, "
    "columns array<long>, weights array<int>, reaches array<long>"
)


def build_incidence_rows(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Build one matrix row per ``doc_id`` and ``text``. Both must be non-null, and ids unique.

    - ``size`` is the number of distinct n-grams.
    - ``columns`` and ``weights`` describe the n-grams shared with other documents, rarest first.
      They are empty if the document shares too few to meet the threshold.
    - ``reaches`` holds, for each prefix column, the maximum size of a similar document whose first
      shared column is that one.
    - ``anchor`` is a MinHash of the shared n-grams, usually equal for similar documents. It favours
      columns about as frequent as the last prefix column. Rarer columns would fragment large
      duplicate clusters, and more common ones would group unrelated documents quoting one passage.
    """
    doc_count, text_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_blocks = (text_bytes or 0) // TEXT_BYTES_PER_BLOCK
    layout = Layout.of(num_blocks, shuffle_partitions(texts.sparkSession))
    hot = _find_hot_columns(texts, doc_count, width)

    def shuffle(
        df: DataFrame, to_entries: Callable[[Batches], Iterator[np.ndarray]]
    ) -> DataFrame:
        return layout.deliver(
            df.mapInArrow(lambda batches: layout.pack(to_entries(batches)), CELL_SCHEMA)
        )

    by_column = shuffle(texts, partial(_route_entries, width, hot))
    return shuffle(by_column, _reduce_columns).mapInArrow(
        partial(_assemble_rows, threshold), _ROW_SCHEMA
    )


def hash_ngram_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Hash each text's distinct n-grams. A non-blank text under ``width`` words is one n-gram."""
    words = split_words(pc.ascii_lower(texts))
    starts = offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    positions = np.arange(len(words.codes)) + words.owners * width
    padded[positions] = hash_strings(words.vocabulary)[words.codes]
    ngrams = padded[:-width]
    for shift in range(1, width):
        ngrams = mixed(ngrams) + padded[shift : shift - width]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        distinct(ngrams[start : start + count]) for start, count in zip(starts, counts)
    ]


def _find_hot_columns(texts: DataFrame, doc_count: int, width: int) -> np.ndarray:
    """Return the most frequent n-grams in a sample. Any it misses are just shuffled as usual."""
    if doc_count < HOT_COLUMN_DOCUMENTS:
        return np.empty(0, np.uint64)

    def explode_ngrams(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            ngrams = np.concatenate(hash_ngram_sets(batch["text"], width))
            yield pa.record_batch({"ngram": ngrams.view(np.int64)})

    sample = texts.sample(
        min(1.0, 2 * _HOT_SAMPLE_THRESHOLD / HOT_COLUMN_DOCUMENTS), seed=0
    )
    counts = sample.mapInArrow(explode_ngrams, "ngram long").groupBy("ngram").count()
    hot = counts.filter(F.col("count") >= _HOT_SAMPLE_THRESHOLD).orderBy(
        F.desc("count"), "ngram"
    )
    return np.sort(
        hot.limit(MAX_HOT_COLUMNS).toArrow()["ngram"].to_numpy().view(np.uint64)
    )


def _route_entries(
    width: int, hot: np.ndarray, batches: Batches
) -> Iterator[np.ndarray]:
    """Route entries by column. Document sizes (frequency 0) and hot entries are routed by row."""
    for batch in split_batches(batches):
        ngram_sets, doc_ids = (
            hash_ngram_sets(batch["text"], width),
            batch["doc_id"].to_numpy(),
        )
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        docs = np.repeat(doc_ids, sizes)
        columns = np.concatenate(ngram_sets)
        yield _build_entries(doc_ids, 0, 0, sizes)
        if len(hot):
            is_hot = hot.take(np.searchsorted(hot, columns), mode="clip") == columns
            yield _build_entries(docs[is_hot], columns[is_hot], _HOT_FREQUENCY, 1)
            docs, columns = docs[~is_hot], columns[~is_hot]
        yield _build_entries(docs, columns)


def _reduce_columns(batches: Batches) -> Iterator[np.ndarray]:
    for column_entries, passthrough_entries in iter_block_entries(batches):
        yield passthrough_entries
        yield _merge_shared_columns(*column_entries)


def _merge_shared_columns(docs: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Drop single-document columns and merge the rest by the hash of their document set."""
    order = np.argsort(columns)
    frequencies = np.diff(run_starts(columns[order]), append=len(order))
    docs = docs[order[np.repeat(frequencies > 1, frequencies)]]
    frequencies = frequencies[frequencies > 1]

    doc_set_hashes = np.add.reduceat(mixed(docs), offsets(frequencies)[:-1])
    _, first_idx, counts = np.unique(
        doc_set_hashes, return_index=True, return_counts=True
    )
    weights = np.zeros(len(doc_set_hashes), np.int32)
    weights[first_idx] = counts
    col_idx = np.repeat(np.arange(len(doc_set_hashes)), frequencies)
    docs = docs[weights[col_idx] > 0]
    col_idx = col_idx[weights[col_idx] > 0]
    return _build_entries(
        docs, doc_set_hashes[col_idx], frequencies[col_idx], weights[col_idx]
    )


def _build_entries(*fields: np.ndarray | int) -> np.ndarray:
    """Stack documents, columns and optional frequencies and weights into an array for packing."""
    return np.stack(np.broadcast_arrays(*fields), dtype=np.int64, casting="unsafe")


def _assemble_rows(threshold: Fraction, batches: Batches) -> Batches:
    return (_rows(threshold, *entries) for _, entries in iter_block_entries(batches))


def _rows(
    threshold: Fraction,
    docs: np.ndarray,
    columns: np.ndarray,
    frequencies: np.ndarray,
    weights: np.ndarray,
) -> pa.RecordBatch:
    """Merge each document's entries from the column blocks and apply the size bounds."""
    order = np.lexsort((columns, frequencies, docs))
    starts = run_starts(docs[order], frequencies[order], columns[order])
    docs, columns, frequencies = (
        field[order[starts]] for field in (docs, columns, frequencies)
    )
    weights = np.add.reduceat(weights[order], starts)

    # The first entry of each document holds its size.
    doc_starts = run_starts(docs)
    lengths = np.diff(doc_starts, append=len(docs))
    doc_idx = np.repeat(np.arange(len(doc_starts)), lengths)
    sizes = weights[doc_starts]
    weights[doc_starts] = 0
    cumulative_weights = offsets(weights)
    remaining = (
        cumulative_weights[doc_starts + lengths][doc_idx] - cumulative_weights[:-1]
    )

    # To meet threshold t, an overlap o needs o >= t * size and o >= t * (size + other size - o).
    numerator, denominator = threshold.as_integer_ratio()
    in_prefix = (weights > 0) & (denominator * remaining >= numerator * sizes[doc_idx])
    max_match_sizes = (
        remaining * (denominator + numerator) // numerator - sizes[doc_idx]
    )
    prefix_lengths = np.bincount(doc_idx[in_prefix], minlength=len(doc_starts))
    keep_mask = (weights > 0) & (prefix_lengths > 0)[doc_idx]
    row_lengths = np.bincount(doc_idx[keep_mask], minlength=len(doc_starts))

    # Weighted MinHash: pick the column with the highest ratio of weight to an exponential variate.
    ratios = (
        np.maximum(frequencies, 1)
        / np.maximum(frequencies[doc_starts + prefix_lengths], 1)[doc_idx]
    )
    sampling_weights = weights * np.minimum(ratios, 1 / ratios) ** 2
    scores = sampling_weights / -np.log(((mixed(columns) >> 12) + 0.5) / (1 << 52))
    anchors = columns[np.lexsort((-scores, doc_idx))[doc_starts]]
    return pa.record_batch(
        {
            "doc_id": docs[doc_starts],
            "size": sizes,
            "anchor": anchors,
            "columns": to_list_array(columns[keep_mask], row_lengths),
            "weights": to_list_array(weights[keep_mask].astype(np.int32), row_lengths),
            "reaches": to_list_array(max_match_sizes[in_prefix], prefix_lengths),
        }
    )
