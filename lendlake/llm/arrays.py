"""Array helpers for operator code that processes Arrow batches on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """Dictionary-encoded words in input order. ``owners`` holds each word's source text index."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace. ``vocabulary`` lets callers process each distinct word once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    counts = np.bincount(text_indices, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each up to about ``SLICE_BYTES`` plus one text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    bounds = [*run_starts(ends // SLICE_BYTES).tolist(), len(texts)]
    return (slice(*bound) for bound in pairwise(bounds))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of each batch's ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert strings or bytes to Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxh3_64_intdigest, to_object_array(strings.cast(pa.large_binary()))),
        np.uint64,
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a pseudorandom bijection on 64-bit integers."""
    values = values.view(np.uint64) + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given consecutive group sizes."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from consecutive groups of values."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)
