"""Content-defined chunking with a gear rolling hash.

The hash is sampled at the end of every word, and a boundary is placed at the minimum of each
sliding window of ``MAX_CHUNK_WORDS`` words. Boundaries depend only on nearby bytes, so an insertion
affects only the closest ones. Unlike bit-mask chunking, this also bounds the chunk size without
forced splits, which guarantees that all copies of a passage are chunked identically, except for at
most ``EDGE_WORDS`` words in total across both ends.
"""

import numpy as np

from lendlake.llm.arrays import mixed

MAX_CHUNK_WORDS = 8
# Each byte shifts the 32-bit hash by four bits, so the hash depends on the last eight bytes.
_SHIFT = 4
_HASH_WINDOW_BYTES = 32 // _SHIFT
EDGE_WORDS = 2 * MAX_CHUNK_WORDS - 1 + _HASH_WINDOW_BYTES // 2

_GEAR_TABLE = mixed(np.arange(256)).astype(np.uint32)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 4) + gear[byte]`` at each byte, vectorized by recursive doubling."""
    hashes, span = _GEAR_TABLE.take(data), 1
    while span < _HASH_WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << (_SHIFT * span)
        span *= 2
    return hashes


def find_chunk_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return chunk boundaries as byte and word offsets, from zero to the end of the last word."""
    data = np.frombuffer(text + b" ", np.uint8)
    is_space = _IS_SPACE.take(data)
    last_byte_indices = np.flatnonzero(is_space[1:] > is_space[:-1])
    is_boundary = np.zeros(len(last_byte_indices) + 1, bool)
    is_boundary[[0, -1]] = True
    if len(last_byte_indices) >= MAX_CHUNK_WORDS:
        # Pack the word position into the low 32 bits, where it also breaks ties.
        word_positions = np.arange(1, len(is_boundary), dtype=np.uint64)
        window_min = (
            gear_hashes(data)[last_byte_indices].astype(np.uint64) << 32
            | word_positions
        )
        span = 1
        while span < MAX_CHUNK_WORDS:
            step = min(span, MAX_CHUNK_WORDS - span)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            span = span + step
        is_boundary[window_min.astype(np.uint32)] = True
    word_offsets = np.flatnonzero(is_boundary)
    return np.concatenate([[0], last_byte_indices + 1])[word_offsets], word_offsets


def find_chunk_runs(text: bytes, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte range of the shortest run from each chunk with at least ``min_words`` words.

    If no run reaches the last word, add one that does, so a full duplicate has no unmatched suffix.
    """
    byte_offsets, word_offsets = find_chunk_boundaries(text)
    ends = word_offsets.searchsorted(word_offsets + min_words)
    ends = byte_offsets[ends[ends < len(byte_offsets)]]
    starts = byte_offsets[: len(ends)]
    if len(ends) and ends[-1] < byte_offsets[-1]:
        return np.append(starts, starts[-1]), np.append(ends, byte_offsets[-1])
    return starts, ends
