"""Encode and decode batches of text with a SentencePiece BPE vocabulary."""

from array import array
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from lendlake.llm.arrays import to_list_array, to_object_array, offsets
from lendlake.llm.backtracking import BacktrackingEncoder

# SentencePiece represents a space with this character. This module treats both as a space.
_SPACE_MARK = "▁"
_SEGMENT_CACHE_SIZE = 1 << 18
_MAX_CACHED_SEGMENT_LENGTH = 32
# Each invalid UTF-8 byte is decoded as one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def read_vocabulary(model_path: str) -> dict:
    """Load ``Codec`` arguments from a BPE model with byte fallback and no normalisation."""
    model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    ids, byte_ids, surfaces = {}, {}, []
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        if model.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            surfaces.append(piece.encode())
            ids[piece] = piece_id
    scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}

    probe = " Ａ\t ﬁ  "
    requirements = {
        "merge ranks as scores": all(score.is_integer() for score in scores.values()),
        "byte fallback": len(byte_ids) == 256,
        "no normalisation": model.normalize(probe)
        == f" {probe}".replace(" ", _SPACE_MARK),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"{model_path} is not a model with {' and '.join(unmet)}")
    return {"ids": ids, "byte_ids": byte_ids, "scores": scores, "surfaces": surfaces}


class Codec:
    """Encode text to token ids and decode token ids to text.

    Text is first split between any two characters that are never adjacent in a piece. No merge can
    cross such a boundary, so each distinct segment, usually a word, is encoded once and cached.
    """

    def __init__(
        self,
        ids: dict[str, int],
        byte_ids: dict[int, int],
        scores: dict[str, float],
        surfaces: list[bytes],
    ):
        self._packed = _PackedIds(ids, byte_ids)
        self._splitter = BacktrackingEncoder(scores)
        self._cache: dict[str, bytes] = {}
        self._surfaces = np.array(surfaces, object)
        self._is_control = self._surfaces == b""
        self._word_starts = {
            piece_id for piece, piece_id in ids.items() if piece[0] == " "
        }
        # Indexed by adjacent byte pair. Never split before a UTF-8 continuation byte (10xxxxxx).
        self._can_cut = np.tile(np.arange(256) >> 6 != 2, 256)
        byte_pairs = {pair for piece in ids for pair in pairwise(piece.encode())}
        self._can_cut[[left << 8 | right for left, right in byte_pairs]] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        prefixed = (text and f" {text}" for text in to_object_array(texts))
        utf8_texts = [text.replace(_SPACE_MARK, " ").encode() for text in prefixed]
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        text_offsets = offsets(np.array([len(text) for text in utf8_texts]))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )

        dict_encoded = segments.dictionary_encode()
        packed = [
            self._cache.get(segment) or self._segment(segment)
            for segment in to_object_array(dict_encoded.dictionary)
        ]
        flat_ids = np.frombuffer(b"".join(packed), np.int32)
        token_counts = np.fromiter(map(len, packed), np.int64) // flat_ids.itemsize
        ids = to_list_array(flat_ids, token_counts).take(dict_encoded.indices)
        return to_list_array(
            ids.values,
            np.diff(ids.offsets.to_numpy()[boundaries.searchsorted(text_offsets)]),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, preserving nulls."""
        texts = (
            self._text(row.values.to_numpy()) if row.is_valid else None
            for row in id_lists
        )
        return pa.array(texts, pa.string())

    def _segment(self, text: str) -> bytes:
        packed = b"".join(map(self._packed.__getitem__, self._splitter.split(text)))
        if len(self._cache) >= _SEGMENT_CACHE_SIZE:
            # Frequent segments tend to appear early, so evict the newer half of the cache.
            self._cache = dict(islice(self._cache.items(), _SEGMENT_CACHE_SIZE // 2))
        if len(text) <= _MAX_CACHED_SEGMENT_LENGTH:
            self._cache[text] = packed
        return packed

    def _text(self, ids: np.ndarray) -> str:
        # A control token has no text, but a multi-byte character must not be decoded across it.
        is_control = self._is_control[ids]
        runs = np.split(self._surfaces[ids], np.flatnonzero(is_control))
        text = "".join(_decode_utf8(b"".join(run.tolist())) for run in runs)
        return (
            text[1:] if text and ids[is_control.argmin()] in self._word_starts else text
        )


class _PackedIds(dict):
    """Map each piece to its id packed as four bytes, with byte fallback for unknown characters."""

    def __init__(self, ids: dict[str, int], byte_ids: dict[int, int]):
        super().__init__(
            {piece: array("i", [piece_id]).tobytes() for piece, piece_id in ids.items()}
        )
        self._byte_ids = byte_ids

    def __missing__(self, character: str) -> bytes:
        return array("i", map(self._byte_ids.get, character.encode())).tobytes()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
