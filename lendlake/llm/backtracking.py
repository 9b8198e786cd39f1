"""Left-to-right byte-pair encoding (BPE) using backtracking instead of merging.

A sequence of pieces matches standard BPE output if and only if every adjacent pair is compatible:
re-encoding the pair on its own yields the same two pieces. The encoder therefore picks the longest
piece compatible with the previous one and backtracks when there is none. Only one valid sequence
ends at each position, so failed positions are never retried and encoding takes linear time
(van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise
from sys import intern

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 19
_MISSING_PIECE_SCORE = float("-inf")


class BacktrackingEncoder:
    """A BPE encoder equivalent to merging by ``scores``: highest score first, leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._compatible: dict[str, dict[str, bool]] = defaultdict(dict)
        self._checked_pairs = 0
        # Only the longest match at a position is needed, since all other matches are its prefixes.
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            prefixes = (piece[:length] for length in range(len(piece), 1, -1))
            if candidates := [prefix for prefix in prefixes if prefix in scores]:
                self._automaton.add_word(
                    piece, (len(piece) - 1, (*map(intern, candidates), piece[0]))
                )
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pieces. Each out-of-vocabulary character becomes its own piece."""
        text_length, candidates = len(text), [*text, ""]
        for last_index, (offset, longest_first) in self._automaton.iter(text):
            candidates[last_index - offset] = longest_first

        failed_bitmap = bytearray(text_length // 8 + 1)
        pieces = [""]
        candidate_stack = [iter(candidates[0])]
        start = 0
        while start < text_length:
            pair_cache = self._compatible[pieces[-1]]
            for piece in candidate_stack[-1]:
                if (
                    pair_cache[piece]
                    if piece in pair_cache
                    else self._stay_apart(pieces[-1], piece)
                ):
                    end = start + len(piece)
                    if not failed_bitmap[end >> 3] >> (end & 7) & 1:
                        pieces.append(piece)
                        candidate_stack.append(iter(candidates[end]))
                        start = end
                        break
            else:
                failed_bitmap[start >> 3] |= 1 << (start & 7)
                candidate_stack.pop()
                start -= len(pieces.pop())
        return pieces[1:]

    def merge(self, text: str) -> list[str]:
        """Split ``text`` into pieces using standard BPE merging, which takes quadratic time."""
        pieces, get_score = list(text), self._scores.get
        scores = [
            get_score(left + right, _MISSING_PIECE_SCORE)
            for left, right in pairwise(pieces)
        ]
        while (
            best_score := max(scores, default=_MISSING_PIECE_SCORE)
        ) != _MISSING_PIECE_SCORE:
            index = scores.index(best_score)
            pieces[index] += pieces.pop(index + 1)
            del scores[index]
            if index:
                scores[index - 1] = get_score(
                    pieces[index - 1] + pieces[index], _MISSING_PIECE_SCORE
                )
            if index < len(scores):
                scores[index] = get_score(
                    pieces[index] + pieces[index + 1], _MISSING_PIECE_SCORE
                )
        return pieces

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether adjacent pieces are compatible and store the result in a bounded cache."""
        self._checked_pairs += 1
        if not self._checked_pairs % _PAIR_CACHE_SIZE:
            self._compatible.clear()
        is_compatible = self.merge(left + right) == ([left, right] if left else [right])
        self._compatible[left][right] = is_compatible
        return is_compatible
