"""Batched byte-pair encoding (BPE) of words, computed as a path through a lattice.

The words are concatenated and indexed by a suffix array. Two binary searches give the range of
suffixes that start with a piece, and thus all its occurrences. These are the edges of the lattice.
Edges are sorted by position and relaxed from left to right.

BPE scores rank merges and can't be summed along a path. However, a sequence of pieces is the
model's encoding if and only if every adjacent pair is compatible: encoded on its own, it yields
the same two pieces (van Antwerpen and Neubeck, 2024). An edge is therefore accepted if it is
compatible with the incoming piece at its start. One edge is accepted at each position, and the
resulting path matches the model's own output.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from quotemill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    unpack_binary_column,
)

# This byte never occurs in UTF-8, so it can delimit words, and it sorts after all text.
SEPARATOR = b"\xff"

_NO_PIECE = -1
_MEMO_BITS = 21


class BpeVocabulary:
    """The pieces of a BPE model and the merge sequence that produces each one.

    ``pieces`` maps texts to ids, ``scores`` ranks merges and is indexed by the resulting id, and
    ``byte_ids`` are the 256 byte-fallback ids for out-of-vocabulary characters.
    """

    def __init__(
        self, pieces: Mapping[str, int], scores: np.ndarray, byte_ids: Sequence[int]
    ):
        self.size = len(scores)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.lengths = np.ones(self.size, np.int32)
        max_steps = max(map(len, pieces))
        # Per piece and merge step: the score of the next merge, and the first and last symbols.
        self._next_score = np.full((self.size, max_steps), -np.inf, np.float32)
        self._first = np.repeat(
            np.arange(self.size, dtype=np.int32)[:, None], max_steps, axis=1
        )
        self._last = self._first.copy()

        score_by_text = {
            text: float(scores[piece_id]) for text, piece_id in pieces.items()
        }
        reachable = {
            text: piece_id
            for text, piece_id in pieces.items()
            if self._trace(text, pieces, score_by_text)
        }
        sorted_pieces = sorted(
            (text.encode(), piece_id, len(text) == 1)
            for text, piece_id in reachable.items()
        )
        texts, ids, is_character = zip(*sorted_pieces, strict=True)
        self.ids = np.array(ids, np.int32)
        self.is_character = np.array(is_character)
        self.lengths[self.ids] = list(map(len, texts))
        self.depth = int(self.lengths.max())
        self.lowest = np.array(texts, f"S{self.depth}")
        self.highest = np.array([text.ljust(self.depth, SEPARATOR) for text in texts])

        merges = sorted(
            (pieces[text[:split]] * self.size + pieces[text[split:]], score)
            for text, score in score_by_text.items()
            for split in range(1, len(text))
            if text[:split] in pieces and text[split:] in pieces
        )
        self._join_pairs = np.array(
            [pair_key for pair_key, _ in merges] + [self.size**2]
        )
        self._join_scores = np.array(
            [score for _, score in merges] + [-np.inf], np.float32
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is compatible, i.e. encodes to the same two pieces.

        Replays the merges of both sides, highest score first and leftmost on ties, until none
        remain or the next merge would cross the boundary.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pending):
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            boundary_score = self._join_score(
                self._last[left, left_step], self._first[right, right_step]
            )
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_step = (left_step + (left_score >= right_score))[is_active]
            right_step = (right_step + (left_score < right_score))[is_active]
            left = left[is_active]
            right = right[is_active]
            pending = pending[is_active]
        return is_compatible

    def _join_score(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self.size + right
        indices = np.searchsorted(self._join_pairs, pair_keys)
        return np.where(
            self._join_pairs[indices] == pair_keys, self._join_scores[indices], -np.inf
        )

    def _trace(
        self, text: str, pieces: Mapping[str, int], score_by_text: Mapping[str, float]
    ) -> bool:
        """Record the merges that build a piece from its characters. Return False if unreachable."""
        piece_id, symbols = pieces[text], list(text)
        for step in range(len(text) - 1):
            merge_scores = [
                score_by_text.get(a + b, -np.inf) for a, b in pairwise(symbols)
            ]
            if (best_score := max(merge_scores)) == -np.inf:
                return False
            self._next_score[piece_id, step] = best_score
            self._first[piece_id, step] = pieces[symbols[0]]
            self._last[piece_id, step] = pieces[symbols[-1]]
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return True


class LatticeEncoder:
    """Encodes batches of words, caching pair compatibility in a fixed-size hash table."""

    def __init__(self, vocabulary: BpeVocabulary) -> None:
        self._vocabulary = vocabulary
        self._memo = np.full(1 << _MEMO_BITS, -1, np.int64)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all words, and each word's offset into them."""
        text, word_starts = unpack_binary_column(
            pc.binary_join_element_wise(words, b"", SEPARATOR)
        )
        starts, pieces = self._edges(text)
        ends = starts + self._vocabulary.lengths[pieces]

        # A position that no edge spans is a cut point on every path, so the segments between cut
        # points are independent and can be relaxed in parallel.
        nodes = np.arange(len(text) + 1)
        n_opened, n_closed = (
            np.bincount(bounds, minlength=len(nodes)) for bounds in (starts + 1, ends)
        )
        is_cut = np.cumsum(n_opened - n_closed) == 0
        segment_offsets = nodes - np.maximum.accumulate(nodes * is_cut)
        positions = segment_offsets.astype(np.min_scalar_type(segment_offsets.max()))[
            ends - 1
        ]
        order = np.argsort(positions, kind="stable")
        incoming_ids = np.full(len(nodes), _NO_PIECE, np.int32)
        for edges in np.split(order, find_run_starts(positions[order])[1:]):
            self._relax(incoming_ids, is_cut, starts[edges], pieces[edges])

        on_path = self._trace_back(incoming_ids, is_cut)
        return incoming_ids[on_path], lengths_to_offsets(on_path)[word_starts]

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece occurrence and every fallback byte."""
        vocabulary = self._vocabulary
        padded = np.pad(text, (0, vocabulary.depth))
        windows = sliding_window_view(padded, vocabulary.depth)[: len(text)].copy()
        # Suffixes only need to be sorted up to the length of the longest piece.
        suffixes = windows.view(f"S{vocabulary.depth}")[:, 0]
        suffix_array = np.argsort(suffixes)
        lower_bounds = np.searchsorted(
            suffixes, vocabulary.lowest, "left", suffix_array
        )
        counts = (
            np.searchsorted(suffixes, vocabulary.highest, "right", suffix_array)
            - lower_bounds
        )
        starts = suffix_array.astype(np.int32)[concat_ranges(lower_bounds, counts)]
        pieces = np.repeat(vocabulary.ids, counts)

        is_character = np.repeat(vocabulary.is_character, counts)
        is_unknown = text != SEPARATOR[0]
        is_unknown[
            concat_ranges(
                starts[is_character], vocabulary.lengths[pieces[is_character]]
            )
        ] = False
        unknown = np.flatnonzero(is_unknown).astype(np.int32)
        return np.append(starts, unknown), np.append(
            pieces, vocabulary.byte_ids[text[unknown]]
        )

    def _relax(
        self,
        incoming_ids: np.ndarray,
        is_cut: np.ndarray,
        starts: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        is_valid = is_cut[starts]
        to_check = np.flatnonzero(~is_valid)
        is_valid[to_check] = self._stay_apart(
            incoming_ids[starts[to_check]], pieces[to_check]
        )
        incoming_ids[starts[is_valid] + self._vocabulary.lengths[pieces[is_valid]]] = (
            pieces[is_valid]
        )

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check pair compatibility via the cache, which stores ``2 * pair_key + is_compatible``."""
        vocab_size = self._vocabulary.size
        pair_keys = left.astype(np.int64) * vocab_size + right
        slots = (pair_keys * 0x9E3779B1 >> 11) & (len(self._memo) - 1)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                2 * new_keys
                + self._vocabulary.stay_apart(*np.divmod(new_keys, vocab_size))
            )[inverse]
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _trace_back(self, incoming_ids: np.ndarray, is_cut: np.ndarray) -> np.ndarray:
        """Backtrack from each cut point to the previous one, marking where each piece ends."""
        on_path = np.zeros(len(incoming_ids), bool)
        positions = np.flatnonzero(is_cut & (incoming_ids != _NO_PIECE))
        while len(positions):
            on_path[positions] = True
            positions = positions - self._vocabulary.lengths[incoming_ids[positions]]
            positions = positions[~is_cut[positions]]
        return on_path
