"""Signature trees and a dual-tree traversal for Jaccard similarity joins.

A leaf stores a set as a token bitmap and a size. An internal node stores the OR of its descendants'
bitmaps and the range of their sizes. The overlap of two nodes' bitmaps is an upper bound on the
overlap of any two sets below them, so most node pairs are pruned without comparing their sets.
Bitmaps have one bit per token, which makes the bound exact at the leaves.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 8

_WORDS_PER_BATCH = 1 << 18


class Level(NamedTuple):
    """The nodes at one depth. Children of node ``i`` start at ``i * FANOUT`` in the level below."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray

    def parents(self) -> "Level":
        child_starts = np.arange(0, len(self.bitmaps), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.minimum.reduceat(self.min_size, child_starts),
            np.maximum.reduceat(self.max_size, child_starts),
        )


class SignatureTree:
    """A bulk-loaded tree. Sets are sorted by bitmap so that similar sets become siblings.

    ``sizes`` may include tokens that are unique to one set and therefore need no bit.
    """

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray) -> None:
        bitmap_bytes = np.ascontiguousarray(bitmaps).view(f"S{bitmaps[0].nbytes}")[:, 0]
        self.rows = np.lexsort([sizes, bitmap_bytes])
        self._levels = [Level(bitmaps[self.rows], sizes[self.rows], sizes[self.rows])]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())

    @property
    def height(self) -> int:
        return len(self._levels) - 1

    def level(self, height: int) -> Level:
        """Return the level at ``height`` above the leaves, clamped to the root."""
        return self._levels[min(height, self.height)]


def find_similar_pairs(
    first: SignatureTree, second: SignatureTree, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of pairs at or above the threshold. A self-join returns each pair once."""
    left = right = np.zeros(1, np.int64)
    left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
    for height in reversed(range(max(first.height, second.height) + 1)):
        left_level = first.level(height)
        right_level = second.level(height)
        left = (FANOUT * left[:, None] + left_child).ravel()
        right = (FANOUT * right[:, None] + right_child).ravel()
        is_valid = (left < len(left_level.bitmaps)) & (right < len(right_level.bitmaps))
        if first is second:
            is_valid &= left <= right if height else left < right
        left, right = left[is_valid], right[is_valid]
        is_candidate = may_link(left_level, left, right_level, right, threshold)
        left = left[is_candidate]
        right = right[is_candidate]
    return first.rows[left], second.rows[right]


def may_link(
    left_level: Level,
    left: np.ndarray,
    right_level: Level,
    right: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask of the node pairs whose Jaccard upper bound meets the threshold."""
    size_bound = np.minimum(left_level.max_size[left], right_level.max_size[right])
    overlap = np.minimum(
        count_common_bits(left_level.bitmaps, left, right_level.bitmaps, right),
        size_bound,
    )
    size_sum = np.maximum(left_level.min_size[left], overlap) + np.maximum(
        right_level.min_size[right], overlap
    )
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def count_common_bits(
    left_bitmaps: np.ndarray,
    left: np.ndarray,
    right_bitmaps: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    counts = np.empty(len(left), np.int64)
    batch_size = max(1, _WORDS_PER_BATCH // left_bitmaps.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            left_bitmaps[left[batch]] & right_bitmaps[right[batch]]
        ).sum(axis=1)
    return counts


def build_token_bitmaps(
    tokens: np.ndarray, rows: np.ndarray, n_rows: int
) -> np.ndarray:
    """Build one bitmap per row, with a bit for each token that occurs in at least two rows."""
    _, token_indices, counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[token_indices]
    bit_indices = (np.cumsum(counts > 1) - 1)[token_indices[is_shared]]
    bitmaps = np.zeros((n_rows, bit_indices.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (rows[is_shared], bit_indices // 64),
        np.uint64(1) << (bit_indices % 64).view(np.uint64),
    )
    return bitmaps
