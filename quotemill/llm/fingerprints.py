"""Vectorized 64-bit fingerprints of words and word n-grams for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    unpack_binary_column,
)

# Lookup table of word bytes: everything except ASCII whitespace.
NOT_BLANK = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])

# The odd constants of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_WORDS_PER_BATCH = 32768


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges into the concatenated texts.

    Text ``i`` starts at byte ``text_offsets[i]`` and at word ``offsets[i]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, is_word_byte: np.ndarray = NOT_BLANK
    ) -> "Words":
        data, text_offsets = unpack_binary_column(texts)
        in_word = is_word_byte[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's text."""
        return lengths_to_row_indices(self.counts())

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return concat_ranges(0, self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self.starts))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``max_bytes`` bytes if given."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = np.empty(len(self.starts), np.uint64)
        for batch_start in range(0, len(hashes), _WORDS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
            lengths = (self.ends[batch] - self.starts[batch]).clip(1, max_bytes)
            hashes[batch] = _hash_byte_ranges(uint64_view, self.starts[batch], lengths)
        return hashes


def hash_windows(
    hashes: np.ndarray, remaining_words: np.ndarray, window_size: int, seed: int = 0
) -> np.ndarray:
    """Hash the ``window_size`` words starting at each word, truncated at the end of its text.

    Different seeds give independent fingerprints.
    """
    multipliers = mix_bits(
        np.arange(1, window_size + 1, dtype=np.uint64) + np.uint64(seed << 32)
    )
    window_hashes = np.zeros(len(hashes), np.uint64)
    for offset, multiplier in enumerate(multipliers[: len(hashes)] | np.uint64(1)):
        n_windows = len(hashes) - offset
        head = window_hashes[:n_windows]
        np.add(
            head,
            hashes[offset:] * multiplier,
            out=head,
            where=remaining_words[:n_windows] > offset,
        )
    return mix_bits(window_hashes)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def _hash_byte_ranges(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the hashes of each range's 8-byte chunks, salted with the number of bytes remaining."""
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    values = (
        uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets]
        & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    chunk_hashes = mix_bits(values + remaining_bytes.view(np.uint64) * _GOLDEN)
    return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])
