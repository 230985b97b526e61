"""Binary quantization of unit vectors for inner product estimation (Gao and Long, 2024).

A code holds the sign bits of a randomly rotated vector. Its correction factor is the cosine between
the vector and the hypercube vertex given by those signs. A query's inner product with that vertex,
divided by the factor, is an unbiased estimate of its inner product with the vector, with known
error. The estimate stays unbiased if the query is itself quantized to a *sketch* of four bits per
dimension, so neither full-precision vector is needed.
"""

from typing import NamedTuple

import numpy as np

# A sketch's 16 quantization levels extend this many steps below zero, and one more above.
_MAX_QUANTIZED_LEVEL = 7


class BinaryCodes(NamedTuple):
    bits: np.ndarray
    factors: np.ndarray


class Sketches(NamedTuple):
    """Rotated vectors quantized to multiples of their ``steps``, packed two levels per byte."""

    levels: np.ndarray
    steps: np.ndarray


class Quantizer:
    """Quantizes fixed-dimension vectors under a seeded rotation and estimates inner products."""

    def __init__(self, dimensions: int, seed: int) -> None:
        self.dimensions = dimensions
        rng = np.random.default_rng(seed)
        q, r = np.linalg.qr(rng.normal(size=(dimensions,) * 2))
        self._rotation = (q * np.sign(np.diag(r))).astype(np.float32)
        # Subtractive dithering makes the quantization error independent of the value.
        self._dither = _MAX_QUANTIZED_LEVEL + rng.random(dimensions, np.float32)

    def encode(self, unit_vectors: np.ndarray) -> BinaryCodes:
        rotated = self._rotated(unit_vectors)
        factors = np.abs(rotated).sum(axis=1) / np.float32(self.dimensions**0.5)
        return BinaryCodes(np.packbits(rotated > 0, axis=1), factors)

    def sketch(self, unit_vectors: np.ndarray) -> Sketches:
        rotated = self._rotated(unit_vectors)
        steps = np.abs(rotated).max(axis=1) / _MAX_QUANTIZED_LEVEL
        levels = np.rint(rotated / steps[:, None] + self._dither).astype(np.uint8)
        levels = np.pad(levels, [(0, 0), (0, self.dimensions % 2)])
        return Sketches(levels[:, ::2] << 4 | levels[:, 1::2], steps)

    def estimates(
        self, codes: BinaryCodes, queries: np.ndarray | Sketches
    ) -> np.ndarray:
        """Estimate the inner products of encoded vectors (rows) and unit queries (columns)."""
        signs = (
            np.unpackbits(codes.bits, axis=1, count=self.dimensions) * np.float32(2) - 1
        )
        scaled = signs / (codes.factors[:, None] * np.float32(self.dimensions**0.5))
        return scaled @ self._rotated(queries).T

    def standard_errors(
        self, codes: BinaryCodes, cosine: float, steps: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the standard errors of ``estimates`` at this cosine; closer queries have less.

        ``steps`` are the query sketches' step sizes. If omitted, one column applies to all queries.
        """
        variance = (
            (1 - codes.factors**2).clip(0)
            * (1 - cosine**2)
            / max(self.dimensions - 1, 1)
        )
        return np.sqrt(variance[:, None] + steps**2 / 12) / codes.factors[:, None]

    def _rotated(self, vectors: np.ndarray | Sketches) -> np.ndarray:
        if not isinstance(vectors, Sketches):
            return vectors.astype(np.float32) @ self._rotation
        levels = np.stack(np.divmod(vectors.levels, 16), axis=2).reshape(
            len(vectors.steps), -1
        )
        return (levels[:, : self.dimensions] - self._dither) * vectors.steps[:, None]
