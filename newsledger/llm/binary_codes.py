"""Binary quantization of randomly rotated vectors, and similarity estimation from the resulting codes.

The estimator and its error bound follow Gao and Long, "RaBitQ" (SIGMOD 2024).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsledger.llm.arrays import mix64

# Error bound in standard deviations for orthogonal vectors. It is far more conservative for similar vectors.
CONFIDENCE = 3.0
# Approximate minimum fraction of cosine similarity retained after quantizing both vectors to four bits.
COSINE_AFTER_ROUNDING = 0.96


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, so squares stay finite without losing precision."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact cosine similarity between every row of ``left`` and every row of ``right``."""
    left = rescale_vectors(left)
    right = rescale_vectors(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def rotation(dimensions: int, seed: int) -> np.ndarray:
    """Build a reproducible random rotation matrix, with the output dimension rounded up to a multiple of 64."""
    gaussian = np.random.default_rng([seed, dimensions]).standard_normal(
        (-(-dimensions // 64) * 64, dimensions)
    )
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T


@dataclass(frozen=True)
class Codes:
    """Sign bits of rotated unit vectors, with correction factors (the cosine between each vector and its signs)."""

    bits: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray) -> "Codes":
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return cls(np.packbits(rotated > 0, axis=1), factors.astype(np.float32))

    def estimates(self, rotated: np.ndarray) -> np.ndarray:
        """Return unbiased pairwise inner product estimates against rotated (optionally quantized) unit vectors."""
        signs = np.unpackbits(self.bits, axis=1).astype(np.float32) * 2 - 1
        return (
            signs
            / (self.factors[:, None] * math.sqrt(signs.shape[1]))
            @ rotated.astype(np.float32).T
        )

    def margins(self) -> np.ndarray:
        """Return the error bound on the inner product estimates for each encoded vector."""
        error_scale = np.sqrt(np.maximum(0, 1 - self.factors**2)) / self.factors
        return CONFIDENCE * error_scale / math.sqrt(8 * self.bits.shape[1] - 1)


@dataclass(frozen=True)
class Rounded:
    """Rotated unit vectors quantized to four bits per dimension, used as the query side of an estimate.

    Stochastic rounding, driven by a hash of each value, keeps the estimates unbiased.
    """

    nibbles: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray) -> "Rounded":
        steps = np.abs(rotated).max(axis=1) / 7.5
        dither = mix64(rotated.view(np.uint64)) / 2.0**64
        levels = (
            np.floor(rotated / steps[:, None] + 7.5 + dither)
            .clip(0, 15)
            .astype(np.uint8)
        )
        return cls(levels[:, ::2] << 4 | levels[:, 1::2], steps.astype(np.float32))

    def levels(self) -> np.ndarray:
        """Unpack the vectors in units of their quantization step. Values are half-integers, so sums are exact."""
        return (
            np.dstack([self.nibbles >> 4, self.nibbles & 15]).reshape(
                len(self.nibbles), -1
            )
            - 7.5
        )
