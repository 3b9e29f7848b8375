"""b-bit MinHash signatures and multi-index hashing for Hamming distance search.

The Hamming distance is the number of positions at which two signatures differ. If it is at most r
and the positions are split into floor(r / (e + 1)) + 1 chunks, at least one chunk has at most e
mismatches (Norouzi et al., 2012). Generating a key for every way to omit e positions from each
chunk therefore guarantees that the two signatures share a key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa

from cellwatch.llm.words import RaggedArray, sizes_to_offsets, splitmix64

_POSITIONS_PER_BATCH = 2**20


@dataclass(frozen=True)
class BBitMinHash:
    """MinHash that keeps ``bits`` bits for each of ``n_hashes`` hashes (Li and Koenig, 2010)."""

    n_hashes: int = 128
    bits: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_hashes < 8 or self.n_hashes % 8 or not 1 <= self.bits <= 16:
            raise ValueError(
                "n_hashes must be a positive multiple of 8, and bits from 1 to 16"
            )

    def of(self, sets: RaggedArray) -> np.ndarray:
        """Compute one signature per set of 64-bit hashes. Empty sets get all zeros."""
        non_empty = np.flatnonzero(sets.sizes)
        # An odd multiplier permutes the odd 32-bit integers, and 32-bit is twice as fast as 64-bit.
        odd_hashes = splitmix64(sets.values).astype(np.uint32) | np.uint32(1)
        seeds = splitmix64(
            np.arange(1, self.n_hashes + 1, dtype=np.uint64) + (self.seed << 32)
        )
        minima = np.empty((self.n_hashes, len(non_empty)), np.uint32)
        permuted = np.empty_like(odd_hashes)
        for multiplier, minima_row in zip(
            seeds.astype(np.uint32) | np.uint32(1), minima
        ):
            np.multiply(odd_hashes, multiplier, out=permuted)
            np.minimum.reduceat(permuted, sets.offsets[non_empty], out=minima_row)
        signatures = np.zeros((len(sets), self.n_hashes), self._symbol)
        signatures[non_empty] = splitmix64(minima.T + seeds) >> np.uint64(
            64 - self.bits
        )
        return signatures

    def radius(self, similarity: float, miss_probability: float) -> int:
        """Return the smallest radius with at most ``miss_probability`` at this ``similarity``."""
        mismatch_prob = (1 - similarity) * (1 - 2.0**-self.bits)
        n = self.n_hashes
        tail_prob = 0.0
        for distance in range(n if mismatch_prob else 0, 0, -1):
            log_prob = distance * math.log(mismatch_prob) + (n - distance) * math.log1p(
                -mismatch_prob
            )
            tail_prob += math.exp(math.log(math.comb(n, distance)) + log_prob)
            if tail_prob > miss_probability:
                return distance
        return 0

    def to_arrow(self, signatures: np.ndarray) -> pa.Array:
        return pa.array([row.tobytes() for row in signatures], pa.binary())

    def from_arrow(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), self._symbol).reshape(
            -1, self.n_hashes
        )

    @property
    def _symbol(self) -> np.dtype:
        return np.dtype("u1" if self.bits <= 8 else "<u2")


@dataclass(frozen=True)
class MultiIndex:
    """Generates blocking keys for signatures of ``length`` symbols.

    Any two signatures within ``radius`` share a key. Allowing more ``errors`` per chunk produces
    longer keys with fewer false positives, at the cost of more keys per signature.
    """

    length: int
    radius: int
    errors: int = 1

    def __post_init__(self) -> None:
        if self.errors < 0 or self.length // self.n_chunks <= self.errors:
            raise ValueError(
                f"{self} leaves no symbol for a key; use more hashes or more bits"
            )

    @property
    def n_chunks(self) -> int:
        return self.radius // (self.errors + 1) + 1

    @cached_property
    def masks(self) -> list[tuple[int, ...]]:
        """The signature positions included in each key."""
        chunks = np.array_split(np.arange(self.length), self.n_chunks)
        return [
            mask
            for chunk in chunks
            for mask in combinations(chunk.tolist(), len(chunk) - self.errors)
        ]

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash the masked positions and their symbols into one key per signature and mask."""
        hashes = splitmix64(
            signatures + (np.arange(1, self.length + 1, dtype=np.uint64) << 16)
        )
        starts = sizes_to_offsets([len(mask) for mask in self.masks])[:-1]
        return np.add.reduceat(
            hashes[:, np.concatenate(self.masks)], starts, axis=1
        ).view(np.int64)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of the signature pairs within the Hamming radius."""
        is_close = np.empty((len(left), len(right)), bool)
        batch_size = max(_POSITIONS_PER_BATCH // max(right.size, 1), 1)
        for start in range(0, len(left), batch_size):
            mismatches = left[start : start + batch_size, np.newaxis] != right
            distances = np.bitwise_count(mismatches.view(np.uint64)).sum(
                axis=2, dtype=np.int32
            )
            is_close[start : start + batch_size] = distances <= self.radius
        return is_close
