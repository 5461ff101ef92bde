"""Circulant MinHash (Li and Li, "C-MinHash", 2021) with LSH banding.

Classic MinHash needs one permutation per signature coordinate. C-MinHash needs only two: sigma
permutes the set's elements, and pi, circularly shifted by k for coordinate k, ranks them. An
element's ranks for all coordinates are therefore contiguous in a single lookup table.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from runledger.llm.arrays import mix64

PERMUTATION_SIZE = 1 << 20
_ELEMENT_BATCH_SIZE = 512


@lru_cache(maxsize=2)
def permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sigma and pi. They depend only on the seed, so they are identical on all executors."""
    counters = np.arange(2 * PERMUTATION_SIZE, dtype=np.uint64) + np.uint64(
        2 * PERMUTATION_SIZE * seed
    )
    sigma, pi = np.argsort(mix64(counters).reshape(2, PERMUTATION_SIZE), axis=1).astype(
        np.uint32
    )
    return sigma, pi


@lru_cache(maxsize=2)
def _circulant_permutation_view(seed: int, coordinates: int) -> np.ndarray:
    """Return a view whose row i holds pi(i), pi(i + 1), ..., wrapping around at the end."""
    _, pi = permutations(seed)
    return sliding_window_view(np.concatenate([pi, pi[: coordinates - 1]]), coordinates)


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures with `bands * rows` coordinates."""

    bands: int
    rows: int
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float = 1e-6, coordinates: int = 288
    ) -> "CirculantMinHash":
        """Choose the most selective banding with false negative rate `miss_rate` at `threshold`."""
        for rows in range(16, 0, -1):
            collision_prob = threshold**rows
            bands = (
                1
                if collision_prob == 1
                else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
            )
            if bands * rows <= coordinates:
                break
        return cls(bands, rows)

    def signature(self, elements: np.ndarray) -> np.ndarray:
        """Return the minimum rank of the 64-bit element hashes under each circular shift of pi."""
        ranks = _circulant_permutation_view(self.seed, self.bands * self.rows)
        positions = permutations(self.seed)[0][elements % PERMUTATION_SIZE]
        min_ranks = np.full(ranks.shape[1], PERMUTATION_SIZE, np.uint32)
        for start in range(0, len(positions), _ELEMENT_BATCH_SIZE):
            np.minimum(
                min_ranks,
                ranks[positions[start : start + _ELEMENT_BATCH_SIZE]].min(axis=0),
                min_ranks,
            )
        return min_ranks

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH keys per set, each hashing a signature band and its index."""
        signatures = np.array([self.signature(elements) for elements in sets])
        keys = np.arange(self.bands, dtype=np.uint64) << 32
        for row in signatures.reshape(len(sets), self.bands, self.rows).transpose(
            2, 0, 1
        ):
            keys = mix64(keys + row)
        return keys.view(np.int64)
