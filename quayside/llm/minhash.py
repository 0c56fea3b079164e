"""Circulant MinHash (Li and Li, 2021), which computes a full signature from only two permutations.

The first permutation randomizes the universe. Coordinate k is then the minimum value that the second permutation,
circularly shifted by k positions, assigns to any member of the set. A member's values under all shifts form a
contiguous window of that permutation, so a signature costs one memory copy per member and no hashing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_MEMBERS_PER_BATCH = 256


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash scheme with signatures of length ``bands * band_rows``.

    Sets with Jaccard similarity s match on at least one band with probability about
    ``1 - (1 - s ** band_rows) ** bands``. The default false negative rate is 2e-6 at s = 0.75 and 5e-9 at s = 0.8.
    """

    bands: int = 48
    band_rows: int = 5
    universe_bits: int = 20
    seed: int = 0

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial permutation (applied once) and the circulant permutation (shifted per coordinate)."""
        rng = np.random.default_rng(self.seed)
        initial_perm, circulant_perm = (
            rng.permutation(2**self.universe_bits).astype(np.int32) for _ in range(2)
        )
        return initial_perm, circulant_perm

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the signature of a non-empty set of 64-bit hashes, using their high bits to index the universe."""
        initial_perm, windows, _ = _build_permutation_tables(self)
        positions = initial_perm[hashes >> np.uint64(64 - self.universe_bits)]
        min_values = windows[positions[0]]
        for start in range(1, len(positions), _MEMBERS_PER_BATCH):
            min_values = np.minimum(
                min_values,
                windows[positions[start : start + _MEMBERS_PER_BATCH]].min(axis=0),
            )
        return min_values[::-1]

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per band, hashing each band differently. An empty set has no keys."""
        if not len(hashes):
            return np.empty(0, np.int64)
        return (
            self.signature(hashes).reshape(self.bands, self.band_rows)
            * _build_permutation_tables(self)[2]
        ).sum(axis=1)


@lru_cache(maxsize=2)
def _build_permutation_tables(
    scheme: CirculantMinHash,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the initial permutation, the circulant window ending before each position, and the band multipliers."""
    initial_perm, circulant_perm = scheme.permutations()
    signature_length = scheme.bands * scheme.band_rows
    windows = sliding_window_view(
        np.concatenate([circulant_perm[-signature_length:], circulant_perm]),
        signature_length,
    )
    multipliers = (
        np.random.default_rng(scheme.seed + 1).integers(
            2**63, size=(scheme.bands, scheme.band_rows)
        )
        | 1
    )
    return initial_perm, windows, multipliers
