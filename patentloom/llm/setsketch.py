"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

For each register, every set element is hashed to an exponentially distributed value. The register stores the minimum,
quantised to exponentially spaced levels so that it fits in two bytes. Sketches merge by element-wise maximum, and two
corresponding registers are equal with a probability of at least the Jaccard similarity of their sets.
"""

from functools import reduce

import numpy as np

#: ``BASE`` is the ratio between adjacent levels and ``RATE`` is the exponential rate. Values are as the paper suggests.
BASE, RATE, TOP_LEVEL = 1.001, 20.0, 65_535

_ELEMENT_BATCH_SIZE = 512
_GRID = np.arange(-4, 5)[:, None]
_GRID_STEPS = (1 / 8, 1 / 32, 1 / 128)


class SetSketcher:
    """Builds sketches with ``n_registers`` registers. Only sketches with the same size and seed are comparable."""

    def __init__(self, n_registers: int, seed: int = 0):
        self._multipliers = np.random.RandomState(seed).randint(
            0, 1 << 32, n_registers, np.uint32
        ) | np.uint32(1)

    def sketch(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the registers for a set of well-mixed 64-bit hashes. All registers are 0 for the empty set."""
        batches = (
            hashes[start : start + _ELEMENT_BATCH_SIZE]
            for start in range(0, len(hashes), _ELEMENT_BATCH_SIZE)
        )
        return reduce(
            merge,
            map(self._sketch_part, batches),
            np.zeros(len(self._multipliers), "<u2"),
        )

    def _sketch_part(self, hashes: np.ndarray) -> np.ndarray:
        elements = (hashes >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
        min_uniform = (elements * self._multipliers).min(axis=0) / 2.0**32
        minima = -np.log1p(-min_uniform) / RATE
        return np.minimum(
            1 - np.log(np.minimum(minima, 1)) / np.log(BASE), TOP_LEVEL
        ).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


class JaccardEstimator:
    """Estimates the Jaccard similarity of one set to each of several others from their sketches and cardinalities.

    The likelihood uses the counts of greater, smaller and equal registers, which is more informative than the equal
    count alone. It is unimodal, so a coarse-to-fine grid search finds the maximum.
    """

    def __init__(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ):
        n_greater = (sketch > other_sketches).sum(axis=1)
        n_less = (sketch < other_sketches).sum(axis=1)
        self._counts = n_greater, n_less, len(sketch) - n_greater - n_less
        self._share = size / (size + other_sizes)
        max_similarity = np.minimum(size, other_sizes) / np.maximum(size, other_sizes)
        self.similarity = max_similarity / 2
        for step in _GRID_STEPS:
            candidates = np.clip(self.similarity + step * _GRID, 0, max_similarity)
            scores = self._log_likelihood(candidates)
            self.similarity = candidates[
                scores.argmax(axis=0), np.arange(len(max_similarity))
            ]
            self._best_fit = scores.max(axis=0)

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_register_greater(relative_size: np.ndarray) -> np.ndarray:
            return np.log1p(
                np.maximum(relative_size - (1 - relative_size) * similarity, 0)
                * (1 / BASE - 1)
            ) / -np.log(BASE)

        p_greater = prob_register_greater(self._share)
        p_less = prob_register_greater(1 - self._share)
        probabilities = p_greater, p_less, 1 - p_greater - p_less
        return sum(
            n * np.log(np.maximum(p, 1e-300))
            for n, p in zip(self._counts, probabilities)
        )

    def could_reach(self, threshold: float, log_odds: float = 16.0) -> np.ndarray:
        """Return False only where the estimate is below ``threshold`` and at least ``exp(log_odds)`` times as likely."""
        return (self.similarity >= threshold) | (
            self._best_fit - self._log_likelihood(threshold) < log_odds
        )
