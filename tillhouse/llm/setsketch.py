"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element generates an exponentially distributed value for every register. A register stores the quantized logarithm
of the minimum value, so its levels are exponentially spaced and fit in 16 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import mix64, ranges

_MAX_LEVEL = 2**16 - 1
_UNSET = np.iinfo(np.int64).max
_SEARCH_STEPS = 24


@dataclass(frozen=True)
class SetSketch:
    """Sketch parameters: ``size`` registers, the logarithm ``base`` and the exponential distribution's ``rate``."""

    size: int = 256
    base: float = 1.001
    rate: float = 20.0

    def __post_init__(self) -> None:
        if self.size.bit_count() != 1 or self.size > 2**16 or not 1 < self.base <= 2:
            raise ValueError(
                "The size must be a power of two up to 65536, and the base must lie between 1 and 2."
            )

    def registers(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes. An empty set gets all zeros.

        Each element samples one value from each equal-probability interval, in ascending order, and assigns them to
        registers using its own permutation. Sampling stops once all of a set's registers have a value, because later
        intervals cannot lower any of them.
        """
        counts, size = np.diff(offsets), self.size
        minima = np.full((len(counts), size), _UNSET)
        n_sampled = np.zeros(len(counts), np.int64)
        pending = np.flatnonzero(counts)
        while len(pending):
            n_to_sample = np.minimum(
                -(-2 * size // counts[pending]), size - n_sampled[pending]
            )
            rows = np.repeat(pending, n_to_sample)
            intervals = ranges(n_sampled[pending], n_to_sample)
            hashes = elements[ranges(offsets[rows], counts[rows])]
            rows, intervals = np.repeat(rows, counts[rows]), np.repeat(
                intervals, counts[rows]
            )
            fractions = (
                mix64(hashes + intervals.view(np.uint64)) >> np.uint64(32)
            ).view(np.int64)
            hashes = hashes.view(np.int64)
            register_indices = (hashes + intervals * (hashes >> 16 | 1)) & (size - 1)
            np.minimum.at(
                minima.reshape(-1),
                rows * size + register_indices,
                intervals << 32 | fractions,
            )
            n_sampled[pending] += n_to_sample
            pending = pending[minima[pending].max(axis=1) == _UNSET]

        registers = np.zeros(minima.shape, np.uint16)
        values = -np.log1p(-(minima[counts > 0] + 0.5) / (size * 2**32)) / self.rate
        registers[counts > 0] = np.clip(
            np.floor(1 - np.log(values) / np.log(self.base)), 0, _MAX_LEVEL
        )
        return registers

    @staticmethod
    def merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers of the union of each pair of sets."""
        return np.maximum(left, right)

    def band_keys(self, registers: np.ndarray, band_size: int) -> np.ndarray:
        """Hash each LSH band of registers. Two sets match in a register with probability >= their Jaccard index."""
        n_bands = self.size // band_size
        keys = np.tile(
            mix64(np.arange(1, n_bands + 1, dtype=np.uint64)), (len(registers), 1)
        )
        for offset in range(band_size):
            keys = mix64(keys + registers[:, offset : n_bands * band_size : band_size])
        return keys


class JointLikelihood:
    """Likelihood function for the Jaccard index of set pairs, given their registers and known cardinalities.

    Uses the counts of greater, smaller and equal registers. When the cardinalities differ, this is more informative
    than the fraction of equal registers that MinHash uses.
    """

    def __init__(
        self,
        sketch: SetSketch,
        registers: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ):
        left_regs = registers[left]
        right_regs = registers[right]
        n_gt = np.count_nonzero(left_regs > right_regs, axis=1)
        n_lt = np.count_nonzero(left_regs < right_regs, axis=1)
        self._counts = np.stack([n_gt, n_lt, sketch.size - n_gt - n_lt])
        self._base = sketch.base
        self._shares = np.stack([sizes[left], sizes[right]]) / (
            sizes[left] + sizes[right]
        )
        self._highest = np.minimum(sizes[left], sizes[right]) / np.maximum(
            sizes[left], sizes[right]
        )

    def log_at(self, jaccard: np.ndarray | float) -> np.ndarray:
        exclusive_fractions = np.maximum(self._shares - self._shares[::-1] * jaccard, 0)
        p_greater = -np.log1p(-exclusive_fractions * (1 - 1 / self._base)) / np.log(
            self._base
        )
        probabilities = np.vstack([p_greater, 1 - p_greater.sum(axis=0)])
        return (
            self._counts * np.log(np.maximum(probabilities, np.finfo(float).tiny))
        ).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Find each pair's maximum-likelihood Jaccard index by ternary search, as the log-likelihood is concave."""
        low = np.zeros_like(self._highest)
        high = self._highest
        for _ in range(_SEARCH_STEPS):
            third = (high - low) / 3
            is_increasing = self.log_at(low + third) < self.log_at(high - third)
            low = np.where(is_increasing, low + third, low)
            high = np.where(is_increasing, high, high - third)
        return (low + high) / 2

    def may_reach(self, threshold: float, evidence: float) -> np.ndarray:
        """Return False if the sizes rule out ``threshold`` or a lower estimate is ``exp(evidence)`` times as likely."""
        estimates = self.estimate()
        is_plausible = (estimates >= threshold) | (
            self.log_at(estimates) - self.log_at(threshold) < evidence
        )
        return is_plausible & (self._highest >= threshold)
