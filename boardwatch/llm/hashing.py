"""Vectorised 64-bit hashes. All arithmetic wraps around modulo 2**64."""

import numpy as np

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


class PrefixHashes:
    """Constant-time polynomial hashing of any substring of the most recently loaded bytes."""

    def __init__(self, base: int = GOLDEN_RATIO_64):
        self._base = base
        self._powers = self._inverse_powers = self._sums = np.zeros(0, np.uint64)

    def load(self, data: np.ndarray) -> None:
        """Hash every prefix of ``data``. The power tables are cached across calls."""
        size = len(data) + 1
        if len(self._powers) < size:
            self._powers = np.cumprod(np.full(size, self._base, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(size, pow(self._base, -1, 2**64), np.uint64)
            )
        self._sums = np.zeros(size, np.uint64)
        np.multiply(data, self._powers[1:size], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the hashes of the substrings with the given start offsets and lengths."""
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]

    def of_windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` bytes, indexed by start offset."""
        hashes = self._sums[length:] - self._sums[:-length]
        hashes *= self._inverse_powers[: len(hashes)]
        return hashes
