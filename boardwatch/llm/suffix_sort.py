"""Build sparse suffix arrays with a merge sort that compares suffixes using prefix hashes."""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from boardwatch.llm.hashing import PrefixHashes

_Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


def common_prefix_lengths(
    data: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of offsets into ``data``.

    Lengths are capped at ``limits``. Bytes are compared directly, without hashing.
    """
    width = int(limits.max(initial=0)) + 1
    windows = sliding_window_view(
        np.concatenate((data, np.zeros(width, np.uint8))), width
    )
    mismatches = windows[starts_a] != windows[starts_b]
    mismatches[:, -1] = True
    return np.minimum(mismatches.argmax(axis=1), limits)


class SuffixArray:
    """The suffixes ``data[start : start + length]``, sorted within each run of equal ``groups``.

    Each comparison finds the longest common prefix (LCP) of two suffixes by binary search over
    their hashes, then compares the next byte. Adjacent suffixes in the result are verified byte by
    byte. If a hash collision corrupted the order, the sort is repeated without hashes, so the
    result is always exact.

    ``order`` lists suffix indices by rank. ``common`` is the LCP array: the prefix length each
    sorted suffix shares with its predecessor, or -1 at the start of a group.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        groups: np.ndarray,
        hashes: PrefixHashes,
    ):
        self._data = np.append(data, np.uint8(0))
        self._starts = starts
        self._lengths = lengths
        self._hashes = hashes
        hashes.load(self._data)
        indices = np.arange(len(starts))
        is_group_start = np.append(True, groups[1:] != groups[:-1])
        positions_in_group = indices - np.maximum.accumulate(
            np.where(is_group_start, indices, 0)
        )

        for lcp_fn in (self._hashed_extension, self._exact_extension):
            self.order = self._merge_sort(positions_in_group, lcp_fn)
            predecessors = self.order[:-1]
            successors = self.order[1:]
            lcp = self._exact_extension(predecessors, successors)
            if (
                self._precedes(predecessors, successors, lcp) | is_group_start[1:]
            ).all():
                break
        self.common = np.where(is_group_start, -1, np.append(0, lcp))
        self._ranks = np.empty_like(indices)
        self._ranks[self.order] = indices

    def longest_matches(self) -> np.ndarray:
        """Return each suffix's maximum LCP with another in its group, or -1 if there is none."""
        return np.maximum(self.common, np.append(self.common[1:], -1))[self._ranks]

    def prefix_classes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return equivalence class ids for ``suffixes``, by group and ``length``-byte prefix."""
        return np.cumsum(self.common < length)[self._ranks[suffixes]]

    def _merge_sort(
        self, positions_in_group: np.ndarray, lcp_fn: _Extension
    ) -> np.ndarray:
        """Run a bottom-up merge sort, vectorized over all pairs of runs.

        Each element of a right run is placed by binary search in the matching left run.
        """
        order = np.arange(len(positions_in_group))
        width = 1
        while len(right := np.flatnonzero(positions_in_group & width)):
            positions_in_run = positions_in_group[right] % width
            high = right - positions_in_run
            low = high - width
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                probe = order[middle]
                target = order[right[active]]
                probe_precedes = self._precedes(probe, target, lcp_fn(probe, target))
                low[active[probe_precedes]] = middle[probe_precedes] + 1
                high[active[~probe_precedes]] = middle[~probe_precedes]
            merged = np.full_like(order, -1)
            # Insertion points are already non-decreasing unless hashes collide.
            merged[np.maximum.accumulate(low) + positions_in_run] = order[right]
            merged[merged < 0] = np.delete(order, right)
            order, width = merged, 2 * width
        return order

    def _precedes(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        is_smaller = (
            self._data[self._starts[a] + lcp] < self._data[self._starts[b] + lcp]
        )
        return (lcp == self._lengths[a]) | (is_smaller & (lcp < self._lengths[b]))

    def _exact_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        limits = np.minimum(self._lengths[a], self._lengths[b])
        return common_prefix_lengths(
            self._data, self._starts[a], self._starts[b], limits
        )

    def _hashed_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        hash_fn = self._hashes.of
        starts_a = self._starts[a]
        starts_b = self._starts[b]
        lcp = np.minimum(self._lengths[a], self._lengths[b])
        mismatches = np.flatnonzero(hash_fn(starts_a, lcp) != hash_fn(starts_b, lcp))
        starts_a = starts_a[mismatches]
        starts_b = starts_b[mismatches]
        high = lcp[mismatches]
        low = np.zeros_like(high)
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) // 2
            hashes_match = hash_fn(starts_a, middle) == hash_fn(starts_b, middle)
            low = np.where(hashes_match, middle, low)
            high = np.where(hashes_match, high, middle)
        lcp[mismatches] = low
        return lcp
