"""Weighted word shingles, their ProbMinHash signatures, and their exact similarity.

The similarity is the probability Jaccard index (Moulton and Jiang, 2018). When no shingle repeats
within a text, it equals the standard Jaccard index.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from boardwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_chunk_slices,
    concat_ranges,
    unpack,
)
from boardwatch.llm.hashing import GOLDEN_RATIO_64, mix64

# Prevents floating-point error from dropping pairs that are exactly at the threshold.
TOLERANCE = 1e-9

_SHINGLE_BITS = 52
_LONG_WORD_BYTES = 32
_MATRIX_COLUMNS = 2048


class Shingles:
    """Hashes and weights of the distinct shingles in a batch of texts, sorted by hash per text.

    Texts are lowercased and split on whitespace. A text shorter than the shingle size yields one
    shingle, and a text without words yields none. A shingle occurring n times has weight 1 + ln(n),
    so a single frequently repeated line cannot dominate the similarity.
    """

    def __init__(self, texts: pa.Array, words: int):
        parts = [
            _count_shingles(texts[rows], words) for rows in iter_chunk_slices(texts)
        ]
        self.ids, counts, sizes = (np.concatenate(part) for part in zip(*parts))
        self.weights = 1 + np.log(counts)
        self.offsets = lengths_to_offsets(sizes)
        self.texts = offsets_to_segment_ids(self.offsets)
        self.totals = np.bincount(self.texts, self.weights, len(texts)).astype(float)

    def signatures(self, size: int) -> np.ndarray:
        """Sample ``size`` shingles per text, with collision probability equal to text similarity.

        Implements ProbMinHash1 (Ertl, 2020). Each shingle seeds a Poisson process whose rate is its
        weight. Each arrival is assigned to a random register, which keeps the earliest. A shingle
        is dropped once its arrival time exceeds the maximum register value for its text.
        """
        min_times = np.full(len(self.totals) * size, np.inf)
        signatures = np.zeros(len(min_times), np.uint64)
        ids = self.ids
        weights = self.weights
        rows = self.texts
        last_times, n_draws = np.zeros(len(ids)), 0
        while len(ids):
            draws = np.arange(n_draws + 1, n_draws + 2 + n_draws // 3, dtype=np.uint64)
            bits = mix64(ids + draws[:, None] * GOLDEN_RATIO_64)
            times = np.log(((bits >> 24).view(np.int64) + 1) * 2.0**-40) / -weights
            times[0] += last_times
            if len(draws) > 1:
                np.cumsum(times, axis=0, out=times)
            registers = (
                rows * size + ((bits.view(np.int64) & 0xFFFFFF) * size >> 24)
            ).ravel()
            np.minimum.at(min_times, registers, times.ravel())
            min_indices = np.flatnonzero(min_times[registers] == times.ravel())
            signatures[registers[min_indices]] = ids[min_indices % len(ids)]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, size).max(axis=1)[rows]
            )
            ids = ids[active]
            weights = weights[active]
            rows = rows[active]
            last_times = times[-1, active]
            n_draws += len(draws)
        return signatures.reshape(-1, size)

    def similarity(self, first: int, second: int) -> float:
        """Return the exact probability Jaccard index of two texts, or 0 if either has no words."""
        a, b = (slice(*self.offsets[row : row + 2]) for row in (first, second))
        _, a_indices, b_indices = np.intersect1d(
            self.ids[a], self.ids[b], True, return_indices=True
        )
        x = self.weights[a][a_indices]
        y = self.weights[b][b_indices]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        # After sorting by x / y, max(x[j] / x[i], y[j] / y[i]) equals x[j] / x[i] for j >= i.
        x_suffix_sums = self.totals[first] - (np.cumsum(x) - x)
        y_prefix_sums = self.totals[second] - np.cumsum(y[::-1])[::-1]
        return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))

    def spanning_links(
        self, is_unlinked: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the similarity graph.

        Texts where ``is_unlinked`` is false are assumed to form one connected component already.
        """
        overlap = self._shared_weights()
        is_candidate = (overlap > 0) & may_reach_threshold(
            overlap, overlap.T, threshold
        )
        labels = np.where(is_unlinked, np.arange(len(is_unlinked)), -1)
        for row in np.flatnonzero(is_unlinked):
            for other in np.flatnonzero(is_candidate[row] & (labels != labels[row])):
                if labels[other] == labels[row]:
                    continue
                if self.similarity(row, other) >= threshold - TOLERANCE:
                    labels[labels == labels[other]] = labels[row]
                    yield row, other

    def _shared_weights(self) -> np.ndarray:
        """Return a matrix where [i, j] is the fraction of text i's weight on shingles in text j."""
        _, columns, doc_freqs = np.unique(
            self.ids, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[columns] > 1
        rows = self.texts[is_shared]
        columns = (np.cumsum(doc_freqs > 1) - 1)[columns[is_shared]]
        normalized_weights = self.weights[is_shared] / self.totals[rows]
        overlap = np.zeros((len(self.totals),) * 2)
        n_columns = int(columns.max(initial=-1)) + 1
        for start in range(0, n_columns, _MATRIX_COLUMNS):
            in_block = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
            matrix = np.zeros((len(overlap), min(_MATRIX_COLUMNS, n_columns - start)))
            matrix[rows[in_block], columns[in_block] - start] = normalized_weights[
                in_block
            ]
            overlap += matrix @ np.sign(matrix).T
        return overlap


def may_reach_threshold(first_overlap, second_overlap, threshold: float):
    """Check if two texts sharing at most these fractions of their weight can reach ``threshold``.

    Uses the upper bound 1 / (1/a + 1/b - 1). Accepts NumPy arrays and Spark columns.
    """
    product = first_overlap * second_overlap
    return product >= (threshold - 2 * TOLERANCE) * (
        first_overlap + second_overlap - product
    )


def _count_shingles(
    texts: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, offsets = _word_hashes(texts)
    word_counts = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], words), 0)
    windows = np.zeros(len(padded) - words + 1, np.uint64)
    for position in range(words):
        windows += padded[position : position + len(windows)]
        windows *= GOLDEN_RATIO_64
    n_shingles = np.maximum(word_counts - words + 1, word_counts > 0)
    rows = np.arange(len(word_counts))
    keys = windows[concat_ranges(offsets[:-1] + rows * words, n_shingles)] >> (
        64 - _SHINGLE_BITS
    )
    keys |= np.repeat(rows.astype(np.uint64) << _SHINGLE_BITS, n_shingles)
    keys, frequencies = np.unique(keys, return_counts=True)
    n_distinct = np.bincount(
        (keys >> _SHINGLE_BITS).view(np.int64), minlength=len(word_counts)
    )
    return keys & (1 << _SHINGLE_BITS) - 1, frequencies, n_distinct


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word eight bytes at a time, and return the hashes with per-text offsets."""
    data, offsets = unpack(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " " * 8)
    )
    in_word = (data != 32) & ((data < 9) | (data > 13))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = lengths.astype(np.uint64)
    for position in range(0, _LONG_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > position)
        excess_bits = (8 * np.maximum(position + 8 - lengths[active], 0)).view(
            np.uint64
        )
        hashes[active] = mix64(
            hashes[active] * GOLDEN_RATIO_64
            + (uint64_view[starts[active] + position] << excess_bits)
        )
    for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[index] = xxhash.xxh64_intdigest(data[starts[index] : ends[index]])
    return hashes, np.searchsorted(starts, offsets)
