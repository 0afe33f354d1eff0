"""Bin packing on a histogram of lengths. Runtime depends on the capacity, not on the counts."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import chain, islice, repeat
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A group of ``sequences`` bins with identical ``contents`` (piece length to count)."""

    sequences: int
    contents: Mapping[int, int]


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Apply dominance reduction, then pack the remaining pieces with best-fit decreasing."""
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return patterns that belong to an optimal packing, and a histogram of the remaining pieces.

    Implements the Martello and Toth (1990) reduction for sets of up to three pieces. A dominant
    set stays dominant as pieces are removed, so all its copies are fixed at once.
    """
    inventory = _PieceInventory(histogram)
    fixed_patterns = []
    changed = True
    while changed:
        changed = False
        for length in inventory.lengths[::-1]:
            while inventory.counts[length] and (
                dominant_set := _find_dominant_set(inventory, length, capacity)
            ):
                contents = Counter(dominant_set)
                copies = min(
                    inventory.counts[member] // count
                    for member, count in contents.items()
                )
                for member in dominant_set:
                    inventory.remove(member, copies)
                fixed_patterns.append(PackingPattern(copies, contents))
                changed = True
    return fixed_patterns, {
        length: inventory.counts[length] for length in inventory.lengths
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the fullest sequence they fit in, batching equal lengths."""
    empty_pattern = PackingPattern(sum(histogram.values()), {})
    bins = [(capacity, empty_pattern)]

    def add_pattern(
        free_space: int, sequences: int, contents: Mapping[int, int]
    ) -> None:
        if sequences:
            insort(
                bins,
                (free_space, PackingPattern(sequences, contents)),
                key=lambda entry: entry[0],
            )

    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space, pattern = bins.pop(
                bisect_left(bins, length, key=lambda entry: entry[0])
            )
            per_sequence = min(count, free_space // length)
            n_filled = min(pattern.sequences, count // per_sequence)
            add_pattern(
                free_space - per_sequence * length,
                n_filled,
                {**pattern.contents, length: per_sequence},
            )
            add_pattern(free_space, pattern.sequences - n_filled, pattern.contents)
            count -= per_sequence * n_filled
    return [pattern for _, pattern in bins if pattern.contents]


class _PieceInventory:
    """Counts of unassigned pieces by length. Lookups skip one piece per ``excluded`` entry."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = Counter(histogram)
        self.lengths = sorted(+self.counts)

    def remove(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def longest(self, limit: int, *excluded: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        for index in reversed(range(bisect_right(self.lengths, limit))):
            if self.counts[length := self.lengths[index]] > excluded.count(length):
                return length
        return 0

    def shortest(self, count: int, *excluded: int) -> list[int]:
        pieces = (
            repeat(length, self.counts[length] - excluded.count(length))
            for length in self.lengths
        )
        return list(islice(chain.from_iterable(pieces), count))


def _find_dominant_set(
    inventory: _PieceInventory, length: int, capacity: int
) -> list[int]:
    """Return a dominant feasible set containing this piece, or an empty list if none is found."""
    free_space = capacity - length
    second = inventory.longest(free_space, length)
    third = inventory.longest(free_space - second, length, second)
    candidate = [member for member in (length, second, third) if member]
    if second in (0, free_space):
        return candidate
    shortest = inventory.shortest(3, length)
    if len(shortest) == 3 and sum(shortest) <= free_space:
        return []
    # At most two more pieces fit. Every pair must fit in the second slot, or one in each slot.
    for shorter in inventory.lengths[bisect_right(inventory.lengths, third) :]:
        if inventory.counts[shorter] > (shorter == length):
            longer = inventory.longest(free_space - shorter, length, shorter)
            if longer < shorter:
                break
            if shorter + longer > second:
                return []
    return candidate
