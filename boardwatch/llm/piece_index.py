"""A sorted hash index of tokenizer pieces, and merge histories for a BPE vocabulary."""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np

from boardwatch.llm.hashing import GOLDEN_RATIO_64

MISSING = -1
_DIRECTORY_BITS = 18
_NO_MERGE_SCORE = -np.inf
_MERGE_STEP_DTYPE = np.dtype(
    [("score", "f8"), ("first", "u8"), ("first_power", "u8"), ("last", "u8")]
)


def piece_hash(piece: bytes) -> int:
    """Compute a polynomial hash: hash(a + b) = hash(a) * GOLDEN_RATIO_64 ** len(b) + hash(b)."""
    value = 0
    for byte in piece:
        value = (value + byte + 1) * GOLDEN_RATIO_64 % 2**64
    return value


class PieceIndex:
    """Looks up piece ids by hash. A directory maps a key's high bits to its first probe position."""

    def __init__(self, ids: Mapping[bytes, int]):
        entries = sorted(
            (piece_hash(piece), piece_id) for piece, piece_id in ids.items()
        )
        keys, piece_ids = zip(*entries, (2**64 - 1, MISSING))
        self._keys = np.array(keys, np.uint64)
        self._ids = np.array(piece_ids, np.int32)
        lower_bounds = np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << (
            64 - _DIRECTORY_BITS
        )
        self._directory = self._keys.searchsorted(lower_bounds).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or MISSING if it is not indexed."""
        positions = self._directory[
            (hashes >> (64 - _DIRECTORY_BITS)).view(np.int64)
        ].astype(np.int64)
        pending = np.flatnonzero(self._keys[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < hashes[pending]]
        return np.where(self._keys[positions] == hashes, self._ids[positions], MISSING)


class MergeHistories:
    """The BPE merges that build each piece from its characters, highest-scoring pair first.

    A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is (Berglund
    and van der Merwe, 2023). Merge histories allow checking this without reading the text.
    """

    def __init__(
        self, ids: Mapping[bytes, int], scores: Sequence[float], index: PieceIndex
    ):
        self._ids = ids
        self._scores = scores
        self._index = index
        self._seam_scores = np.append(scores, _NO_MERGE_SCORE)
        self.first_steps = np.full(len(scores), MISSING)
        steps = []
        for piece, piece_id in ids.items():
            if history := self._history(piece):
                self.first_steps[piece_id] = len(steps)
                steps += history
        table = np.array(steps, _MERGE_STEP_DTYPE)
        self._steps = {field: table[field].copy() for field in _MERGE_STEP_DTYPE.names}

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in order and return True where none crosses the boundary."""
        steps = self._steps
        is_separate = np.ones(len(left_ids), bool)
        pairs = np.flatnonzero(self.first_steps[left_ids] != MISSING)
        left = self.first_steps[left_ids[pairs]]
        right = self.first_steps[right_ids[pairs]]
        while len(pairs):
            boundary_hashes = (
                steps["last"][left] * steps["first_power"][right]
                + steps["first"][right]
            )
            boundary_scores = self._seam_scores[self._index.find(boundary_hashes)]
            left_scores = steps["score"][left]
            right_scores = steps["score"][right]
            crosses = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_separate[pairs[crosses]] = False
            active = np.flatnonzero(
                ~crosses & (np.maximum(left_scores, right_scores) > _NO_MERGE_SCORE)
            )
            advance_left = (left_scores >= right_scores)[active]
            pairs = pairs[active]
            left = left[active] + advance_left
            right = right[active] + ~advance_left
        return is_separate

    def split(self, word: bytes) -> list[bytes]:
        """Split a word into BPE pieces. Characters not covered by any piece remain unmerged."""
        merged_offsets = {middle for _, _, middle, _ in self._merges(word)}
        offsets = (
            offset
            for offset in _character_byte_offsets(word)
            if offset not in merged_offsets
        )
        return [word[start:end] for start, end in pairwise(offsets)]

    def _history(self, piece: bytes) -> list[tuple]:
        """Return the merge score and first and last symbol hashes before each merge and at the end.

        The result is empty if the piece is unreachable through BPE merges.
        """
        offsets = _character_byte_offsets(piece)
        size = len(piece)
        first = piece[: offsets[1]]
        last = piece[offsets[-2] :]
        history = []
        for score, start, _, end in [
            *self._merges(piece),
            (_NO_MERGE_SCORE, None, None, None),
        ]:
            power = pow(GOLDEN_RATIO_64, len(first), 2**64)
            history.append((score, piece_hash(first), power, piece_hash(last)))
            first = piece[:end] if start == 0 else first
            last = piece[start:] if end == size else last
        return history if first == piece else []

    def _merges(self, word: bytes) -> Iterator[tuple[float, int, int, int]]:
        """Yield merges in order as (score, start, middle, end), breaking ties leftmost first."""
        offsets, queue = _character_byte_offsets(word), []
        next_offset = dict(pairwise(offsets))
        prev_offset = dict(pairwise(reversed(offsets)))

        def enqueue_merge(start: int | None) -> None:
            middle = next_offset.get(start)
            end = next_offset.get(middle)
            if end and (piece_id := self._ids.get(word[start:end])) is not None:
                heapq.heappush(queue, (-self._scores[piece_id], start, middle, end))

        for offset in offsets:
            enqueue_merge(offset)
        while queue:
            neg_score, start, middle, end = heapq.heappop(queue)
            if next_offset.get(start) == middle and next_offset.get(middle) == end:
                yield -neg_score, start, middle, end
                next_offset[start], prev_offset[end] = next_offset.pop(middle), start
                enqueue_merge(prev_offset.get(start))
                enqueue_merge(start)


def _character_byte_offsets(word: bytes) -> list[int]:
    return list(
        accumulate((len(character.encode()) for character in word.decode()), initial=0)
    )
