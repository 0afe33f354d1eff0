"""Segment batches of words into subword pieces with a vectorized Viterbi search in NumPy."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from boardwatch.llm.arrays import lengths_to_offsets, unpack
from boardwatch.llm.hashing import GOLDEN_RATIO_64
from boardwatch.llm.piece_index import MISSING, MergeHistories, PieceIndex

# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_LONG_WORD_BYTES = 256


class Segmenter:
    """Viterbi segmenter that processes words of equal length as a batch, one byte per step.

    At each step the hashes of all substrings ending there are looked up in the sorted piece keys,
    and each word's best candidate is stored as its backpointer. A unigram model scores a path by
    the sum of its pieces' log probabilities. A BPE model has merge ranks instead, so all pieces
    score the same, but two may be adjacent only if BPE merging would leave them separate.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        scores: Sequence[float],
        byte_ids: list[int],
        is_bpe: bool,
    ):
        self._ids, self._index = ids, PieceIndex(ids)
        self._byte_ids = np.array(byte_ids, np.int32)
        self._longest = max(map(len, ids))
        self._merges = MergeHistories(ids, scores, self._index) if is_bpe else None
        self._scores = np.array(scores)
        self._byte_score = min(scores) - _UNKNOWN_PENALTY
        if is_bpe:
            self._scores = np.where(self._merges.first_steps == MISSING, -np.inf, 0.0)
            self._byte_score = -1.0
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        for piece in ids:
            self._is_cut[list(piece[:-1]), list(piece[1:])] = False

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark word boundaries: character boundaries whose adjacent byte pair occurs in no piece."""
        return self._is_cut.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word."""
        data, offsets = unpack(words)
        lengths = np.diff(offsets)
        ids_by_end = np.full(len(data), MISSING, np.int32)
        for length in np.unique(lengths).tolist():
            starts = offsets[:-1][lengths == length]
            if self._merges and length > _LONG_WORD_BYTES:
                for start in starts:
                    self._merge_alone(data[start : start + length], ids_by_end[start:])
            else:
                positions = starts + np.arange(length)[:, None]
                ids_by_end[positions] = self._best_paths(data[positions])
        is_end = ids_by_end != MISSING
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_end)[offsets], ids_by_end[is_end]
        )

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        """Segment ``words`` (one per column), returning each piece's id at its last byte."""
        length, num_words = words.shape
        word_indices = np.arange(num_words)
        path_scores = np.zeros((length + 1, num_words))
        last_ids = np.full((length + 1, num_words), self._byte_ids[0])
        last_sizes = np.zeros((length + 1, num_words), np.int32)
        hashes = np.zeros((self._longest, num_words), np.uint64)
        for end in range(1, length + 1):
            max_size = min(end, self._longest)
            hashes[1:max_size] = hashes[: max_size - 1]
            hashes[0] = 0
            hashes[:max_size] = (
                hashes[:max_size] + words[end - 1] + 1
            ) * GOLDEN_RATIO_64
            ids = self._index.find(hashes[:max_size].ravel()).reshape(
                max_size, num_words
            )
            rows, columns = np.nonzero(ids != MISSING)
            starts = end - 1 - rows
            matched_ids = ids[rows, columns]
            scores = path_scores[starts, columns] + self._scores[matched_ids]
            if self._merges:
                scores[
                    ~self._merges.stay_apart(last_ids[starts, columns], matched_ids)
                ] = -np.inf
            # Row n scores the piece of n bytes; row 0 scores the byte fallback.
            candidate_scores = np.full((max_size + 1, num_words), -np.inf)
            candidate_scores[0] = path_scores[end - 1] + self._byte_score
            candidate_scores[rows + 1, columns] = scores
            best = candidate_scores.argmax(axis=0)
            path_scores[end], last_sizes[end] = candidate_scores[
                best, word_indices
            ], np.maximum(best, 1)
            last_ids[end] = np.where(
                best, ids[best - 1, word_indices], self._byte_ids[words[end - 1]]
            )

        path = np.full(words.shape, MISSING, np.int32)
        ends = np.full(num_words, length)
        while len(word_indices):
            path[ends - 1, word_indices] = last_ids[ends, word_indices]
            ends = ends - last_sizes[ends, word_indices]
            word_indices = word_indices[ends > 0]
            ends = ends[ends > 0]
        return path

    def _merge_alone(self, word: np.ndarray, ids_by_end: np.ndarray) -> None:
        """Encode one word into ``ids_by_end`` with plain BPE merging.

        This gives the same result as Viterbi and suits very long words, which batch poorly.
        """
        end = 0
        for piece in self._merges.split(word.tobytes()):
            ids = (
                [self._ids[piece]]
                if piece in self._ids
                else self._byte_ids[list(piece)]
            )
            end += len(piece)
            ids_by_end[end - len(ids) : end] = ids
