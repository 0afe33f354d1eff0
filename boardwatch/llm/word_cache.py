"""Encode texts word by word, so that a task encodes each distinct word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boardwatch.llm.arrays import pack

CHUNK_BYTES = 4 << 20
_MAX_CACHE_BYTES = 32 << 20


class WordCache:
    """Cache for ``encode_words``, which maps each binary word to a list of 32-bit token ids."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._forget()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.Array:
        """Return each text's token ids. ``split_mask`` marks byte boundaries no token can span."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_offsets.searchsorted(offsets)), ids.values
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table on the chunk's words, the smaller side, and probe it with the cache.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(words.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
