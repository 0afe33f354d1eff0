"""Tokenize documents with a byte-level BPE vocabulary, and split them into pieces for packing."""

import json
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boardwatch.llm import word_cache
from boardwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack,
    iter_chunk_slices,
    unpack,
)
from boardwatch.llm.documents import sanitize_text

_SPACE = 32
_MAX_WHITESPACE_CODE_POINT = 0x3000
_WORDS_PER_CALL = 128


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Return (doc_id, piece, start, length, token_ids) for each piece of each document.

    Each document is encoded with ``tokenizers``, without special tokens, and ``eos_id`` is
    appended. Only documents longer than ``max_tokens`` are split; the first piece holds the
    remainder and the others are full. ``start`` is the piece's token offset in the document, and
    ``token_ids`` holds its ids as little-endian uint32. A null or empty text yields one piece
    containing only ``eos_id``. Rows with a null or duplicate id each yield their own pieces. Other
    columns are dropped.

    ``tokenizer_file`` is read on the driver only.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_plain_byte_level(json.loads(tokenizer_json))

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], word_cache.CHUNK_BYTES):
                token_ids = encoder.encode(batch["text"][chunk])
                yield _split_into_pieces(
                    batch["doc_id"][chunk], token_ids, max_tokens, eos_id
                )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return texts.mapInArrow(tokenize_and_split, schema)


def _require_plain_byte_level(config: dict) -> None:
    """Raise ``ValueError`` unless the tokenizer supports word-by-word encoding.

    That encoding is exact only if no token spans a word and the space after it.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "expected a byte-level BPE tokenizer that leaves its input as it is"
        )


class _Encoder:
    """BPE encoder with a per-word cache. A word ends where a space follows non-whitespace."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._cache = word_cache.WordCache(self._encode_words)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._ends_blank = np.zeros((256, 256), bool)
        for whitespace in filter(
            str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
        ):
            *prefix, last_byte = whitespace.encode()
            self._ends_blank[prefix[-1] if prefix else slice(None), last_byte] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = unpack(texts)
        return self._cache.encode(data, offsets, self._cuts(data))

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = data[1:] == _SPACE
        candidates = np.flatnonzero(is_boundary)
        is_boundary[
            candidates[self._ends_blank[data[candidates - 1], data[candidates]]]
        ] = False
        return is_boundary

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Words whose boundaries survive concatenation share a tokenizer call, which is much faster.
        """
        data, offsets = unpack(words)
        is_chunk_start = np.arange(len(words)) % _WORDS_PER_CALL == 0
        is_chunk_start[1:] |= ~self._cuts(data)[offsets[1:-1] - 1]
        content = data.tobytes()
        chunk_offsets = [*offsets[:-1][is_chunk_start].tolist(), len(data)]
        chunks = (content[start:end].decode() for start, end in pairwise(chunk_offsets))
        encode = self._tokenizer.encode_batch_fast
        encoded = (encode([chunk], add_special_tokens=False)[0].ids for chunk in chunks)
        token_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_offsets = lengths_to_offsets(self._token_bytes[token_ids]).searchsorted(
            offsets
        )
        return pa.ListArray.from_arrays(token_offsets, token_ids)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.Array, max_tokens: int, eos_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    piece_offsets = lengths_to_offsets(-(-doc_lengths // max_tokens))
    doc_indices = offsets_to_segment_ids(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    ends = (doc_lengths[doc_indices] - 1) % max_tokens + 1 + piece_indices * max_tokens
    lengths = np.minimum(ends, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_ids": pack(tokens.view(np.uint8), 4 * lengths_to_offsets(lengths)),
        }
    )
