"""Encode texts as SentencePiece token ids and decode them losslessly."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from boardwatch.llm import word_cache
from boardwatch.llm.arrays import unpack
from boardwatch.llm.documents import apply_text_udf
from boardwatch.llm.viterbi import Segmenter

_SPACE_MARKER = "\u2581"
_REPLACEMENT = "\ufffd".encode()
_DECODE_BATCH_ROWS = 256


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model with byte fallback. ``surfaces`` maps each token id to its bytes."""

    segmenter: Segmenter
    surfaces: list[bytes]

    @classmethod
    def load(cls, model_file: str) -> "PieceModel":
        """Load the vocabulary and scores. The model file is read only on the driver.

        If all scores are integers, they are treated as the merge ranks of a BPE model.
        """
        processor = SentencePieceProcessor(model_file=model_file)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )
        vocab, surfaces = {}, []
        for token_id in range(len(processor)):
            surface = (
                processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ").encode()
            )
            if processor.is_byte(token_id):
                surface = bytes([byte_ids.index(token_id)])
            elif processor.is_control(token_id):
                surface = b""
            elif processor.is_unknown(token_id):
                surface = _REPLACEMENT
            elif not processor.is_unused(token_id):
                vocab[surface] = token_id
            surfaces.append(surface)
        scores = [processor.get_score(token_id) for token_id in range(len(processor))]
        return cls(
            Segmenter(vocab, scores, byte_ids, all(map(float.is_integer, scores))),
            surfaces,
        )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``, the token ids of the space-prefixed text. Null and empty texts have no tokens.

    Texts are not normalised. For models without normalisation, the ids match the SentencePiece
    library's output, except that a literal U+2581 is encoded with byte fallback instead of being
    treated as a space.
    """
    ids = apply_text_udf(
        _Codec(model).encode, "array<int>", max_bytes=word_cache.CHUNK_BYTES
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column.

    A null list decodes to an empty string, and control tokens are skipped. Null ids, unknown ids
    and invalid UTF-8 bytes decode to U+FFFD.
    """
    codec = _Codec(model)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return df.withColumn(
        "decoded", _as_text(F.arrow_udf(decode_batch, "binary")("ids"))
    )


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass. Chaining them would encode each text twice."""
    codec = _Codec(model)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    schema = "struct<ids:array<int>,decoded:binary>"
    result = apply_text_udf(encode_and_decode, schema, max_bytes=word_cache.CHUNK_BYTES)
    return docs.withColumns({"ids": result.ids, "decoded": _as_text(result.decoded)})


def _as_text(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))


class _Codec:
    """Per-task encoder and decoder for Arrow arrays."""

    def __init__(self, model: PieceModel):
        self._segmenter = model.segmenter
        self._cache = word_cache.WordCache(model.segmenter.encode_words)
        self._surfaces = pa.array([*model.surfaces, _REPLACEMENT], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        data, offsets = unpack(pc.binary_join_element_wise("", texts, prefix))
        return self._cache.encode(data, offsets, self._segmenter.cuts(data))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        id_lists = id_lists.fill_null([]) if id_lists.null_count else id_lists
        starts = range(0, len(id_lists), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [
                self._spell(id_lists[start : start + _DECODE_BATCH_ROWS])
                for start in starts
            ]
        )

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._surfaces.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        without_prefix = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_prefix, texts)
