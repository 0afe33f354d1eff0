"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A seven-byte rolling hash triggers a chunk boundary about once per *block size*, and each chunk maps
to one signature character, so an edit changes only the characters of the affected chunks. The
format is ``block size:signature:signature at twice that size:checksum``. The hash functions are
specific to this library, so fingerprints are not compatible with those of other tools.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.arrays import pack, unpack
from boardwatch.llm.documents import apply_text_udf

_WINDOW_BYTES = 7
_MIN_BLOCK_SIZE = 3
_TARGET_SIGNATURE_LENGTH = 64
_MIN_SIGNATURE_LENGTH = 20
_MAX_SIGNATURE_LENGTH = 1024
_MAX_RUN = 3
_MIN_COMMON_SUBSTRING_LENGTH = 5
_SIGNATURE_ALPHABET = np.frombuffer(
    (string.ascii_letters + string.digits + "+/").encode(), np.uint8
)
# 2**32 divided by the golden ratio.
_MULTIPLIER = 0x9E3779B9


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add ``output_col`` with the fingerprint of the full text in ``text_col``.

    Equal texts have equal fingerprints, and null is treated as empty. The block size starts at the
    smallest 3 * 2**k with an expected signature length of at most 64. It is halved while the actual
    length is under 20 and doubled while it is over 1024; signatures are never truncated.
    """
    return docs.withColumn(
        output_col, apply_text_udf(_compute_fingerprints, "string", text_col)
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    Equal fingerprints score 1. Otherwise signatures with the same block size score one minus their
    indel distance divided by their combined length. The result is 0 if the block sizes differ by
    more than a factor of two, or if the signatures share no five-character substring.
    """

    def compare(first_batch: pa.Array, second_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(_pair_similarity, first_batch.to_pylist(), second_batch.to_pylist()),
            pa.float64(),
        )

    return F.arrow_udf(compare, "double")(first, second)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    hashes, offsets = _rolling_hashes(texts)
    block_sizes = _choose_block_sizes(hashes, offsets)
    signatures = (
        _compute_signatures(hashes, offsets, sizes)
        for sizes in (block_sizes, 2 * block_sizes)
    )
    checksums = np.add.reduceat(hashes, offsets[:-1], dtype=np.uint32)
    fields = [pa.array(block_sizes), *signatures, pa.array(checksums)]
    return pc.binary_join_element_wise(
        *(field.cast(pa.string()) for field in fields), ":"
    )


def _choose_block_sizes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    block_sizes = np.full(len(offsets) - 1, _MIN_BLOCK_SIZE)
    while (
        too_small := block_sizes * _TARGET_SIGNATURE_LENGTH < np.diff(offsets)
    ).any():
        block_sizes[too_small] *= 2
    lengths = pc.binary_length(
        _compute_signatures(hashes, offsets, block_sizes)
    ).to_numpy()
    for row in np.flatnonzero(
        (lengths < _MIN_SIGNATURE_LENGTH) | (lengths > _MAX_SIGNATURE_LENGTH)
    ):
        block_sizes[row] = _adjust_block_size(
            hashes[offsets[row] : offsets[row + 1]], block_sizes[row]
        )
    return block_sizes


def _adjust_block_size(hashes: np.ndarray, block_size: int) -> int:
    """Adjust the block size, as repetitive text yields far fewer or more chunks than expected."""

    def signature_length() -> int:
        return len(
            _compute_signatures(
                hashes, np.array([0, len(hashes)]), np.array([block_size])
            )[0].as_py()
        )

    while block_size > _MIN_BLOCK_SIZE and signature_length() < _MIN_SIGNATURE_LENGTH:
        block_size //= 2
    while signature_length() > _MAX_SIGNATURE_LENGTH:
        block_size *= 2
    return block_size


def _rolling_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the window ending at each byte. Zero padding stops windows from spanning two texts."""
    data, offsets = unpack(
        pc.binary_join_element_wise(texts, "", "\0" * (_WINDOW_BYTES - 1))
    )
    padded = np.concatenate((np.zeros(_WINDOW_BYTES - 1, np.uint32), data))
    hashes = np.ones(len(data), np.uint32)
    for position in range(_WINDOW_BYTES):
        hashes += padded[position : position + len(data)]
        hashes *= _MULTIPLIER
    hashes ^= hashes >> 15
    hashes *= _MULTIPLIER
    return hashes, offsets


def _compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, block_sizes: np.ndarray
) -> pa.Array:
    """Map the sum of each chunk's window hashes to a character, capping runs at ``_MAX_RUN``."""
    is_chunk_end = hashes < np.repeat(
        (2**32 // block_sizes).astype(np.uint32), np.diff(offsets)
    )
    is_chunk_end[offsets[1:] - 1] = True
    starts = np.append(0, np.flatnonzero(is_chunk_end)[:-1] + 1)
    symbols = np.add.reduceat(hashes, starts, dtype=np.uint32) * _MULTIPLIER >> 26
    run_keys = offsets.searchsorted(starts, "right") << 6 | symbols
    positions = np.arange(len(starts))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(run_keys, prepend=-1) != 0, positions, 0)
    )
    keep_mask = positions - run_starts < _MAX_RUN
    return pack(
        _SIGNATURE_ALPHABET[symbols[keep_mask]], starts[keep_mask].searchsorted(offsets)
    )


def _pair_similarity(first: str | None, second: str | None) -> float | None:
    if first is None or second is None:
        return None
    if first == second:
        return 1.0
    left = _parse_fingerprint(first)
    right = _parse_fingerprint(second)
    return max(
        (
            _signature_similarity(left[size], right[size])
            for size in left
            if size in right
        ),
        default=0.0,
    )


def _parse_fingerprint(fingerprint: str) -> dict[int, str]:
    block_size, fine, coarse, _ = fingerprint.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _signature_similarity(first: str, second: str) -> float:
    starts = range(len(first) - _MIN_COMMON_SUBSTRING_LENGTH + 1)
    if not any(
        first[start : start + _MIN_COMMON_SUBSTRING_LENGTH] in second
        for start in starts
    ):
        return 0.0
    return 1 - edit_distance(first, second) / (len(first) + len(second))


def edit_distance(first: str, second: str) -> int:
    """Return the insertion/deletion distance using a bit-parallel longest common subsequence."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(first):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    full_mask = unmatched = (1 << len(first)) - 1
    for char in second:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(second) - len(first) + 2 * unmatched.bit_count()
