"""Find and remove exact duplicate substrings in a corpus using sparse suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Its *core* is its minimizer: the fixed-length
substring with the smallest hash. Equal windows therefore have equal cores at equal offsets.
Adjacent windows usually share a core, and those that do form a *piece*.

1. Count cores by hash, without their text. A piece with a unique core contains no duplicates.
2. Group the remaining pieces by core and build two suffix arrays, one reading forward from the core
   start and one backward. Two windows are equal if their common prefix is long enough in both.
3. Salt skewed cores across several groups. Each group finds its own duplicates and emits one copy
   of each distinct window for the next iteration, in narrower pieces with longer cores. Repeat
   until no core is skewed, so every task processes groups of bounded size.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack,
    concat_ranges,
    unpack,
    rebatch_by_key,
)
from boardwatch.llm.documents import left_join_results, temp_column_name, sanitize_text
from boardwatch.llm.hashing import PrefixHashes
from boardwatch.llm.suffix_sort import SuffixArray, common_prefix_lengths
from boardwatch.llm.workspace import Workspace, materialize

MIN_BYTES = 200
GROUP_PIECES = 1024

# Compute minimizers in blocks small enough for positions to fit in the low 16 bits of a uint32.
_BLOCK_WINDOWS = 60_000
_MAX_PIECE_WINDOWS = 256
_NARROWING = 8
_DOCUMENT_KEY = ["owner", "text_hash"]
_PIECE_SCHEMA = "owner long, text_hash long, start long, end long, lead long"


def with_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    column: str = "repeats",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Add ``column`` with each text's maximal (start, end) spans of repeated UTF-8 bytes, sorted.

    A byte is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere,
    in the same document or another. Occurrences may overlap but never cross document boundaries.
    Every occurrence is marked, so duplicate texts and rows are marked in full. Null, empty and
    shorter texts have no spans. ``group_pieces`` limits how many pieces are sorted together and
    does not affect the result.
    """
    if min_bytes < 1 or group_pieces < 4:
        raise ValueError("min_bytes must be at least 1, and group_pieces at least 4")
    # Rows with the same join key have the same text and spans, even if ids are null or not unique.
    join_keys = {
        "owner": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)),
        "text_hash": F.xxhash64("text"),
    }
    texts = docs.select(*join_keys.values(), sanitize_text().cast("binary")).toDF(
        *_DOCUMENT_KEY, "bytes"
    )
    with Workspace(docs.sparkSession, "repeat-search") as workspace:
        spans = _find_repeated_spans(texts, min_bytes, group_pieces, workspace)
        packed_span = F.shiftleft("start", 32) + F.col("end")
        spans = spans.groupBy(*_DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set(packed_span)).alias("spans")
        )
        merged_spans = F.arrow_udf(_merge_spans, "array<struct<start:long,end:long>>")(
            "spans"
        )
        repeats = materialize(
            spans.select(*_DOCUMENT_KEY, merged_spans.alias(column)), "repeats"
        )
    return left_join_results(docs, repeats, join_keys).withColumn(
        column, F.coalesce(column, F.array())
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``with_repeats`` from ``text``, leaving other columns unchanged.

    A character is removed if any of its bytes is repeated. Documents reduced to whitespace or
    nothing are dropped. Texts without repeats are kept unchanged, even if null or empty.
    """
    spans_col = temp_column_name()
    has_no_repeats = F.size(spans_col) == 0
    deduplicated = _bytes_outside_spans(
        spans_col, lambda part: part.decode(errors="ignore").encode()
    ).cast("string")
    docs = with_repeats(docs, min_bytes, spans_col)
    docs = docs.withColumn(
        "text", F.when(has_no_repeats, F.col("text")).otherwise(deduplicated)
    )
    return docs.filter(has_no_repeats | F.col("text").rlike(r"\S")).drop(spans_col)


def remaining_bytes(column: str = "repeats") -> Column:
    """Return the bytes of ``text`` outside the spans in ``column``. They may be invalid UTF-8."""
    return _bytes_outside_spans(column, bytes)


def _bytes_outside_spans(
    column: str, clean_segment: Callable[[bytes], bytes]
) -> Column:
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for text, spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            starts = [0, *(span["end"] for span in spans)]
            ends = [*(span["start"] for span in spans), len(text)]
            results.append(
                b"".join(
                    clean_segment(text[start:end]) for start, end in zip(starts, ends)
                )
            )
        return pa.array(results, pa.binary())

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(remove_spans, "binary").asNondeterministic()(
        sanitize_text().cast("binary"), column
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, group_pieces: int, workspace: Workspace
) -> DataFrame:
    """Return possibly overlapping spans whose union is exactly the repeated bytes."""
    width = min(_MAX_PIECE_WINDOWS, 1 << (min_bytes // 3).bit_length())
    locations = workspace.store(_locate_pieces(texts, min_bytes, width))
    spans = locations.filter(F.isnull("core")).select(*_DOCUMENT_KEY, "start", "end")
    pieces = _with_piece_bytes(
        _assign_groups(locations.dropna(subset="core"), group_pieces, workspace),
        texts,
        workspace,
    )
    seed = 0
    while True:
        next_width = max(1, width // _NARROWING)
        results = workspace.store(_compare_pieces(pieces, min_bytes, width, next_width))
        spans = spans.union(results.filter(F.isnull("lead")).select(*spans.columns))
        next_pieces = results.dropna(subset="lead")
        if next_pieces.isEmpty():
            return spans
        width, seed = next_width, seed + 1
        core = F.substring(
            "bytes", F.col("lead").cast("int") + 1, min_bytes - width + 1
        )
        next_pieces = next_pieces.withColumn("core", F.xxhash64(F.lit(seed), core))
        pieces = _assign_groups(next_pieces, group_pieces, workspace)


def _locate_pieces(texts: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Return each piece's byte range, core offset within the piece (``lead``) and core hash."""

    def locate_in_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hashes = PrefixHashes()
        for batch in batches:
            data, offsets = unpack(batch["bytes"])
            for block_start in range(0, len(data) - min_bytes + 1, _BLOCK_WINDOWS):
                block = data[block_start : block_start + _BLOCK_WINDOWS + min_bytes - 1]
                yield _block_pieces(
                    batch, block, offsets - block_start, min_bytes, width, hashes
                )

    return texts.mapInArrow(locate_in_batches, f"{_PIECE_SCHEMA}, core long")


def _block_pieces(
    texts: pa.RecordBatch,
    block: np.ndarray,
    offsets: np.ndarray,
    min_bytes: int,
    width: int,
    hashes: PrefixHashes,
) -> pa.RecordBatch:
    """Split a block into pieces, deduplicating consecutive identical ones.

    Periodic text has one piece per period. These collapse to one piece and a span with a null core.
    """
    hashes.load(block)
    candidate_hashes = hashes.of_windows(min_bytes - width + 1)
    core_starts = _minimizers(candidate_hashes, width)
    is_boundary = np.concatenate(([True], core_starts[1:] != core_starts[:-1], [True]))
    for edges in (offsets, offsets - min_bytes + 1):
        is_boundary[edges[(edges >= 0) & (edges < len(core_starts))]] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    ends = boundaries[1:] + min_bytes - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_document = ends <= offsets[rows + 1]
    rows = rows[in_document]
    starts = starts[in_document]
    ends = ends[in_document]
    core_hashes = candidate_hashes[core_starts[starts]].view(np.int64)
    lengths = ends - starts

    candidates = np.flatnonzero(
        (np.diff(core_hashes) == 0) & (np.diff(lengths) == 0) & (np.diff(rows) == 0)
    )
    is_duplicate = np.zeros(len(starts) + 1, bool)
    match_lengths = common_prefix_lengths(
        block, starts[candidates], starts[candidates + 1], lengths[candidates]
    )
    is_duplicate[candidates + 1] = match_lengths == lengths[candidates]
    distinct = np.flatnonzero(~is_duplicate[:-1])
    first = np.concatenate(
        (distinct, np.flatnonzero(~is_duplicate[:-1] & is_duplicate[1:]))
    )
    last = np.concatenate(
        (distinct, np.flatnonzero(is_duplicate[:-1] & ~is_duplicate[1:]))
    )
    return _build_keyed_batch(
        texts,
        rows[first],
        start=starts[first] - offsets[rows[first]],
        end=ends[last] - offsets[rows[first]],
        lead=core_starts[starts[first]] - starts[first],
        core=pa.array(core_hashes[first], mask=first != last),
    )


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes.

    ``width`` must be a power of two.
    """
    minima = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
        len(hashes), dtype=np.uint32
    )
    for level in range(width.bit_length() - 1):
        minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
    return minima & 0xFFFF


def _assign_groups(
    pieces: DataFrame, group_pieces: int, workspace: Workspace
) -> DataFrame:
    """Keep pieces with a non-unique core and assign each a salted ``group`` key.

    ``is_split`` marks cores that are salted across multiple groups.
    """
    core_counts = pieces.groupBy("core").count().filter(F.col("count") > 1)
    num_groups = F.ceil(F.col("count") / group_pieces)
    salt = F.pmod(F.xxhash64("core", *_DOCUMENT_KEY, "start"), num_groups)
    assigned = pieces.join(workspace.store(core_counts), "core")
    assigned = assigned.withColumns(
        {"group": F.xxhash64("core", salt), "is_split": num_groups > 1}
    )
    return assigned.drop("core", "count")


def _with_piece_bytes(
    locations: DataFrame, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Join each piece to its bytes. A row that occurs multiple times emits its pieces twice.

    Each step is materialized so that only one of the three large shuffles is on disk at a time.
    """
    location = F.struct("start", "end", "lead", "group", "is_split")
    doc_locations = workspace.store(
        locations.groupBy(*_DOCUMENT_KEY).agg(F.collect_set(location).alias("places"))
    )
    num_copies = F.least(F.count("*"), F.lit(2)).cast("int")
    texts = texts.groupBy(*_DOCUMENT_KEY).agg(
        F.first("bytes").alias("bytes"), num_copies.alias("copies")
    )
    exploded = F.inline(F.flatten(F.array_repeat("places", F.col("copies"))))
    pieces = workspace.store(texts.join(doc_locations, _DOCUMENT_KEY)).select(
        *_DOCUMENT_KEY, "bytes", exploded
    )
    start = F.col("start").cast("int")
    end = F.col("end").cast("int")
    return pieces.withColumn("bytes", F.substring("bytes", start + 1, end - start))


def _compare_pieces(
    pieces: DataFrame, min_bytes: int, width: int, next_width: int
) -> DataFrame:
    """Return each group's repeated spans (null ``lead``) and its pieces for the next iteration."""

    def compare_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = PrefixHashes()
        for batch in rebatch_by_key(batches, "group"):
            windows = _Windows(batch, min_bytes, width, hashes)
            yield windows.repeated_spans()
            yield windows.pieces_to_pass_on(next_width)

    partitioned = pieces.drop("end").repartition("group").sortWithinPartitions("group")
    return partitioned.mapInArrow(compare_groups, f"{_PIECE_SCHEMA}, bytes binary")


class _Windows:
    """Detects duplicate windows in a batch of complete groups of pieces.

    Within a piece, a window is indexed by its lead: the number of its bytes before the core.
    """

    def __init__(
        self, pieces: pa.RecordBatch, min_bytes: int, width: int, hashes: PrefixHashes
    ):
        data, offsets = unpack(pieces["bytes"])
        groups = pieces["group"].to_numpy()
        leads = pieces["lead"].to_numpy()
        core_starts = offsets[:-1] + leads
        self._pieces = pieces
        self._data = data
        self._min_bytes = min_bytes
        self._cores = core_starts
        self._cores_in_text = pieces["start"].to_numpy() + leads
        self._lowest = min_bytes - (offsets[1:] - core_starts)
        self._highest = leads

        forward = SuffixArray(
            data, core_starts, offsets[1:] - core_starts, groups, hashes
        )
        backward = SuffixArray(
            data[::-1], len(data) - core_starts, leads, groups, hashes
        )
        forward_lcp = forward.longest_matches()
        backward_lcp = backward.longest_matches()
        self._repeated = np.zeros((width, len(pieces)), bool)
        self._redundant = np.zeros_like(self._repeated)
        for lead in range(width):
            candidates = np.flatnonzero(
                (backward_lcp >= lead) & (forward_lcp >= min_bytes - lead)
            )
            window_keys = backward.prefix_classes(candidates, lead) << 32
            window_keys |= forward.prefix_classes(candidates, min_bytes - lead)
            order = np.argsort(window_keys, kind="stable")
            matches = np.flatnonzero(np.diff(window_keys[order]) == 0)
            self._repeated[lead, candidates[order[matches]]] = True
            self._redundant[lead, candidates[order[matches + 1]]] = True
        self._repeated |= self._redundant

    def repeated_spans(self) -> pa.RecordBatch:
        """Merge each piece's repeated windows into one span, since they all overlap at the core."""
        rows = np.flatnonzero(self._repeated.any(axis=0))
        repeated = self._repeated[:, rows]
        core_starts = self._cores_in_text[rows]
        return _build_keyed_batch(
            self._pieces,
            rows,
            start=core_starts - (len(repeated) - 1 - repeated[::-1].argmax(axis=0)),
            end=core_starts - repeated.argmax(axis=0) + self._min_bytes,
            lead=pa.nulls(len(rows), pa.int64()),
            bytes=pa.nulls(len(rows), pa.binary()),
        )

    def pieces_to_pass_on(self, width: int) -> pa.RecordBatch:
        """Return pieces of up to ``width`` windows covering each salted core's distinct windows."""
        split_rows = np.flatnonzero(
            self._pieces["is_split"].to_numpy(zero_copy_only=False)
        )
        leads = np.arange(len(self._redundant))[:, None]
        keep_mask = (self._lowest[split_rows] <= leads) & (
            leads <= self._highest[split_rows]
        )
        keep_mask &= ~self._redundant[:, split_rows]
        blocks, split_indices = np.nonzero(
            keep_mask.reshape(len(leads) // width, width, -1).any(axis=1)
        )
        rows = split_rows[split_indices]
        shift = blocks * width
        max_leads = np.minimum(self._highest[rows], shift + width - 1)
        lengths = max_leads - np.maximum(self._lowest[rows], shift) + self._min_bytes
        starts = self._cores_in_text[rows] - max_leads
        piece_bytes = self._data[concat_ranges(self._cores[rows] - max_leads, lengths)]
        return _build_keyed_batch(
            self._pieces,
            rows,
            start=starts,
            end=starts + lengths,
            lead=max_leads - shift,
            bytes=pack(piece_bytes, lengths_to_offsets(lengths)),
        )


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _DOCUMENT_KEY} | columns
    )


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans, given as sorted lists of ``start << 32 | end``."""
    offsets = lengths_to_offsets(spans.value_lengths().to_numpy())
    packed = spans.flatten().to_numpy()
    starts = packed >> 32
    max_ends = (
        np.maximum.accumulate(
            offsets_to_segment_ids(offsets) << 32 | packed & 0xFFFFFFFF
        )
        & 0xFFFFFFFF
    )
    is_start = np.append(True, starts[1:] > max_ends[:-1])
    is_start[offsets[:-1]] = True
    is_end = np.roll(is_start, -1)
    merged = pa.StructArray.from_arrays(
        [starts[is_start], max_ends[is_end]], ["start", "end"]
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(is_start)[offsets], merged)
