"""Pack document pieces into as few training sequences as possible.

Pieces of equal length are interchangeable, so a single packing plan for the corpus is built from
the length histogram, which has at most ``capacity`` rows. Each piece is then assigned a slot in the
plan by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwatch.llm.packing_plan import PackingPattern, plan_packing
from boardwatch.llm.workspace import materialize

_SLICES_PER_PARTITION = 16


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and the piece's ``offset`` within that sequence.

    Raises ValueError unless every ``length`` is between 1 and ``capacity``. Pieces are contiguous
    within a sequence. Duplicate rows are separate pieces, and the order of equal-length pieces is
    not guaranteed. Other columns are preserved at the cost of one shuffle.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed_pieces = materialize(
        pieces.select("length", row_id, F.struct("*").alias("piece")), "pieces"
    )
    length = F.col("length")
    valid_length = F.when(length.between(1, capacity), length)
    histogram = dict(indexed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    placements = _build_placements(spark, plan_packing(histogram, capacity))
    relative_rank = F.col("rank") - F.col("first_rank")
    candidates = _rank_within_length(indexed_pieces, histogram).join(
        F.broadcast(placements), "length"
    )
    return candidates.filter(
        (relative_rank >= 0) & (relative_rank < F.col("pieces"))
    ).select(
        "piece.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (F.col("first_offset") + relative_rank % F.col("per_sequence") * length).alias(
            "offset"
        ),
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated binary ``token_ids``, doc ids and piece lengths."""
    piece = F.struct("offset", "doc_id", "length", "token_ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign each piece a zero-based rank among pieces of the same length.

    Each length is salted into slices in proportion to its frequency. The total is at most one slice
    per length plus a fixed number per shuffle partition.
    """
    spark = pieces.sparkSession
    total = sum(histogram.values())
    slice_budget = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    slice_counts = [
        (length, 1 + count * slice_budget // total)
        for length, count in histogram.items()
    ]
    sliced = pieces.join(
        F.broadcast(_create_dataframe(spark, slice_counts, "length", "slices")),
        "length",
    )
    sliced = sliced.withColumn("slice", F.pmod(F.xxhash64("serial"), "slices"))
    rank_offsets, running_counts = [], Counter()
    for length, slice_id, count in sorted(
        sliced.groupBy("length", "slice").count().collect()
    ):
        rank_offsets.append((length, slice_id, running_counts[length]))
        running_counts[length] += count
    rank_offsets = _create_dataframe(spark, rank_offsets, "length", "slice", "earlier")
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("serial")
    )
    sliced = sliced.join(F.broadcast(rank_offsets), ["length", "slice"])
    return sliced.select(
        "length", "piece", (F.col("earlier") + rank_in_slice - 1).alias("rank")
    )


def _build_placements(spark: SparkSession, plan: Sequence[PackingPattern]) -> DataFrame:
    """Return one row per (pattern, length). A plan has at most four patterns per distinct length."""
    placements = []
    next_ranks = Counter()
    sequence_id = 0
    for num_sequences, piece_counts in plan:
        offset = 0
        for length, per_sequence in piece_counts.items():
            placements.append(
                (
                    length,
                    next_ranks[length],
                    num_sequences * per_sequence,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_ranks[length] += num_sequences * per_sequence
            offset += length * per_sequence
        sequence_id += num_sequences
    column_names = (
        "length",
        "first_rank",
        "pieces",
        "per_sequence",
        "first_sequence",
        "first_offset",
    )
    return _create_dataframe(spark, placements, *column_names)


def _create_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[int]], *column_names: str
) -> DataFrame:
    columns = [
        pa.array([row[index] for row in rows], pa.int64())
        for index in range(len(column_names))
    ]
    return spark.createDataFrame(pa.table(columns, names=column_names))
