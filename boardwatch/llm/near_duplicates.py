"""Group near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Identical texts form one *node*. Nodes whose signatures match in a band share a *bucket*. Every
similar pair in a bucket ends up connected without enumerating all of the bucket's pairs:

1. A node is pruned from an oversized bucket if so many of its shingles are unique that it cannot be
   similar to any member. This empties buckets caused only by shared boilerplate.
2. Each member is verified against the bucket's *leader*, its most central member. This resolves a
   near-duplicate group of any size in linear time.
3. Unmatched members (``is_loose``) are compared with the rest of their bucket in bounded-size tiles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.arrays import iter_chunk_slices, rebatch_by_key
from boardwatch.llm.documents import (
    left_join_results,
    apply_text_udf,
    temp_column_name,
    sanitize_text,
)
from boardwatch.llm.hashing import GOLDEN_RATIO_64, mix64
from boardwatch.llm.prob_minhash import TOLERANCE, Shingles, may_reach_threshold
from boardwatch.llm.workspace import Workspace, materialize
from boardwatch.operators.graphs import connected_components

CROWDED_BUCKET = 32
TILE_SIDE_BYTES = 1 << 20
_BYTES_AROUND_A_TEXT = 2048


@dataclass(frozen=True)
class NearDuplicateRule:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands. With
    the defaults, this false negative rate is 6e-5 at the threshold and 3e-7 at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6


def with_duplicate_classes(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Add ``class_id`` and ``class_size``: the minimum id and row count of each document's group.

    A group is a connected component of identical texts and pairs that reach the threshold. Texts
    without words are grouped only when identical, treating null as empty. Duplicate rows are all
    counted. ``class_id`` is null if no row in the group has an id.
    """
    classes = _find_duplicate_classes(docs, rule).select(
        "digest", "class_id", "class_size"
    )
    return left_join_results(docs, classes, {"digest": _text_digest()})


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Keep exactly one row per ``with_duplicate_classes`` group, with its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text digest.
    """
    digest_col = temp_column_name()
    id_hash_col = temp_column_name()
    canonical_keys = (
        _find_duplicate_classes(docs, rule)
        .filter("is_keeper")
        .select("digest", F.xxhash64("class_id"))
    )
    keyed_docs = docs.withColumns(
        {digest_col: _text_digest(), id_hash_col: F.xxhash64(_doc_id())}
    )
    keys = [digest_col, id_hash_col]
    return (
        keyed_docs.dropDuplicates(keys)
        .join(canonical_keys.toDF(*keys), keys, "left_semi")
        .drop(*keys)
    )


def _doc_id() -> Column:
    return F.col("doc_id").cast("long")


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(sanitize_text(), 256)), 1, 16)


def _find_duplicate_classes(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Return one row per distinct text, with its class and whether it is the canonical text."""
    with Workspace(docs.sparkSession, "duplicate-search") as workspace:
        nodes = workspace.store(_build_minhash_nodes(docs, rule))
        bucket_entries = nodes.select("node", F.explode("buckets").alias("bucket"))
        bucket_sizes = (
            bucket_entries.groupBy("bucket")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        bucket_entries = workspace.store(
            bucket_entries.join(workspace.store(bucket_sizes), "bucket")
        )
        texts = workspace.store(_candidate_texts(docs, nodes, bucket_entries))
        members = workspace.store(
            _prune_bucket_members(bucket_entries, texts, rule, workspace)
        )
        leader_edges = workspace.store(_links_to_leaders(members, texts, rule))
        tile_edges = workspace.store(
            _links_in_tiles(
                _assign_tiles(members, leader_edges, workspace), texts, rule
            )
        )
        components = connected_components(leader_edges.union(tile_edges).toDF("a", "b"))

        node_components = nodes.drop("buckets").join(components, "node", "left")
        node_components = node_components.withColumn(
            "component", F.coalesce("component", "node")
        )
        precedence = F.struct(F.isnull("doc_id"), "doc_id", "digest")
        groups = node_components.groupBy("component").agg(
            F.min("doc_id").alias("class_id"),
            F.sum("copies").alias("class_size"),
            F.min_by("node", precedence).alias("keeper"),
        )
        classes = node_components.join(workspace.store(groups), "component")
        is_canonical = (F.col("node") == F.col("keeper")).alias("is_keeper")
        return materialize(
            classes.select("digest", "class_id", "class_size", is_canonical),
            "duplicates",
        )


def _build_minhash_nodes(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    num_hashes = rule.bands * rule.band_size

    def compute_buckets(texts: pa.Array) -> pa.Array:
        shingles = Shingles(texts, rule.shingle_words)
        registers = mix64(
            shingles.signatures(num_hashes)
            + np.arange(num_hashes, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        keys = registers.reshape(-1, rule.band_size).sum(axis=1).view(np.int64)
        offsets = np.arange(len(texts) + 1) * rule.bands
        return pa.ListArray.from_arrays(
            offsets, keys, mask=pa.array(shingles.totals == 0)
        )

    sketches = docs.select(
        _doc_id(), _text_digest(), apply_text_udf(compute_buckets, "array<long>")
    )
    nodes = (
        sketches.toDF("doc_id", "digest", "buckets")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _candidate_texts(
    docs: DataFrame, nodes: DataFrame, bucket_entries: DataFrame
) -> DataFrame:
    """Return the text and centrality (sum of bucket sizes) of each node that shares a bucket."""
    candidates = bucket_entries.groupBy("node").agg(
        F.sum("size").alias("centrality"),
        (F.max("size") > CROWDED_BUCKET).alias("in_crowd"),
    )
    candidates = candidates.join(nodes.select("node", "digest"), "node")
    texts = docs.select(_text_digest().alias("digest"), sanitize_text().alias("text"))
    texts = texts.dropDuplicates(["digest"]).join(candidates, "digest").drop("digest")
    return texts.withColumn(
        "bytes", F.octet_length("text").cast("long") + _BYTES_AROUND_A_TEXT
    )


def _prune_bucket_members(
    bucket_entries: DataFrame,
    texts: DataFrame,
    rule: NearDuplicateRule,
    workspace: Workspace,
) -> DataFrame:
    """Return (bucket, node, bytes, leader), dropping members of oversized buckets that cannot match."""
    profiles = _shingle_profiles(texts.filter("in_crowd"), rule)
    node_stats = workspace.store(texts.drop("text").join(profiles, "node", "left"))
    members = bucket_entries.join(node_stats, "node")
    bucket_stats = members.groupBy("bucket").agg(
        F.max_by("node", F.struct("centrality", "node")).alias("leader"),
        F.min("shingles").alias("fewest_shingles"),
        F.max("weight").alias("most_weight"),
    )
    # Each shingle a candidate match has beyond this member's shareable ones has weight at least 1.
    extra_shingles = F.greatest(
        F.col("fewest_shingles") - F.col("shareable_shingles"), F.lit(0)
    )
    shareable_fraction = F.col("shareable_weight") / F.col("weight")
    may_match = may_reach_threshold(
        shareable_fraction, 1 - extra_shingles / F.col("most_weight"), rule.threshold
    )
    members = members.join(workspace.store(bucket_stats), "bucket")
    members = members.filter((F.col("size") <= CROWDED_BUCKET) | may_match)
    return members.select("bucket", "node", "bytes", "leader")


def _shingle_profiles(texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Return each text's shingle count and weight, both in total and shared with other texts."""

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                shingles = Shingles(batch["text"][chunk], rule.shingle_words)
                nodes = batch["node"][chunk].take(shingles.texts)
                yield pa.record_batch(
                    {
                        "node": nodes,
                        "shingle": shingles.ids.view(np.int64),
                        "weight": shingles.weights,
                    }
                )

    schema = "node long, shingle long, weight double"
    all_shingles = texts.select("node", "text").mapInArrow(explode_shingles, schema)
    doc_frequencies = all_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("weight").alias("weight"),
    )
    unshared_shingles = doc_frequencies.filter("holders = 1").select(
        "node", "weight", F.lit(-1).alias("sign")
    )
    signed_shingles = all_shingles.select(
        "node", "weight", F.lit(1).alias("sign")
    ).union(unshared_shingles)
    return signed_shingles.groupBy("node").agg(
        F.count_if(F.col("sign") > 0).alias("shingles"),
        F.sum(F.when(F.col("sign") > 0, F.col("weight"))).alias("weight"),
        F.sum("sign").alias("shareable_shingles"),
        F.sum(F.col("sign") * F.col("weight")).alias("shareable_weight"),
    )


def _links_to_leaders(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return the distinct (node, leader) pairs that reach the similarity threshold."""

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                pairs, num_pairs = batch[chunk], chunk.stop - chunk.start
                pair_texts = pa.concat_arrays([pairs["text"], pairs["leader_text"]])
                shingles = Shingles(pair_texts, rule.shingle_words)
                scores = np.array(
                    [
                        shingles.similarity(row, num_pairs + row)
                        for row in range(num_pairs)
                    ]
                )
                yield pairs.select(["node", "leader"]).filter(
                    scores >= rule.threshold - TOLERANCE
                )

    texts = texts.select("node", "text")
    pairs = members.filter("node != leader").select("node", "leader").distinct()
    pairs = pairs.join(texts.toDF("leader", "leader_text"), "leader").join(
        texts, "node"
    )
    return pairs.mapInArrow(verify_pairs, "node long, leader long")


def _assign_tiles(
    members: DataFrame, leader_edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return (tile, node, is_loose) rows that pair each unmatched member with the rest of its bucket.

    Unmatched members are hash-partitioned into the first slices and matched members into the rest.
    A tile is a pair of slices, at least one of which holds unmatched members.
    """
    members = members.join(
        leader_edges.withColumn("is_linked", F.lit(True)), ["node", "leader"], "left"
    )
    is_unmatched = F.isnull("is_linked") & (F.col("node") != F.col("leader"))
    members = workspace.store(
        members.select("bucket", "node", "bytes", is_unmatched.alias("is_loose"))
    )

    def count_slices(condition: Column) -> Column:
        required_slices = F.ceil(
            F.sum(F.when(condition, F.col("bytes")).otherwise(0)) / TILE_SIDE_BYTES
        )
        return F.least(required_slices, F.count_if(condition))

    is_unmatched = F.col("is_loose")
    unmatched_slices = F.col("loose")
    matched_slices = F.col("settled")
    slice_counts = members.groupBy("bucket").agg(
        count_slices(is_unmatched).alias("loose"),
        F.greatest(count_slices(~is_unmatched), F.lit(1)).alias("settled"),
    )
    sliced = members.join(
        workspace.store(slice_counts.filter(unmatched_slices > 0)), "bucket"
    )
    salt = F.xxhash64("node")
    slice_id = F.when(is_unmatched, F.pmod(salt, unmatched_slices)).otherwise(
        unmatched_slices + F.pmod(salt, matched_slices)
    )
    partner_ids = F.sequence(
        F.lit(0),
        F.when(is_unmatched, unmatched_slices + matched_slices).otherwise(
            unmatched_slices
        )
        - 1,
    )
    sliced = sliced.withColumn("own", slice_id).withColumn(
        "partner", F.explode(partner_ids)
    )
    tile_id = F.xxhash64(
        "bucket", F.least("own", "partner"), F.greatest("own", "partner")
    )
    return sliced.filter("own != partner").select(
        tile_id.alias("tile"), "node", "is_loose"
    )


def _links_in_tiles(
    tiles: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return a spanning forest of each tile's similar pairs, with fewer edges than tile members."""

    def find_spanning_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            _, starts = np.unique(batch["tile"].to_numpy(), return_index=True)
            is_unmatched = batch["is_loose"].to_numpy(zero_copy_only=False)
            edges = []
            for start, end in pairwise([*starts.tolist(), len(batch)]):
                shingles = Shingles(batch["text"][start:end], rule.shingle_words)
                tile_edges = shingles.spanning_links(
                    is_unmatched[start:end], rule.threshold
                )
                edges += [
                    (start + first, start + second) for first, second in tile_edges
                ]
            endpoints = batch["node"].to_numpy()[
                np.array(edges, np.int64).reshape(-1, 2)
            ]
            yield pa.record_batch({"node": endpoints[:, 0], "partner": endpoints[:, 1]})

    tile_texts = tiles.join(texts.select("node", "text"), "node")
    partitioned = tile_texts.repartition("tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(find_spanning_edges, "node long, partner long")
