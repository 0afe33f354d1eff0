"""Test near-duplicate classes against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boardwatch.llm import near_duplicates
from boardwatch.llm.prob_minhash import Shingles, may_reach_threshold
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    with_doc_ids,
    generate_text,
)
from tests.support import sort_rows, collect_sorted


def weighted_shingles(text, size=5):
    words = (text or "").lower().encode().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    counts = Counter(tuple(words[start : start + size]) for start in starts)
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    weight_pairs = Counter(
        (x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys()
    )
    return sum(
        count
        / sum(
            other_count * max(c / a, d / b)
            for (c, d), other_count in weight_pairs.items()
        )
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def brute_force_classes(rows):
    shingles = [weighted_shingles(text) for _, text in rows]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        has_overlap = not shingles[a].keys().isdisjoint(shingles[b].keys())
        is_similar = (
            has_overlap and probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-12
        )
        if is_similar or (rows[a][1] or "") == (rows[b][1] or ""):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    for (doc_id, _), group in zip(rows, groups):
        member_ids = [
            other_id
            for (other_id, _), other_group in zip(rows, groups)
            if other_group == group
        ]
        yield doc_id, min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        ), len(member_ids)


TEXT_STRATEGY = st.lists(
    st.sampled_from(["a", "B", "b", "long" * 3, "x" * 40, "\n"]), max_size=30
)


@given(TEXT_STRATEGY.map(" ".join), TEXT_STRATEGY.map(" ".join))
def test_similarity_matches_probability_jaccard_and_satisfies_upper_bound(
    first, second
):
    x = weighted_shingles(first, 2)
    y = weighted_shingles(second, 2)
    expected = probability_jaccard(x, y)
    assert Shingles(pa.array([first, second]), 2).similarity(0, 1) == pytest.approx(
        expected
    )
    if expected:
        overlap_ratios = (
            sum(z[key] for key in x.keys() & y.keys()) / sum(z.values()) for z in (x, y)
        )
        assert may_reach_threshold(*overlap_ratios, expected)


def test_signatures_estimate_weighted_similarity_and_are_batch_independent():
    prefix = generate_text(1, 30)
    suffix = generate_text(2, 60)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} " * 40 + suffix,
        edited(f"{prefix} {suffix}", 9, 50),
        "one",
    ]
    shingles = Shingles(pa.array(texts), 5)
    signatures = shingles.signatures(4096)
    for a, b in combinations(range(len(texts)), 2):
        match_rate = (signatures[a] == signatures[b]).mean()
        assert match_rate == pytest.approx(shingles.similarity(a, b), abs=0.03)
    assert (Shingles(pa.array(texts[2:3]), 5).signatures(4096) == signatures[2]).all()


def test_classes_match_brute_force_with_oversized_tiled_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 4)
    monkeypatch.setattr(near_duplicates, "TILE_SIDE_BYTES", 12_000)
    rng = random.Random(2)
    base_text = generate_text("base", 150)
    threshold_text = generate_text("threshold", 104)
    edits = [rng.sample(range(150), rng.randint(1, 7)) for _ in range(90)]
    variants = [
        edited(base_text, *positions, word=f"w{n}") for n, positions in enumerate(edits)
    ]
    derived_variants = [edited(text, rng.randrange(150)) for text in variants[:30]]
    chain = [
        edited(generate_text("chain", 200), *range(0, 20 * steps, 10))
        for steps in range(8)
    ]
    boundary_cases = [
        threshold_text,
        " ".join(threshold_text.split()[:84]),
        " ".join(threshold_text.split()[21:]),
    ]
    rows = with_doc_ids(
        [
            base_text,
            *variants,
            *derived_variants,
            *chain,
            *boundary_cases,
            "Hi  there",
            "hi there",
        ]
    )
    rows += EDGE_CASE_ROWS
    docs_df = documents(spark, rows, "class_id", "digest", "node")
    result_df = near_duplicates.with_duplicate_classes(docs_df)
    assert collect_sorted(result_df, "doc_id", "class_id", "class_size") == sort_rows(
        brute_force_classes(rows)
    )


def test_deduplication_keeps_one_row_per_class(spark):
    first, second, third = (generate_text(seed, 120) for seed in range(3))
    rows = [(5, first), (3, edited(first, 7)), (None, first), (8, second), (8, second)]
    rows += [(None, third), (None, third), (2, ""), (1, None), (8, "short")]
    deduplicated_df = near_duplicates.drop_near_duplicates(
        documents(spark, rows, "digest")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "digest"]
    expected = [
        (3, edited(first, 7)),
        (8, second),
        (None, third),
        (1, None),
        (8, "short"),
    ]
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.with_duplicate_classes(documents(spark, [])).collect() == []
