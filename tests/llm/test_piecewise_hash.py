"""Test that fingerprints depend only on the text and that similarity decreases with edit size."""

from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from boardwatch.llm.piecewise_hash import (
    edit_distance,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    with_doc_ids,
    generate_text,
)
from tests.support import create_df, collect_sorted


def compute_similarity_scores(spark, pairs):
    pairs_df = create_df(
        spark,
        "key int, a string, b string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    pairs_df = with_fingerprints(with_fingerprints(pairs_df, "a", "a"), "b", "b")
    return [
        score
        for _, score in collect_sorted(
            pairs_df, "key", fingerprint_similarity("a", "b")
        )
    ]


@given(st.text("abc", max_size=90), st.text("abc", max_size=90))
def test_edit_distance_matches_recursive_reference(first, second):
    @cache
    def compute_distance(i, j):
        if not i or not j:
            return i + j
        if first[i - 1] == second[j - 1]:
            return compute_distance(i - 1, j - 1)
        return 1 + min(compute_distance(i - 1, j), compute_distance(i, j - 1))

    assert edit_distance(first, second) == compute_distance(len(first), len(second))


def test_fingerprint_depends_only_on_text(spark):
    rows = EDGE_CASE_ROWS + with_doc_ids(["a", "b", generate_text(1, 40) * 3000])
    docs_df = documents(spark, rows + rows[::-1], "fingerprint")
    actual = collect_sorted(
        with_fingerprints(docs_df.union(docs_df.repartition(7))), "text", "fingerprint"
    )
    texts = {text or "" for text, _ in actual}
    fingerprints = {value for _, value in actual}
    assert (
        len({(text or "", value) for text, value in actual})
        == len(texts)
        == len(fingerprints)
    )
    assert all(
        len(field) <= 1024 for value in fingerprints for field in value.split(":")
    )
    assert with_fingerprints(documents(spark, [])).collect() == []


@pytest.mark.parametrize("words", [60, 1000, 100_000])
def test_similarity_decreases_with_edit_size(spark, words):
    text = generate_text(1, words)
    other_text = generate_text(2, words)
    midpoint = len(text) // 2
    variants = [
        text,
        edited(text, words - 1),
        f"New. {text}",
        text[:midpoint] + other_text[midpoint:],
        other_text,
    ]
    identical, *minor_edits, half_replaced, unrelated = compute_similarity_scores(
        spark, [(text, v) for v in variants]
    )
    assert (
        identical == 1
        and min(minor_edits) > 0.9
        and 0.3 < half_replaced < 0.8
        and unrelated == 0
    )


def test_only_compatible_block_sizes_are_compared(spark):
    pairs = [
        ("3:x:abcdefgh:1", "6:abcdefXY:y:2"),
        ("6:abcdefXY:y:2", "3:x:abcdefgh:1"),
        ("3:abcdefgh:abcdefgh:1", "12:abcdefgh:abcdefgh:2"),
        ("3:abcdXefgh:x:1", "3:abcdYefgh:x:2"),
        (None, "3:a:b:1"),
    ]
    pairs_df = create_df(
        spark,
        "key int, a string, b string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    assert [
        s for _, s in collect_sorted(pairs_df, "key", fingerprint_similarity("a", "b"))
    ] == [0.75, 0.75, 0, 0, None]
