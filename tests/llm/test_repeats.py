"""Test repeated passage detection against a brute-force sliding window count."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boardwatch.llm import queries, repeats
from boardwatch.llm.hashing import GOLDEN_RATIO_64, PrefixHashes
from boardwatch.llm.suffix_sort import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    with_doc_ids,
    generate_text,
)
from tests.support import sort_rows, collect_sorted


def brute_force_repeats(texts, min_bytes):
    """Yield each text's repeated byte spans and the bytes left after removing them."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [t[i : i + min_bytes] for i in range(len(t) - min_bytes + 1)] for t in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for text, doc_windows in zip(encoded, windows):
        mask = bytearray(len(text))
        for offset, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[offset : offset + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield spans, bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    docs_df = documents(spark, rows, "repeats", "owner", "bytes", "start")
    result_df = repeats.with_repeats(docs_df, min_bytes, **options)
    expected = brute_force_repeats([text for _, text in rows], min_bytes)
    assert collect_sorted(
        result_df, "doc_id", "repeats", repeats.remaining_bytes(), "owner.own"
    ) == sort_rows(
        (doc_id, *outcome, "owner") for (doc_id, _), outcome in zip(rows, expected)
    )


@pytest.mark.parametrize(
    "base", [GOLDEN_RATIO_64, 1], ids=["sound hashes", "colliding hashes"]
)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=120).map(bytes), st.integers(1, 50)
)
def test_suffixes_are_sorted_within_their_groups(base, text, group_size):
    starts = np.arange(len(text))
    data = np.frombuffer(text, np.uint8)
    groups = starts // group_size
    suffix_array = SuffixArray(
        data, starts, len(text) - starts, groups, PrefixHashes(base)
    )
    expected_order = sorted(starts, key=lambda offset: (groups[offset], text[offset:]))
    assert suffix_array.order.tolist() == expected_order
    assert suffix_array.common[1:].tolist() == [
        len(commonprefix([text[a:], text[b:]])) if groups[a] == groups[b] else -1
        for a, b in zip(expected_order, expected_order[1:])
    ]


def test_edge_case_rows_and_boundary_lengths(spark):
    first, second, third = (generate_text(seed, 200) for seed in range(3))
    texts = [
        f"<{first[:200]}>",
        f"[{first[:200]}]",
        f"<{second[:199]}>",
        f"[{second[:199]}]",
        third[:150],
        third[150:300],
        third,
        edited(third, 3, 90, 100),
        "ab" * 100,
        "cd" * 101,
        "a b c " * 50 + "end",
    ]
    assert_matches_brute_force(spark, with_doc_ids(texts) + EDGE_CASE_ROWS, 200)


def test_splitting_skewed_groups_preserves_all_repeats(spark):
    rng = random.Random(1)
    passage = generate_text("shared", 10)[:37]

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 14)))

    texts = [generate_noise() + passage + generate_noise() for _ in range(300)] + [
        generate_text("copied", 30)
    ] * 40
    assert_matches_brute_force(spark, with_doc_ids(texts), 48, group_pieces=16)


def test_removal_respects_character_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text("passage", 60)
    rows = list(
        enumerate([f"one {passage}é!", f"two:{passage}è?", f"{passage}\n", None, ""], 1)
    )
    result_df = repeats.remove_repeats(documents(spark, rows, "repeats"))
    assert result_df.columns == ["doc_id", "text", "repeats"]
    assert collect_sorted(result_df, "doc_id", "text") == [
        (1, "one !"),
        (2, "two:?"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert repeats.with_repeats(documents(spark, [])).collect() == []


def test_sample_corpus_report_matches_brute_force(spark, sample_dir, sample_texts):
    sizes = (len(text.encode()) for text in sample_texts)
    expected = (
        (size, size - len(remaining), len(spans), hashlib.sha256(remaining).hexdigest())
        for size, (spans, remaining) in zip(
            sizes, brute_force_repeats(sample_texts, 200)
        )
    )
    assert collect_sorted(
        queries.repeat_removal(spark, sample_dir).drop("doc_id")
    ) == sort_rows(expected)
