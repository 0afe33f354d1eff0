"""Test token pieces against the tokenizer, and packing plans against exact and greedy solvers."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boardwatch.llm import packing, queries
from boardwatch.llm.packing_plan import (
    best_fit_decreasing,
    plan_packing,
    reduce_by_dominance,
)
from boardwatch.llm.token_pieces import token_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_doc_ids
from tests.support import create_df, sort_rows, collect_sorted

LENGTHS_STRATEGY = st.integers(1, 12).flatmap(
    lambda min_length: st.lists(st.integers(min_length, 30), max_size=9)
)


def min_sequence_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    length, *remaining = lengths
    candidates = {tuple(sorted((*loads, length)))} | {
        tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
        for i, load in enumerate(loads)
        if load + length <= capacity
    }
    return min(
        min_sequence_count(remaining, capacity, candidate) for candidate in candidates
    )


def expand_plan(plan):
    return [
        list(Counter(contents).elements())
        for count, contents in plan
        for _ in range(count)
    ]


def assert_contiguous(placements, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return len(end_offsets)


@settings(max_examples=400, deadline=None)
@given(LENGTHS_STRATEGY)
def test_reduction_preserves_optimal_sequence_count(lengths):
    fixed, remaining = reduce_by_dominance(Counter(lengths), 30)
    sequence_count = len(expand_plan(fixed)) + min_sequence_count(
        list(Counter(remaining).elements()), 30
    )
    assert sequence_count == min_sequence_count(lengths, 30)
    sequences = expand_plan(plan_packing(Counter(lengths), 30))
    assert sorted(sum(sequences, [])) == sorted(lengths) and all(
        sum(s) <= 30 for s in sequences
    )


def test_reduction_packs_singles_pairs_and_triples_regardless_of_count():
    large_count = 10**12
    fixed, remaining = reduce_by_dominance(
        {
            100: large_count,
            70: large_count,
            30: 2 * large_count,
            45: large_count,
            25: large_count,
        },
        100,
    )
    assert fixed[:2] == [(large_count, {100: 1}), (large_count, {70: 1, 30: 1})]
    assert remaining == {25: large_count, 30: large_count, 45: large_count}
    fixed, _ = reduce_by_dominance({50: 1, 30: 1, 20: 1, 19: 1}, 100)
    assert fixed[0] == (1, {50: 1, 30: 1, 20: 1})


@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 30), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    sequences = expand_plan(best_fit_decreasing(Counter(lengths), 30))
    assert sorted(map(sum, sequences)) == sorted(loads)


def test_piece_token_ids_match_tokenizer(spark, tokenizer_dir, sample_texts):
    rng = random.Random(12)
    fragments = [
        "a",
        "é",
        "7",
        "'s",
        "'",
        " ",
        " ",
        "\n",
        " ",
        " ",
        "\x85",
        "!",
        "<|endoftext|>",
    ]
    random_texts = ["".join(rng.choices(fragments, k=12)) for _ in range(2000)]
    rows = (
        with_doc_ids(
            [*sample_texts, *random_texts, *(" a" * n for n in (1023, 1024, 2047))]
        )
        + EDGE_CASE_ROWS
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        end_offsets = range(len(token_ids), 0, -1024)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            token_bytes = np.array(token_ids[start:end], "<u4").tobytes()
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_bytes,
                    zlib.crc32(token_bytes),
                )
            )
    pieces_df = queries.sequence_pieces(documents(spark, rows, "piece", "length"))
    assert collect_sorted(pieces_df) == sort_rows(expected)


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        token_pieces(
            documents(spark, []), str(tokenizer_dir / "word_bpe_49k.json"), 8, 2
        )


def test_packs_all_pieces_with_duplicate_rows_and_skewed_lengths(spark):
    rng = random.Random(13)
    rows = [(None, 7)] * 500 + [(n, rng.randint(1, 20)) for n in range(500)]
    rows = [
        (doc_id, length, bytes([length]) * 4 * length, "x", "y")
        for doc_id, length in rows
    ]
    schema = "doc_id long, length int, token_ids binary, offset string, rank string"
    packed_df = packing.pack_pieces(create_df(spark, schema, rows), 20)
    assert collect_sorted(packed_df, "doc_id", "length", "rank") == sort_rows(
        (*row[:2], "y") for row in rows
    )
    sequence_count = assert_contiguous(
        collect_sorted(packed_df, "sequence_id", "offset", "length"), 20
    )
    assert sequence_count == len(
        expand_plan(plan_packing(Counter(row[1] for row in rows), 20))
    )
    for lengths, token_bytes in collect_sorted(
        packing.build_training_sequences(packed_df), "lengths", "token_ids"
    ):
        assert token_bytes == b"".join(
            bytes([length]) * 4 * length for length in lengths
        )


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            create_df(spark, "length int", [(None,), (0,), (21,), (20,)]), 20
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack_pieces(queries.sequence_pieces(documents(spark, [])), 8).collect()
        == []
    )


def test_sample_corpus_has_high_packing_efficiency(spark, sample_dir):
    placements = collect_sorted(
        queries.packed_pieces(spark, sample_dir), "sequence_id", "offset", "length"
    )
    token_count = sum(length for _, _, length in placements)
    assert token_count >= 0.97 * 1024 * assert_contiguous(placements, 1024)
