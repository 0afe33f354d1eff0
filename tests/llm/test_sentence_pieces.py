"""Test token IDs against the SentencePiece library and check that round trips are lossless."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from boardwatch.llm import queries, sentence_pieces
from boardwatch.llm.sentence_pieces import PieceModel
from boardwatch.llm.viterbi import Segmenter
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_doc_ids
from tests.support import create_df, sort_rows, collect_sorted


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return str(tokenizer_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel.load(model_file)


def test_ids_match_sentencepiece_and_round_trip(spark, model, model_file, sample_texts):
    rng = random.Random(7)
    fragments = [
        "a",
        "e",
        "th",
        "in",
        " ",
        "  ",
        "\n",
        "=",
        "-",
        ".",
        "0",
        "é",
        "ж",
        "語",
        "𝔘",
        "<s>",
    ]
    random_texts = [
        "".join(rng.choices(rng.sample(fragments, 4), k=40)) for _ in range(500)
    ]
    rows = with_doc_ids(sample_texts + random_texts) + EDGE_CASE_ROWS
    encoded_df = sentence_pieces.encode(documents(spark, rows, "ids", "decoded"), model)
    reference_tokenizer = SentencePieceProcessor(model_file=model_file)
    assert collect_sorted(
        sentence_pieces.decode(encoded_df, model), "doc_id", "ids", "decoded"
    ) == sort_rows(
        (doc_id, reference_tokenizer.encode(text or ""), text or "")
        for doc_id, text in rows
    )


def test_unigram_model_finds_most_likely_segmentation(spark):
    rng = random.Random(8)
    pieces = sorted(
        {"".join(rng.choices("ab ", k=rng.randint(1, 4))).encode() for _ in range(60)}
    )
    surfaces = [bytes([byte]) for byte in range(256)] + pieces
    scores = [0.0] * 256 + [-rng.uniform(1, 9) for _ in pieces]
    piece_to_id = {piece: 256 + index for index, piece in enumerate(pieces)}
    model = PieceModel(
        Segmenter(piece_to_id, scores, list(range(256)), is_bpe=False), surfaces
    )
    effective_scores = [min(scores) - 10] * 256 + scores[256:]

    def compute_best_score(data):
        prefix_ids = (
            n for n, surface in enumerate(surfaces) if data.startswith(surface)
        )
        return max(
            (
                effective_scores[n] + compute_best_score(data[len(surfaces[n]) :])
                for n in prefix_ids
            ),
            default=0,
        )

    rows = with_doc_ids("".join(rng.choices("aab c", k=7)) for _ in range(40))
    for text, token_ids in collect_sorted(
        sentence_pieces.encode(documents(spark, rows), model), "text", "ids"
    ):
        assert b"".join(surfaces[n] for n in token_ids) == f" {text}".encode()
        assert sum(effective_scores[n] for n in token_ids) == pytest.approx(
            compute_best_score(f" {text}".encode())
        )


def test_literal_whitespace_marker_round_trips(spark, model):
    encoded_df = sentence_pieces.encode(documents(spark, [(1, " a▁b ")]), model)
    assert collect_sorted(sentence_pieces.decode(encoded_df, model), "decoded") == [
        (" a▁b ",)
    ]


def test_decode_handles_missing_special_and_invalid_ids(spark, model):
    lead_byte_id = model.surfaces.index(b"\xc3")
    rows = [
        (0, None),
        (1, []),
        (2, [1, 2]),
        (3, [None, -1, 10**6, 0]),
        (4, [lead_byte_id]),
    ]
    decoded_df = sentence_pieces.decode(
        create_df(spark, "key int, ids array<int>", rows), model
    )
    assert [text for _, text in collect_sorted(decoded_df, "key", "decoded")] == [
        "",
        "",
        "",
        "�" * 4,
        "�",
    ]


def test_empty_input_returns_no_rows(spark, model):
    encoded_df = sentence_pieces.encode(documents(spark, []), model)
    assert sentence_pieces.decode(encoded_df, model).collect() == []


def test_sample_corpus_round_trips(spark, sample_dir, sample_texts):
    result_df = queries.piece_round_trip(spark, sample_dir)
    assert collect_sorted(result_df, "round_trips") == [(True,)] * len(sample_texts)
