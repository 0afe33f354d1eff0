"""Test normalization, lexicon matching and training. Insults and obfuscations are synthetic."""

import math
import random

import pyarrow as pa
import pytest

from boardwatch.llm import queries, toxicity
from boardwatch.llm.lexicon import Lexicon, normalize_texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    with_doc_ids,
    generate_text,
)
from tests.support import create_df, sort_rows, collect_sorted

LEXICON = Lexicon(
    {"idiot*": 30.0, "loser": 20.0, "trash": 10.0, "shut up": 5.0}, ["trash can"]
)


@pytest.mark.parametrize(
    "text, weight",
    [
        ("IDIOT!! idiots", 60),
        ("1d10t id!ot tr@sh 1oser lo$er", 110),
        ("іdіоt ｉｄｉｏｔ ídiót id​iot ídiot", 150),
        ("loser$$$ trash### !loser!", 50),
        ("closer losers trashy", 0),
        ("Shut,\n up", 5),
        ("a trash can is no trash", 10),
        ("trash cannot", 10),
        ("", 0),
    ],
)
def test_score_reflects_matched_term_weights(text, weight):
    word_count = max(1, len(normalize_texts([text])[0].split()))
    log_odds = LEXICON.bias + weight / math.sqrt(word_count + 50)
    scores = LEXICON.scores(pa.array(["shut", text, "can up"]))
    assert scores[1].as_py() == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_numbers_are_not_normalized_as_leetspeak():
    assert normalize_texts(["Room 455, 1999: x2024", "́", "한국어 ß"]) == [
        "room 455 1999 x2024",
        "",
        "한국어 ß",
    ]


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark):
    diluted_text = edited(generate_text(1, 3000), 5, 900, word="idiot")
    clean_rows = [*EDGE_CASE_ROWS, (1, diluted_text)]
    toxic_rows = [(2, "you idiot, you loser"), (None, "idiot idiot")]
    docs_df = documents(spark, clean_rows + toxic_rows, "score", "predicted")
    expected = [(*row, 0) for row in clean_rows] + [(*row, 1) for row in toxic_rows]
    scored_df = toxicity.with_toxicity(docs_df, LEXICON)
    assert collect_sorted(scored_df, "doc_id", "text", "predicted") == sort_rows(
        expected
    )
    filtered_df = toxicity.drop_toxic(docs_df, LEXICON)
    assert filtered_df.schema == docs_df.schema and collect_sorted(
        filtered_df, "doc_id", "text"
    ) == sort_rows(clean_rows)
    assert toxicity.with_toxicity(documents(spark, []), Lexicon({})).collect() == []


def test_learns_new_toxic_terms_from_messy_labels(spark):
    rng = random.Random(9)

    def generate_document(doc_id):
        positions = rng.sample(range(150), 3 * (doc_id % 5 == 0))
        return edited(
            generate_text(doc_id, 150, 300),
            *positions,
            word=rng.choice(["zorg", "xyxx", "quux"]),
        )

    rows = with_doc_ids(map(generate_document, range(500)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels += [(None, 1), (0, 1), (0, None), (9001, 0), (9004, 0), (77777, 1)]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS, "toxic")
    lexicon = toxicity.learn_lexicon(
        docs_df, create_df(spark, "doc_id long, toxic int", labels)
    )
    held_out_df = toxicity.with_toxicity(documents(spark, rows[300:]), lexicon)
    assert collect_sorted(held_out_df, "doc_id", "predicted") == [
        (n, int(n % 5 == 0)) for n in range(300, 500)
    ]
    empty_labels_df = create_df(spark, "doc_id long, toxic int", [])
    assert toxicity.learn_lexicon(docs_df, empty_labels_df) is toxicity.ENGLISH_LEXICON


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    pairs = collect_sorted(labelled_df, "toxic", "predicted")
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + pairs.count((1, 0)))
    assert true_positives >= 0.9 * (true_positives + pairs.count((0, 1)))
