"""Test the class-based language model against reference counts and on held-out text."""

import random
import re
import string
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from boardwatch.llm import exchange, queries
from boardwatch.llm.class_model import END_TOKEN, ModelShape, train_class_model
from boardwatch.session import overriding
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    with_doc_ids,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_rows_equal

SMALL_MODEL_SHAPE = ModelShape(classes=8, endings=20, passes=4, cached_words=150)
PARTS_OF_SPEECH = [
    [f"{prefix}{i}" for i in range(6)] for prefix in ("the", "cat", "sat")
]


def reference_tokenize(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END_TOKEN]


def test_scores_match_count_based_reference(spark):
    rng = random.Random(4)
    sentences = [" ".join(map(rng.choice, PARTS_OF_SPEECH * 9)) for _ in range(60)]
    train_rows = with_doc_ids(sentences) + EDGE_CASE_ROWS
    rows = [*train_rows, (7000, "THE0 cat1 never-seen Größe")]
    model = train_class_model(
        documents(spark, train_rows, "word", "count"), SMALL_MODEL_SHAPE
    )

    vocabulary = sorted(
        {token for _, text in rows for token in reference_tokenize(text)}
    )
    word_to_class = dict(zip(vocabulary, model.classes_of(vocabulary)))
    train_tokens = [
        token for _, text in train_rows for token in reference_tokenize(text)
    ]
    word_counts = Counter(train_tokens)
    class_counts = Counter(map(word_to_class.get, train_tokens))
    transitions = Counter(pairwise(map(word_to_class.get, [END_TOKEN, *train_tokens])))
    class_sizes = Counter(map(word_to_class.get, word_counts))

    def compute_expected_row(doc_id, text):
        tokens, score = reference_tokenize(text), 0
        for previous, token in pairwise([END_TOKEN, *tokens]):
            a = word_to_class[previous]
            b = word_to_class[token]
            score += log10(
                (transitions[a, b] + 0.1)
                / (class_counts[a] + 0.1 * SMALL_MODEL_SHAPE.classes)
            )
            score += log10(
                (word_counts[token] + 0.1)
                / (class_counts[b] + 0.1 * (class_sizes[b] + 1))
            )
        smoothed_total = len(train_tokens) + 0.1 * (len(word_counts) + 1)
        base_score = sum(
            log10((word_counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        in_vocab_count = sum(token in word_counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            in_vocab_count,
            base_score,
            score,
            10 ** (-score / len(tokens)),
        )

    assert model.train_tokens == len(train_tokens)
    scored_df = model.score(documents(spark, rows, "score", "serial"))
    assert_rows_equal(scored_df, [compute_expected_row(*row) for row in rows])


def test_exchange_selects_max_likelihood_class():
    rng = np.random.default_rng(5)
    bigrams = rng.poisson(2.0, (12, 12)) * rng.integers(0, 3, (12, 12))
    assignment = np.append(0, rng.integers(1, 4, 11))

    def count_transitions(classes):
        membership = np.eye(4)[classes]
        return membership.T @ bigrams @ membership

    transitions = count_transitions(assignment)
    for word in range(1, 12):
        other_membership = np.eye(4)[assignment] * (np.arange(12) != word)[:, None]
        contexts = np.r_[
            bigrams[:, word] @ other_membership,
            bigrams[word] @ other_membership,
            bigrams[word, word],
        ]
        candidates = (
            np.where(np.arange(12) == word, target, assignment) for target in (1, 2, 3)
        )
        max_log_likelihood = max(
            exchange.class_log_likelihood(count_transitions(classes))
            for classes in candidates
        )
        current_class = assignment[[word]]
        assignment[[word]] = exchange.exchange_words(
            contexts[None], current_class, transitions
        )
        assert (transitions == count_transitions(assignment)).all()
        assert exchange.class_log_likelihood(transitions) == pytest.approx(
            max_log_likelihood
        )


def test_batch_exchange_selects_best_class_for_each_word():
    rng = np.random.default_rng(6)
    bigrams = rng.poisson(2.0, (40, 40)) * (rng.random((40, 40)) < 0.15)
    assignment = rng.integers(1, 6, 40)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())

    def count_transitions(classes):
        return np.eye(6)[classes].T @ bigrams @ np.eye(6)[classes]

    membership = np.eye(6)[assignment]
    transitions = count_transitions(assignment)
    contexts = np.c_[
        off_diagonal.T @ membership, off_diagonal @ membership, bigrams.diagonal()
    ]
    new_assignment = exchange.exchange_words(contexts, assignment, transitions)
    for word, target in enumerate(new_assignment):
        candidates = (
            np.where(np.arange(40) == word, class_id, assignment)
            for class_id in range(6)
        )
        log_likelihoods = [
            exchange.class_log_likelihood(count_transitions(classes))
            for classes in candidates
        ]
        assert log_likelihoods[target] == pytest.approx(max(log_likelihoods[1:]))


def test_rare_words_with_same_suffix_are_classified_by_context(spark):
    common_texts = [f"the noun{n} is" for n in range(1100)] + [
        f"we verb{n} it" for n in range(1100)
    ]
    texts = common_texts * 4 + ["the ceiling is", "we bring it"] * 3
    model = train_class_model(
        documents(spark, with_doc_ids(texts)), ModelShape(cached_words=100)
    )
    noun_class, verb_class = model.classes_of(["ceiling", "bring"])
    assert noun_class != verb_class
    rows = with_doc_ids(["the ceiling is we bring it", "the bring is we ceiling it"])
    scores = dict(
        model.score(documents(spark, rows)).select("doc_id", "score").collect()
    )
    assert scores[0] > scores[1] + 1


def test_classes_are_independent_of_partitioning_and_cache_size(spark):
    docs_df = documents(
        spark, with_doc_ids(generate_text(seed, 80, 600) for seed in range(60))
    )
    reference_model = train_class_model(docs_df.coalesce(1), SMALL_MODEL_SHAPE)
    with overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partitioned_model = train_class_model(
            docs_df.repartition(5), replace(SMALL_MODEL_SHAPE, cached_words=1)
        )
    assert_rows_equal(
        partitioned_model.vocabulary,
        [tuple(row) for row in reference_model.vocabulary.collect()],
    )
    assert_rows_equal(
        partitioned_model.score(docs_df),
        [tuple(row) for row in reference_model.score(docs_df).collect()],
    )


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_class_model(documents(spark, []), ModelShape(classes=10, passes=1))
    assert_rows_equal(
        model.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, -3.0, 10.0)]
    )
    assert model.score(documents(spark, [])).collect() == []


def test_baseline_matches_sql_and_model_outperforms_it_on_held_out_texts(
    spark, sample_dir
):
    scores_df = queries.language_model_scores(spark, sample_dir)
    expected = run_corpus_sql(sample_dir, queries.UNIGRAM_SCORES_SQL)
    assert_rows_equal(scores_df.drop("score", "perplexity"), expected)
    model_score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < model_score < 0
