"""Score documents for toxicity with a weighted lexicon, and learn that lexicon from labels."""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.arrays import iter_chunk_slices
from boardwatch.llm.documents import apply_text_udf, sanitize_text
from boardwatch.llm.lexicon import STEM_WILDCARD, Lexicon, normalize_texts, logistic
from boardwatch.llm.workspace import Workspace

THRESHOLD = 0.5
MAX_EXAMPLES = 30_000
MAX_TERMS = 2000

# Common English insults, strong and mild, and benign phrases that contain one.
_STRONG_TERMS = "asshole* bastard* bitch* cretin* dumbass* fuck* idiot* imbecile* moron* scum scumbag*"
_MILD_TERMS = "disgusting dumb jerk loser losers pathetic shit* stupid* trash worthless"
_BENIGN_PHRASES = (
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "trash can",
)
ENGLISH_LEXICON = Lexicon(
    dict.fromkeys(_STRONG_TERMS.split(), 40.0)
    | dict.fromkeys(_MILD_TERMS.split(), 25.0),
    _BENIGN_PHRASES,
)

_STEM_LENGTHS = (3, 5, 7)
_MIN_TOXIC_TEXTS = 3
_MIN_RATE_RATIO = 4
_COUNT_CHUNK_BYTES = 4 << 20
_NUM_EPOCHS = 25
_L2_PENALTY = 2e-5
_L1_PENALTY = 0.003


def with_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when the score is at least 0.5.

    Each row is scored independently. A null or empty text scores like any text with no matches.
    """
    scored = docs.withColumn("score", _score(lexicon))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Filter out the rows that ``with_toxicity`` predicts as toxic, leaving columns unchanged."""
    return docs.filter(_score(lexicon) < THRESHOLD)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    prior: Lexicon = ENGLISH_LEXICON,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend ``prior`` by up to ``max_terms`` words and stems, and fit all weights.

    ``labels`` has columns ``doc_id`` and ``toxic``. At most ``max_examples`` ids are sampled by
    hash, with one text each. Null ids and labels are ignored. Identical texts are deduplicated
    into one example, toxic if any label is. Returns ``prior`` unless both classes are present.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    with Workspace(docs.sparkSession, "lexicon") as workspace:
        examples = workspace.store(
            examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return prior
        terms = dict.fromkeys(
            _select_discriminative_terms(
                examples, class_counts[True], class_counts[False], max_terms
            ),
            0.0,
        )
        candidates = replace(prior, weights=terms | dict(prior.weights))
        return _fit_weights(candidates, _extract_features(examples, candidates))


def _score(lexicon: Lexicon) -> Column:
    return apply_text_udf(lexicon.scores, "double")


def _select_discriminative_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> list[str]:
    """Return the terms that are far more frequent in toxic texts, most discriminative first."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _COUNT_CHUNK_BYTES):
                yield from _count_document_frequencies(batch[chunk])

    counts = examples.mapInArrow(
        count_terms, "term string, toxic long, clean long"
    ).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = (F.col("toxic") / num_toxic) / ((F.col("clean") + 0.5) / num_clean)
    candidates = counts.filter(
        (F.col("toxic") >= _MIN_TOXIC_TEXTS) & (ratio >= _MIN_RATE_RATIO)
    )
    ranked = candidates.orderBy((F.col("toxic") * F.log(ratio)).desc(), "term")
    return [row.term for row in ranked.take(limit)]


def _count_document_frequencies(examples: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    word_lists = pc.split_pattern(
        pa.array(normalize_texts(examples["text"].to_pylist())), " "
    )
    words = word_lists.values.dictionary_encode()
    rows = word_lists.value_parent_indices().to_numpy()
    is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)
    stems = (
        pc.utf8_slice_codeunits(words.dictionary, 0, length) for length in _STEM_LENGTHS
    )
    forms = [
        words.dictionary,
        *(pc.binary_join_element_wise(s, STEM_WILDCARD, "") for s in stems),
    ]
    for form, stem_length in zip(forms, (0, *_STEM_LENGTHS)):
        terms = form.dictionary_encode()
        doc_term_pairs = np.sort(
            rows << 32 | terms.indices.take(words.indices).to_numpy()
        )
        doc_term_pairs = doc_term_pairs[np.diff(doc_term_pairs, prepend=-1) != 0]
        bins = (doc_term_pairs & 0xFFFFFFFF) * 2 + is_toxic[doc_term_pairs >> 32]
        clean_counts, toxic_counts = (
            np.bincount(bins, minlength=2 * len(terms.dictionary)).reshape(-1, 2).T
        )
        counts = pa.record_batch(
            {"term": terms.dictionary, "toxic": toxic_counts, "clean": clean_counts}
        )
        yield counts.filter(pc.greater(pc.utf8_length(terms.dictionary), stem_length))


def _extract_features(examples: DataFrame, lexicon: Lexicon) -> pa.Table:
    """Collect each example's label and sparse term features. Example and term counts are bounded."""
    num_terms = len(lexicon.weights)

    def sum_hits(texts: pa.Array) -> pa.Array:
        rows, terms, values = lexicon.hits(texts)
        flat_indices, inverse = np.unique(rows * num_terms + terms, return_inverse=True)
        sums = np.bincount(inverse, values).astype(float)
        entries = pa.StructArray.from_arrays(
            [flat_indices % num_terms, sums], ["term", "value"]
        )
        offsets = flat_indices.searchsorted(np.arange(len(texts) + 1) * num_terms)
        return pa.ListArray.from_arrays(offsets, entries)

    hits = apply_text_udf(sum_hits, "array<struct<term:long,value:double>>").alias(
        "hits"
    )
    return (
        examples.select(F.xxhash64("text").alias("key"), "toxic", hits)
        .toArrow()
        .sort_by("key")
    )


def _fit_weights(prior: Lexicon, features: pa.Table) -> Lexicon:
    """Fit a logistic regression by coordinate descent, with sparse, non-negative weights.

    A term keeps a weight only if it explains toxic texts that stronger terms leave unexplained.
    """
    labels = features["toxic"].to_numpy()
    hits = features["hits"].combine_chunks()
    terms, values = (field.to_numpy() for field in hits.flatten().flatten())
    order = np.argsort(terms, kind="stable")
    split_points = terms[order].searchsorted(np.arange(1, len(prior.weights)))
    rows_by_term = np.split(hits.value_parent_indices().to_numpy()[order], split_points)
    columns = list(
        zip(prior.weights, rows_by_term, np.split(values[order], split_points))
    )
    weights = dict(prior.weights)
    bias = prior.bias
    logits = np.zeros(len(labels))
    for term, rows, term_values in columns:
        logits[rows] += weights[term] * term_values
    for _ in range(_NUM_EPOCHS):
        for term, rows, term_values in columns:
            probs = logistic(bias + logits[rows])
            prior_weight = prior.weights[term]
            gradient = term_values @ (probs - labels[rows]) + _L2_PENALTY * (
                weights[term] - prior_weight
            )
            gradient += 0 if prior_weight else _L1_PENALTY
            hessian = term_values**2 @ (probs * (1 - probs)) + _L2_PENALTY
            step = max(-weights[term], np.clip(-gradient / hessian, -20, 20))
            weights[term] += float(step)
            logits[rows] += step * term_values
        probs = logistic(bias + logits)
        gradient = (probs - labels).sum() + bias - prior.bias
        bias -= float(np.clip(gradient / ((probs * (1 - probs)).sum() + 1), -1, 1))
    return replace(
        prior, weights={term: w for term, w in weights.items() if w > 0}, bias=bias
    )
