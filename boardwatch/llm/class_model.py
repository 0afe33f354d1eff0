"""Corpus-level training and scoring for a class-based bigram language model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class). Every training word has an
exact count and a class learned from its contexts. An out-of-vocabulary (OOV) word has no contexts,
so it is assigned the most common class among training words in its suffix bucket.
"""

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.llm import exchange
from boardwatch.llm.arrays import lengths_to_offsets, pack, iter_chunk_slices, unpack
from boardwatch.llm.documents import apply_text_udf
from boardwatch.llm.hashing import mix64
from boardwatch.llm.vocabulary import most_frequent, word_counts
from boardwatch.llm.workspace import Workspace, materialize

END_TOKEN = ""
_SUFFIX_BYTES = 3
_CHUNK_BYTES = 3 << 20


def tokenize(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, split on ASCII whitespace and append ``END_TOKEN`` to each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    separator = pc.if_else(pc.equal(trimmed, ""), "", " ")
    return pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, END_TOKEN, separator)
    )


def _suffix_buckets(words: pa.Array, num_buckets: int) -> np.ndarray:
    """Assign each word to a bucket by hashing its suffix bytes."""
    data, offsets = unpack(words)
    nonempty = np.flatnonzero(np.diff(offsets))
    suffixes = np.zeros(len(words), np.uint64)
    for i in range(1, _SUFFIX_BYTES + 1):
        suffix_byte = data[np.maximum(offsets[nonempty + 1] - i, offsets[nonempty])]
        suffixes[nonempty] = suffixes[nonempty] << 8 | suffix_byte
    return (mix64(suffixes) % num_buckets).astype(np.int64)


@dataclass(frozen=True)
class ModelShape:
    """Model hyperparameters. ``endings`` is the number of suffix buckets for OOV words.

    The ``cached_words`` most frequent words are serialized with the tasks and the rest are looked
    up with a join, so that setting affects only performance. ``smoothing`` is added to every count.
    """

    classes: int = 64
    endings: int = 1024
    passes: int = 8
    smoothing: float = 0.1
    cached_words: int = 250_000


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``vocabulary`` is a table of (word, count, class) for all training words.

    ``frequent`` is an in-memory copy of its rows for ``END_TOKEN`` and the most frequent words.
    """

    vocabulary: DataFrame
    frequent: pa.RecordBatch
    ending_classes: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray
    shape: ModelShape

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return int(self.transitions.sum())

    def classes_of(self, words: list[str]) -> list[int]:
        """Return each token's class, falling back to its suffix bucket's class for OOV words."""
        word_array = pa.array(words, pa.string())
        words_df = self.vocabulary.sparkSession.createDataFrame(
            pa.table({"word": word_array})
        )
        matched_df = self.vocabulary.join(words_df, "word", "left_semi").select(
            "word", "class"
        )
        class_by_word = {END_TOKEN: 0, **dict(matched_df.collect())}
        fallbacks = self.ending_classes[
            _suffix_buckets(word_array, self.shape.endings)
        ].tolist()
        return [
            class_by_word.get(word, fallback)
            for word, fallback in zip(words, fallbacks)
        ]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known, unigram_score, score and perplexity for each document.

        ``score`` is the text's log10 probability. ``unigram_score`` is a unigram baseline with the
        same smoothing. Both reserve probability mass for a single unknown token covering all OOV
        words. Null or empty text is scored as just ``END_TOKEN``. Rows with null or duplicate IDs
        are scored separately. Other input columns are dropped.
        """
        smoothing = self.shape.smoothing
        partial_scores = materialize(self._look_up_frequent_words(docs), "scores")
        rare_words = partial_scores.select("serial", F.inline("rare_words"))
        rare_words = rare_words.join(self.vocabulary, "word").groupBy("serial")
        rare_words = rare_words.agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("count") / smoothing)).alias("rare_gain"),
            F.collect_list(F.col("place") * self.shape.classes + F.col("class")).alias(
                "joined"
            ),
        )
        word_score = F.col("gain") + F.coalesce("rare_gain", F.lit(0.0))
        normalizer = self.train_tokens / smoothing + int(self.class_words.sum()) + 1
        score = word_score + F.col("class_score")
        scored_docs = partial_scores.join(rare_words, "serial", "left").withColumn(
            "class_score", self._class_score()
        )
        return scored_docs.select(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            (word_score - F.col("n_tokens") * log10(normalizer)).alias("unigram_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )

    def _look_up_frequent_words(self, docs: DataFrame) -> DataFrame:
        """Compute partial scores and token classes from the cached frequent words.

        All other words are provisionally treated as OOV and returned in ``rare_words``.
        """
        frequent_words = self.frequent["word"]
        suffix_classes = self.ending_classes
        shape = self.shape
        dtype = np.min_scalar_type(shape.classes)
        frequent_classes = self.frequent["class"].to_numpy().astype(dtype)
        log_counts = np.append(
            np.log10(1 + self.frequent["count"].to_numpy() / shape.smoothing), 0
        )

        def look_up_tokens(texts: pa.Array) -> pa.Array:
            tokens = tokenize(texts)
            offsets = tokens.offsets.to_numpy().astype(np.int64)
            word_ids = (
                pc.index_in(tokens.values, frequent_words).fill_null(-1).to_numpy()
            )
            classes = frequent_classes[word_ids]
            starts = offsets[:-1]
            rare_indices = np.flatnonzero(word_ids < 0)
            rare_offsets = lengths_to_offsets(word_ids < 0)[offsets]
            rare_words = tokens.values.take(rare_indices)
            classes[rare_indices] = suffix_classes[
                _suffix_buckets(rare_words, shape.endings)
            ]
            positions = rare_indices - np.repeat(starts, np.diff(rare_offsets))
            rare_structs = pa.record_batch(
                {"word": rare_words, "place": positions}
            ).to_struct_array()
            columns = {
                "n_tokens": np.diff(offsets),
                "known": np.add.reduceat(
                    log_counts[word_ids] > 0, starts, dtype=np.int64
                ),
                "gain": np.add.reduceat(log_counts[word_ids], starts),
                "classes": pack(classes, offsets * dtype.itemsize),
                "rare_words": pa.ListArray.from_arrays(rare_offsets, rare_structs),
            }
            return pa.record_batch(columns).to_struct_array()

        fields = "n_tokens:long,known:long,gain:double,classes:binary"
        fields += ",rare_words:array<struct<word:string,place:long>>"
        scores = apply_text_udf(
            look_up_tokens, f"struct<{fields}>", max_bytes=_CHUNK_BYTES
        )
        scored_docs = docs.select("doc_id", scores.alias("scores")).select(
            "doc_id", "scores.*"
        )
        return scored_docs.withColumn("serial", F.monotonically_increasing_id())

    def _class_score(self) -> Column:
        """Return the class component of a text's score, excluding the word count terms.

        Classes from the vocabulary join replace the provisional ones before scoring.
        """
        num_classes = self.shape.classes
        smoothing = self.shape.smoothing
        dtype = np.min_scalar_type(num_classes)
        transition_probs = self.transitions + smoothing
        transition_probs /= transition_probs.sum(axis=1, keepdims=True)
        log_probs = np.log10(
            transition_probs
            / (self.transitions.sum(axis=0) / smoothing + self.class_words + 1)
        )

        def score_chunk(provisional: pa.Array, overrides: pa.Array) -> pa.Array:
            data, offsets = unpack(provisional)
            classes = data.view(dtype).copy()
            starts = offsets[:-1] // dtype.itemsize
            positions, vocab_classes = np.divmod(
                overrides.flatten().to_numpy(), num_classes
            )
            lengths = pc.list_value_length(overrides).fill_null(0).to_numpy()
            classes[np.repeat(starts, lengths) + positions] = vocab_classes
            return pa.array(
                np.add.reduceat(log_probs[np.roll(classes, 1), classes], starts)
            )

        def score_batch(provisional: pa.Array, overrides: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    score_chunk(provisional[chunk], overrides[chunk])
                    for chunk in iter_chunk_slices(provisional)
                ]
            )

        return F.arrow_udf(score_batch, "double")("classes", "joined")


def train_class_model(docs: DataFrame, shape: ModelShape = ModelShape()) -> ClassModel:
    """Train a model by counting and clustering the words of all documents.

    Duplicate rows are counted each time. Empty input produces a uniform model.
    """

    def extract_tokens(texts: pa.Array) -> pa.Array:
        return tokenize(texts).values

    def hash_suffixes(words: pa.Array) -> pa.Array:
        return pa.array(_suffix_buckets(words, shape.endings))

    is_end = F.col("word") == END_TOKEN
    with Workspace(docs.sparkSession, "clustering") as workspace:
        counts = workspace.store(word_counts(docs, extract_tokens))
        seeds = [
            END_TOKEN,
            *most_frequent(counts.filter(~is_end), shape.classes)["word"].to_pylist(),
        ]
        vocabulary, transitions = exchange.cluster(
            docs, extract_tokens, counts, seeds, shape.classes, shape.passes, workspace
        )
        vocabulary = materialize(vocabulary, "vocabulary")

    words = vocabulary.filter(~is_end)
    top_words = most_frequent(words, shape.cached_words)
    end_row = pa.record_batch(
        [[END_TOKEN], [int(transitions[0].sum())], [0]], schema=top_words.schema
    )
    bucket_counts = np.zeros((shape.endings, shape.classes), np.int64)
    bucket_counts_df = words.groupBy(
        F.arrow_udf(hash_suffixes, "long")("word"), "class"
    ).count()
    for bucket, class_id, num_words in bucket_counts_df.collect():
        bucket_counts[bucket, class_id] = num_words
    class_sizes = bucket_counts.sum(axis=0)
    class_sizes[0] = transitions.any()
    # Break ties in favor of the class with more words, including for empty suffix buckets.
    suffix_classes = 1 + (bucket_counts + class_sizes / (class_sizes.sum() + 1))[
        :, 1:
    ].argmax(axis=1)
    frequent = pa.concat_batches([end_row, top_words])
    return ClassModel(
        vocabulary, frequent, suffix_classes, transitions, class_sizes, shape
    )
