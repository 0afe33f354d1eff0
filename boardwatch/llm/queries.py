"""Predefined queries over the ``documents`` and ``labels`` tables, taking ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.llm import (
    class_model,
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    repeats,
    secret_scan,
    sentence_pieces,
    text_measures,
    toxicity,
)
from boardwatch.llm.documents import sanitize_text
from boardwatch.llm.lexicon import Lexicon
from boardwatch.llm.token_pieces import token_pieces

SEQUENCE_TOKENS = 1024
END_ID = 2
PSEUDONYM_KEY_SETTING = "spark.boardwatch.pseudonym.secret"
_PUBLIC_DEMO_KEY = "public trial key"
_MODEL_FOLDS = 10
_LABEL_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _is_held_out(n_folds: int) -> Column:
    """Flag holdout rows. A null id yields null, which excludes the row from both splits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, identifying each cluster by its smallest id."""
    classes = near_duplicates.with_duplicate_classes(read_documents(spark, data_dir))
    return classes.select("doc_id", "class_id", "class_size")


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes removed as repeats of 200+ bytes, and a digest of the rest."""
    docs = repeats.with_repeats(read_documents(spark, data_dir))
    n_removed = F.aggregate(
        "repeats", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return docs.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(repeats.remaining_bytes(), 256).alias("kept_sha256"),
    )


UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, crc32(CAST(doc_id AS VARCHAR)) % 10 = 0 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS word
    FROM documents),
counts AS (SELECT word, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY word),
totals AS (SELECT CAST(sum(seen) AS BIGINT) AS train_tokens, count(*) AS words FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (words + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals
GROUP BY ALL
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based model trained on a 90% split and a unigram baseline."""
    docs = read_documents(spark, data_dir)
    model = class_model.train_class_model(docs.filter(~_is_held_out(_MODEL_FOLDS)))
    return model.score(docs).select(
        "doc_id",
        _is_held_out(_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


TEXT_MEASURES_SQL = r"""
WITH parts AS (
    SELECT doc_id, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts),
phrases AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
recurring AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS words_in_repeats
    FROM recurring, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(words_in_repeats, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, whether it is too short or repetitive, and if it is kept.

    The two substance rules are derived from the metrics, so the cascade runs only the style rules.
    """
    docs = quality.with_quality(read_documents(spark, data_dir), quality.STYLE_RULES)
    docs = docs.select("doc_id", "kept", sanitize_text().alias("text"))
    text, words = F.col("text"), F.col("words")
    metrics = {
        "n_words": F.size(words),
        "word_chars": text_measures.word_chars(words),
        "n_symbols": text_measures.symbols(text),
        "n_dup_lines": text_measures.count_duplicates(text_measures.lines(text)),
        "n_repeat_words": text_measures.count_repeated_phrase_words(words),
    }
    docs = docs.withColumn("words", text_measures.words(text))
    docs = docs.withColumns(
        {name: value.cast("long") for name, value in metrics.items()}
    )
    n_words = F.col("n_words")
    base_failed = (n_words < quality.MIN_WORDS) | (
        2 * F.col("n_repeat_words") > n_words
    )
    is_kept = ~base_failed & F.col("kept")
    return docs.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), is_kept.alias("kept")
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = sentence_pieces.PieceModel.load(
        _tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return sentence_pieces.round_trip(read_documents(spark, data_dir), model).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_pieces"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == sanitize_text()).alias("round_trips"),
    )


def training_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on 80% of ``labels``, holding out the rest for evaluation."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~_is_held_out(_LABEL_FOLDS)
    )
    return toxicity.learn_lexicon(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using ``training_lexicon``."""
    lexicon = training_lexicon(spark, data_dir)
    docs = toxicity.with_toxicity(read_documents(spark, data_dir), lexicon)
    return docs.select(
        "doc_id", _is_held_out(_LABEL_FOLDS).alias("held_out"), "score", "predicted"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and its PII spans.

    The key is read from ``spark.boardwatch.pseudonym.secret``. If unset, a public demo key is used,
    which provides no protection.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _PUBLIC_DEMO_KEY).encode()
    docs = pseudonyms.pseudonymize(read_documents(spark, data_dir), key)
    return docs.select(
        "doc_id", "text", F.size("findings").alias("n_findings"), "findings"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with credentials redacted, their spans, and the number of candidates."""
    docs = read_documents(spark, data_dir)
    return secret_scan.with_secrets(
        docs, secret_scan.train_synthetic_scanner(docs)
    ).select(
        "doc_id",
        F.col("redacted").alias("text"),
        "n_candidates",
        F.size("secrets").alias("n_secrets"),
        "secrets",
    )


def sequence_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces for 1024-token sequences, each with a checksum of its ids."""
    tokenizer_path = _tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = token_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = sequence_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return packing.pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)
