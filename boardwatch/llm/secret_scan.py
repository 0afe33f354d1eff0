"""Detect and redact credentials, using broad regexes and a random forest false-positive filter."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.documents import sanitize_text
from boardwatch.llm.forest import Forest, train_forest
from boardwatch.llm.secret_candidates import (
    PREFILTER_PATTERN,
    MIN_DICTIONARY_LETTERS,
    Candidate,
    FeatureExtractor,
    candidates,
)
from boardwatch.llm.secret_examples import CODE_WORDS, generate_synthetic_findings
from boardwatch.llm.vocabulary import most_frequent, word_counts
from boardwatch.llm.workspace import Workspace

THRESHOLD = 0.5
REDACTED = "<secret>"
DICTIONARY_WORDS = 20_000
MAX_EXAMPLES = 50_000

_MIN_CUE_EXAMPLES = 20
_TRAINING_PARTITIONS = 4
_FINDING_ARROW_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]
)
_RESULT_ARROW_TYPE = pa.struct(
    [
        ("n_candidates", pa.int32()),
        ("secrets", pa.list_(_FINDING_ARROW_TYPE)),
        ("redacted", pa.string()),
    ]
)
_RESULT_SPARK_TYPE = "struct<n_candidates:int,secrets:array<struct<start:int,end:int,score:double>>,redacted:string>"


@dataclass(frozen=True)
class Scanner:
    """A secret scanner that combines a feature extractor with a trained random forest."""

    describer: FeatureExtractor
    forest: Forest

    def scan(
        self, text: str, path: str
    ) -> tuple[int, list[tuple[int, int, float]], str | None]:
        """Return the candidate count, detected secrets and redacted text (None if no secrets).

        Overlapping secrets are merged and keep the higher score.
        """
        matches = [
            match for match in candidates(text, path) if match[1].value != REDACTED
        ]
        if not matches:
            return 0, [], None
        scores = self.forest.predict(
            np.array([self.describer.features(c) for _, c in matches])
        )
        secrets, parts, last_end = [], [], 0
        for (start, candidate), score in zip(matches, scores.tolist()):
            if score < THRESHOLD:
                continue
            end = max(last_end, start + len(candidate.value))
            if start < last_end:
                start, _, last_score = secrets.pop()
                score = max(score, last_score)
            else:
                parts += [text[last_end:start], REDACTED]
            secrets.append((start, end, score))
            last_end = end
        return (
            len(matches),
            secrets,
            "".join([*parts, text[last_end:]]) if secrets else None,
        )


def build_corpus_dictionary(
    docs: DataFrame, max_words: int = DICTIONARY_WORDS
) -> list[str]:
    """Return the corpus's most frequent ASCII-letter words in any language, plus ``CODE_WORDS``."""

    def extract_words(texts: pa.Array) -> pa.Array:
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts)).values
        has_min_length = pc.greater_equal(
            pc.binary_length(tokens), MIN_DICTIONARY_LETTERS
        )
        return tokens.filter(pc.and_(has_min_length, pc.ascii_is_alpha(tokens)))

    with Workspace(docs.sparkSession, "dictionary") as workspace:
        top_words = most_frequent(
            workspace.store(word_counts(docs, extract_words)), max_words
        )
    return [*top_words["word"].to_pylist(), *CODE_WORDS]


def train_scanner(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    trees: int = 40,
    depth: int = 10,
) -> Scanner:
    """Train on labelled findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    At most ``max_examples`` rows are sampled by hash. Unlabelled rows are ignored, and null strings
    are treated as empty. Raises ValueError unless both classes are present.
    """
    fields = list(Candidate._fields)
    labelled = findings.dropna(subset="is_secret")
    labelled = labelled.select(*fields, F.col("is_secret").cast("boolean"))
    sample = (
        labelled.fillna("").orderBy(F.xxhash64(*fields), "is_secret").take(max_examples)
    )
    examples = [(Candidate(*row[:-1]), row.is_secret) for row in sample]
    if len({is_secret for _, is_secret in examples}) < 2:
        raise ValueError("training needs both real secrets and false alarms")
    extractor = FeatureExtractor(dictionary, _cue_scores(examples))
    table = pa.table(
        {
            "features": [extractor.features(candidate) for candidate, _ in examples],
            "label": [float(is_secret) for _, is_secret in examples],
        }
    )
    spark = findings.sparkSession
    with Workspace(spark, "secret-forest") as workspace:
        # Bagging samples per partition, so fixed partitioning gives the same model on any cluster.
        training_df = (
            spark.createDataFrame(table).coalesce(1).repartition(_TRAINING_PARTITIONS)
        )
        return Scanner(extractor, train_forest(training_df, workspace, trees, depth))


def train_synthetic_scanner(docs: DataFrame) -> Scanner:
    """Train on the corpus dictionary and synthetic examples when no reviewed findings exist."""
    dictionary = build_corpus_dictionary(docs)
    return train_scanner(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def with_secrets(
    docs: DataFrame, scanner: Scanner, path: Column | str = "source"
) -> DataFrame:
    """Add ``n_candidates``, ``secrets`` as (start, end, score), and the ``redacted`` text.

    Offsets are in code points. Each row is scored independently from its text and ``path``, and a
    null path is neutral. A null text has no candidates and stays null.
    """
    result = _scan(scanner, path)
    redacted = F.coalesce(result.redacted, "text")
    return docs.withColumns(
        {
            "n_candidates": result.n_candidates,
            "secrets": result.secrets,
            "redacted": redacted,
        }
    )


def redact_secrets(
    docs: DataFrame, scanner: Scanner, path: Column | str = "source"
) -> DataFrame:
    """Redact secrets in ``text`` as in ``with_secrets``, preserving all rows and other columns."""
    return docs.withColumn("text", F.coalesce(_scan(scanner, path).redacted, "text"))


def _scan(scanner: Scanner, path: Column | str) -> Column:
    def scan_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        results = [(0, [], None)] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
            results[row] = scanner.scan(texts[row].as_py(), paths[row].as_py())
        return pa.array(results, _RESULT_ARROW_TYPE)

    return F.arrow_udf(scan_batch, _RESULT_SPARK_TYPE)(
        sanitize_text(), F.make_valid_utf8(F.concat_ws("", path))
    )


def _cue_scores(examples: Sequence[tuple[Candidate, bool]]) -> dict[str, float]:
    """Compute smoothed log odds for each cue, excluding rare cues to limit target leakage."""
    cue_counts = {True: Counter(), False: Counter()}
    for candidate, is_secret in examples:
        cue_counts[is_secret].update(
            {cue for group in candidate.cues() for cue in group}
        )
    class_sizes = Counter(is_secret for _, is_secret in examples)
    return {
        cue: log(
            (cue_counts[True][cue] + 1)
            / (cue_counts[False][cue] + 1)
            * class_sizes[False]
            / class_sizes[True]
        )
        for cue, count in (cue_counts[True] + cue_counts[False]).items()
        if count >= _MIN_CUE_EXAMPLES
    }
