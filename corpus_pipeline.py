"""Clean raw documents and pack them into training sequences.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` contains ``documents`` and
``labels``. All but the last preserve the columns of ``docs``. Null and empty texts pass through,
though deduplication keeps only one for their group. Null and duplicate ids are allowed, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.llm import (
    near_duplicates,
    packing,
    queries,
    repeats,
    secret_scan,
    toxicity,
)
from boardwatch.llm.workspace import Workspace, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the lexicon trained on the labels."""
    return toxicity.drop_toxic(docs, queries.training_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicated 200-byte passages, and drop documents left empty as a result."""
    return _recompute_n_chars(repeats.remove_repeats(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction placeholder."""
    return _recompute_n_chars(
        secret_scan.redact_secrets(docs, secret_scan.train_synthetic_scanner(docs))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    packed = packing.pack_pieces(queries.sequence_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeats),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    *initial_stages, last_cleaning_stage, packing_stage = (stage for _, stage in STAGES)
    with Workspace(spark, "corpus-stages") as workspace:
        for stage in initial_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        docs = materialize(last_cleaning_stage(spark, docs, sf_dir), "clean-corpus")
    return packing_stage(spark, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text``, keeping the existing value where ``text`` is null."""
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )
