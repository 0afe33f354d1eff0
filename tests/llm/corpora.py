"""Helpers for building small test corpora with edge-case rows. All texts are synthetic."""

import random
import zlib

import duckdb
from pyspark.sql import functions as F

from tests.support import create_df


def generate_text(seed, num_words, vocab_size=5000):
    """Generate random words of two to four syllables, deterministically for a given seed."""
    syllables = "ba de fi go ku la me ni po ru".split()
    word_ids = random.Random(seed).choices(range(10, 10 + vocab_size), k=num_words)
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def edited(text, *positions, word="changed"):
    """Return ``text`` with the words at ``positions`` replaced by ``word``."""
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b "),
    (None, generate_text("no id", 70)),
    (None, None),
    (9004, generate_text("repeated row", 60)),
    (9004, generate_text("repeated row", 60)),
    (9005, generate_text("one id", 55)),
    (9005, generate_text("two texts", 55)),
    (-(2**63), "Größe É́ \x00 日本語のテキスト 🙂 x  y"),
    (2**63 - 1, generate_text("very long", 90_000)),
    (9006, "x" * 150_000),
]


def documents(spark, rows, *conflicting_cols):
    """Create a (doc_id, text) DataFrame with an unorderable map column per conflicting name."""
    docs_df = create_df(spark, "doc_id long, text string", rows)
    return docs_df.withColumns(
        {name: F.create_map(F.lit("own"), F.lit(name)) for name in conflicting_cols}
    )


def with_doc_ids(texts):
    """Return (doc_id, text) rows, using each text's index as its ID."""
    return list(enumerate(texts))


def run_corpus_sql(data_dir, sql):
    """Run DuckDB SQL on the documents in ``data_dir``, with a ``crc32`` UDF, and return the rows."""
    conn = duckdb.connect()
    conn.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return conn.sql(sql).fetchall()
