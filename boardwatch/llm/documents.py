"""Helpers for reading document text and adding result columns without name collisions."""

import uuid
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.arrays import CHUNK_BYTES, iter_chunk_slices


def sanitize_text(column: str = "text") -> Column:
    """Return the text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the sanitized text column as an Arrow UDF, in size-limited chunks.

    ``func`` must return one result per input text.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts, max_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text(column))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def left_join_results(
    docs: DataFrame, results: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join ``results`` onto ``docs``.

    ``join_keys`` maps each key column of ``results`` to the matching expression over ``docs``.
    """
    temp_names = {name: temp_column_name() for name in join_keys}
    keyed_docs = docs.withColumns(
        {temp_names[name]: expr for name, expr in join_keys.items()}
    )
    keyed_docs = keyed_docs.drop(
        *(name for name in results.columns if name not in join_keys)
    )
    joined = keyed_docs.join(
        results.withColumnsRenamed(temp_names), list(temp_names.values()), "left"
    )
    return joined.drop(*temp_names.values())
