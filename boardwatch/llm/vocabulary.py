"""Exact word counts for a corpus."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.arrays import iter_chunk_slices
from boardwatch.llm.documents import sanitize_text

_CHUNK_BYTES = 8 << 20
_MAX_FREQUENT_WORD_BYTES = 64


def word_counts(
    docs: DataFrame, split_words: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Return (word, count) over all texts. ``split_words`` maps Arrow texts to a flat word array."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                counts = pc.value_counts(split_words(batch["text"][chunk]))
                yield pa.record_batch(counts.flatten(), names=["word", "count"])

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_words, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, max_words: int) -> pa.RecordBatch:
    """Collect up to ``max_words`` rows, most frequent first, skipping long words to bound the size.

    ``counts`` is read twice, so it should be materialized.
    """
    short_words = counts.filter(F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    # Derive the cutoff from a histogram of the counts, so tasks sort only the top candidates.
    histogram = short_words.groupBy(
        F.least("count", F.lit(max_words)).alias("level")
    ).count()
    min_count, running_total = 0, 0
    for min_count, num_words in sorted(histogram.collect(), reverse=True):
        if (running_total := running_total + num_words) >= max_words:
            break
    top_words = (
        short_words.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(max_words)
    )
    table = top_words.toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
