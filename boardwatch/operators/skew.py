"""Mitigate data skew so that one feed, player or set of duplicates does not overload a task.

Size estimates only choose between exact strategies. The chosen strategy always processes all of
its rows, so an inaccurate estimate cannot change a result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.session import materialize, overriding, set_defaults

# A key with more than MAX_KEY_ROWS rows is hot. At most MAX_HOT_KEYS of the largest are collected
# to the driver. If that limit is reached, every key is treated as hot.
MAX_KEY_ROWS = 200_000
MAX_HOT_KEYS = 10_000
_HITS_AT_THE_LIMIT = 400

# A known upper bound on the rows in any feed, series or snapshot, used to skip hot-key scans.
LARGEST_KEY_SETTING = "spark.boardwatch.largestKeyRows"

MAX_BROADCAST_BYTES = 64 * 1024**2
_BYTES_AROUND_A_ROW = 48

# A 4 MB bitmap. With three million keys, the false positive rate is about 10 percent.
FILTER_BITS = 2**25


def _estimate_hot_key_sizes(
    rows: DataFrame, key: Column, max_rows: int
) -> dict[int, int]:
    """Estimate the row count of each key that exceeds ``max_rows``, to within about five percent.

    Uses a sample because an exact count would shuffle one row per key and file, which can be nearly
    the whole table.
    """
    if float(rows.sparkSession.conf.get(LARGEST_KEY_SETTING, "inf")) <= max_rows:
        return {}
    fraction = min(1.0, _HITS_AT_THE_LIMIT / max_rows)
    size = (F.count("*") / fraction).cast("long").alias("size")
    sizes = (
        rows.sample(fraction, seed=0)
        .groupBy(key)
        .agg(size)
        .filter(F.col("size") > max_rows)
    )
    return dict(sizes.orderBy(F.desc("size")).take(MAX_HOT_KEYS))


def estimate_max_key_sizes(
    rows: DataFrame, *groupings: Sequence[Column | str]
) -> list[float]:
    """Estimate the row count of the largest key for each of ``groupings`` in a single scan."""
    fraction = min(1.0, _HITS_AT_THE_LIMIT / MAX_KEY_ROWS)
    hashes = F.array(*(F.xxhash64(*keys) for keys in groupings))
    sampled_keys = rows.sample(fraction, seed=0).select(
        F.posexplode(hashes).alias("nth", "key")
    )
    max_counts = dict(
        sampled_keys.groupBy("nth", "key").count().groupBy("nth").max("count").collect()
    )
    return [max_counts.get(index, 0) / fraction for index in range(len(groupings))]


def build_hot_key_filter(
    rows: DataFrame,
    keys: Sequence[str],
    max_rows: int | None = None,
    largest: float = math.inf,
) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    Scans the keys once, unless ``largest``, the known row count of the largest key, is within the limit.
    """
    key = F.xxhash64(*keys)
    max_rows = max_rows or MAX_KEY_ROWS
    sizes = _estimate_hot_key_sizes(rows, key, max_rows) if largest > max_rows else {}
    if len(sizes) == MAX_HOT_KEYS:
        return F.lit(True)
    return key.isin(*sizes) if sizes else None


@contextmanager
def sized_keys(rows: DataFrame, keys: Sequence[str]) -> Iterator[Column | bool]:
    """Yield a hot-key predicate for a short block that builds queries on these ``rows`` and ``keys``.

    If there are no hot keys, yield False and skip further hot-key scans within the block.
    """
    is_hot = build_hot_key_filter(rows, keys)
    if is_hot is not None:
        yield is_hot
        return
    set_defaults(rows.sparkSession, {LARGEST_KEY_SETTING: "inf"})
    with overriding(rows.sparkSession, LARGEST_KEY_SETTING, MAX_KEY_ROWS):
        yield False


def apply_by_key_size(
    rows: DataFrame,
    keys: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
    max_rows: int | None = None,
    largest: float = math.inf,
) -> DataFrame:
    """Apply ``hot`` to hot keys and ``ordinary``, which may process a key in one task, to the rest."""
    is_hot = build_hot_key_filter(rows, keys, max_rows, largest)
    if is_hot is None:
        return ordinary(rows)
    return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))


def get_salt_count(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts for each row's key: a power of two for hot keys, otherwise 1."""
    key = F.xxhash64(*keys)
    keys_by_salt_count = defaultdict(list)
    sizes = _estimate_hot_key_sizes(rows, key, MAX_KEY_ROWS)
    for hot_key, size in sizes.items():
        keys_by_salt_count[2 ** (size // MAX_KEY_ROWS).bit_length()].append(hot_key)
    cases = (
        F.when(key.isin(hot_keys), salt_count)
        for salt_count, hot_keys in keys_by_salt_count.items()
    )
    return F.coalesce(
        *cases, F.lit(min(keys_by_salt_count) if len(sizes) == MAX_HOT_KEYS else 1)
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large set of ``rows`` to a lookup ``table`` with few rows per key, such as an aggregate.

    Spark only knows an aggregate's size after running it, by which time it has also shuffled
    ``rows``. The table is therefore materialized and measured first, and broadcast if it fits.
    Otherwise only its rows for the hottest keys are broadcast. Every other key holds under 0.01
    percent of the rows and uses a shuffle join.
    """
    table, keys = materialize(table), list(keys)
    if _fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    hot_key_sizes = _estimate_hot_key_sizes(rows, F.xxhash64(*keys), MAX_KEY_ROWS)
    if not hot_key_sizes:
        return rows.join(table, keys, how)
    is_hot = F.xxhash64(*keys).isin(*hot_key_sizes)
    hot_lookup = table.filter(is_hot)
    if _fits_broadcast(hot_lookup):
        hot_lookup = F.broadcast(hot_lookup)
    non_hot_joined = rows.filter(~is_hot).join(table, keys, how)
    return non_hot_joined.unionByName(rows.filter(is_hot).join(hot_lookup, keys, how))


def null_safe_semi_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose keys occur in ``others``, using null-safe equality."""
    join_key = F.struct(*keys).alias("_key")
    distinct_keys = others.select(join_key).distinct()
    return lookup(
        rows.select("*", join_key), distinct_keys, ["_key"], "left_semi"
    ).drop("_key")


def prefilter_by_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``rows`` whose keys occur in ``others``, plus some false positives.

    Reduces the large side before an exact join without shuffling it. Each key in ``others`` sets one
    bit in a fixed-size broadcast Bloom filter. The keys must have the same types on both sides.
    """
    bit_index = F.pmod(F.hash(*keys), FILTER_BITS)
    word_index = F.shiftright(bit_index, 6).alias("_word")
    bit_offset = bit_index % 64
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    bitmap = others.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed = rows.select("*", word_index).join(F.broadcast(bitmap), "_word")
    return probed.filter(F.getbit("_bits", bit_offset) == 1).select(*rows.columns)


def drop_sparse_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide ``rows`` on a non-null ``key``, shuffling only the rows with duplicate keys.

    Falls back to a full shuffle if there are too many duplicate keys to broadcast, or if there are
    fewer input files than cores, in which case the shuffle improves parallelism.
    """
    if len(rows.inputFiles()) >= rows.sparkSession.sparkContext.defaultParallelism:
        duplicate_keys = materialize(
            rows.groupBy(key).count().filter("count > 1").select(key)
        )
        if _fits_broadcast(duplicate_keys):
            unique_rows = rows.join(F.broadcast(duplicate_keys), key, "left_anti")
            duplicate_rows = rows.join(F.broadcast(duplicate_keys), key, "left_semi")
            return unique_rows.union(duplicate_rows.dropDuplicates([key])).select(
                *rows.columns
            )
    return rows.dropDuplicates([key])


def _fits_broadcast(table: DataFrame) -> bool:
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_AROUND_A_ROW
    [(total_bytes,)] = table.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES
