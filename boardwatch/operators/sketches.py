"""Approximate aggregations using bounded-size, mergeable sketches that are unaffected by skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day

# 2^13 registers estimate a distinct count with a standard error of about 1.2 percent.
_HLL_PRECISION = 13
_SKETCH_GROUPS = 256


def estimate_rate_quantiles(
    rates: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    top_n: int = 10,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate rate percentiles for each feed's ``top_n`` ranks, with a rank error of 1 / accuracy."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        rates.filter(F.col("buzz_index") <= top_n)
        .groupBy("feed")
        .agg(
            F.count("adds_per_minute").alias("observations"),
            F.percentile_approx("adds_per_minute", fractions, accuracy).alias("rate"),
        )
        .withColumn("percentile", F.lit(list(percentiles)).cast("array<long>"))
        .select("feed", "observations", F.inline(F.arrays_zip("percentile", "rate")))
        .select("feed", "percentile", "observations", "rate")
    )


def build_daily_reach_sketches(listings: DataFrame) -> DataFrame:
    """Build a daily HyperLogLog sketch of the leagues that list each player."""
    return (
        listings.filter(F.col("player").isNotNull())
        .groupBy("player", calendar_day().alias("date"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("feed"), _HLL_PRECISION).alias("league_sketch")
        )
    )


def reach(sketches: DataFrame, period: Column) -> DataFrame:
    """Count the ``days`` listed and estimate the distinct ``leagues`` per player and date ``period``."""
    return sketches.groupBy("player", period).agg(
        F.count_distinct("date").alias("days"),
        F.hll_sketch_estimate(F.hll_union_agg("league_sketch")).alias("leagues"),
    )


def estimate_frequent_leaders(
    history: DataFrame, support: float = 0.005, error: float = 0.001, top_n: int = 10
) -> DataFrame:
    """Find the players who account for at least a ``support`` share of rows in the ``top_n`` ranks.

    No player below ``support - error`` is returned, and counts are off by less than ``error`` times
    the total row count. Frequent-items sketches are merged in two stages, so no task receives a
    sketch from every partition.
    """
    cutoff = support - error / 2
    # An n-item sketch has an error of at most 3.5 / n of the rows; size it to stay under error / 2.
    max_items_tracked = math.ceil(8 / error)
    max_results = math.ceil(1 / (support - error))
    top_items = F.call_function(
        "approx_top_k_estimate",
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ),
        F.lit(max_results),
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("player"), F.lit(max_items_tracked)
    )
    return (
        history.filter(F.col("player").isNotNull() & (F.col("buzz_index") <= top_n))
        .groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant: on empty input, combining fails on a global aggregate's one empty group.
        .groupBy(F.lit("all"))
        .agg(top_items.alias("top"), F.sum("rows").alias("total_places"))
        .select(F.inline("top").alias("player", "places"), "total_places")
        .filter(F.col("places") >= cutoff * F.col("total_places"))
    )
