"""Group players who tend to buzz in the same alert events, where an event is a feed and date.

Two players are linked if their event sets meet both a minimum intersection size and a minimum
Jaccard similarity. The similarity join is exact, but avoids comparing all pairs within an event:

* Players with identical small event sets are deduplicated to a single representative.
* Prefix filtering: with events ordered by ascending player count, linked players must share an
  event in a short prefix of each one's list (Bayardo et al., "Scaling Up All Pairs Similarity
  Search", 2007). Hot events sort last, so most fall outside the prefixes. The rest are salted.
* Candidate pairs that can still reach the threshold are verified against their full event sets.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.operators.graphs import connected_components
from boardwatch.session import materialize

_ALERT_EVENT_KEYS = ["feed", "date"]

# Only event sets up to this size are collected for deduplication; larger ones are compared as is.
_MAX_SIGNATURE_EVENTS = 1000

# An event with more players than this is a hot key, and is salted into buckets of about this size.
_HOT_EVENT_THRESHOLD = 100


def find_co_buzz_groups(
    alerts: DataFrame, min_shared: int = 2, min_jaccard: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Return each alerted player's group ID (its smallest member), group size and link count."""
    events = materialize(alerts.select("player", *_ALERT_EVENT_KEYS))
    members = materialize(_with_representatives(events))
    representatives = (
        members.filter(F.col("size") >= min_shared)
        .groupBy(F.col("stand_in").alias("player"), "size")
        .agg(F.count("*").alias("twins"))
    )
    edges = materialize(
        _find_similar_pairs(
            events.join(representatives, "player"), min_shared, min_jaccard
        )
    )

    degrees = (
        representatives.select(
            F.col("player").alias("stand_in"), (F.col("twins") - 1).alias("links")
        )
        .union(edges.select("a", "twins_b"))
        .union(edges.select("b", "twins_a"))
        .groupBy("stand_in")
        .agg(F.sum("links").alias("links"))
    )
    components = connected_components(edges).withColumnRenamed("node", "stand_in")
    group_id = F.when(F.col("size") >= min_shared, F.coalesce("component", "stand_in"))
    grouped = members.join(components, "stand_in", "left").withColumn(
        "group_id", group_id.otherwise(F.col("player"))
    )
    group_sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        grouped.join(group_sizes, "group_id")
        .join(degrees, "stand_in", "left")
        .select(
            "player",
            "group_id",
            "group_size",
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )


def _with_representatives(events: DataFrame) -> DataFrame:
    """Return each player's event count and the smallest player with an identical event set."""
    event_counts = events.groupBy("player").agg(F.count("*").alias("size"))
    is_small_set = F.col("size") <= _MAX_SIGNATURE_EVENTS
    signatures = (
        events.join(event_counts.filter(is_small_set), "player")
        .groupBy("player", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_ALERT_EVENT_KEYS))).alias(
                "occasions"
            )
        )
    )
    representatives = signatures.groupBy("occasions").agg(
        F.min("player").alias("stand_in")
    )
    large_set_players = event_counts.filter(~is_small_set).withColumn(
        "stand_in", F.col("player")
    )
    return (
        signatures.join(representatives, "occasions")
        .drop("occasions")
        .unionByName(large_set_players)
    )


def _find_similar_pairs(
    events: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return each linked pair (a, b) once, with the number of players each side represents."""
    numerator, denominator = min_jaccard.as_integer_ratio()

    def meets_thresholds(shared_count: Column) -> Column:
        union_size = F.col("size_a") + F.col("size_b") - shared_count
        return (shared_count >= min_shared) & (
            shared_count * denominator >= union_size * numerator
        )

    def select_join_side(
        df: DataFrame, side: str, columns: list[str], *extra_cols: Column
    ) -> DataFrame:
        renamed = (F.col(column).alias(f"{column}_{side}") for column in columns)
        return df.select(
            *_ALERT_EVENT_KEYS, F.col("player").alias(side), *renamed, *extra_cols
        )

    prefixes = materialize(_select_prefix_events(events, min_shared, min_jaccard))
    # Side a has the smaller set, which raises its minimum overlap and allows a shorter prefix.
    short_prefixes = prefixes.filter(
        F.col("remaining") * (denominator + numerator) >= F.col("size") * 2 * numerator
    )
    side_cols = ["size", "twins", "beyond"]
    num_salts = F.ceil(F.col("crowd") / _HOT_EVENT_THRESHOLD)
    side_a = select_join_side(
        short_prefixes,
        "a",
        side_cols,
        F.pmod(F.hash("player"), num_salts).alias("salt"),
    )
    side_b = select_join_side(
        prefixes,
        "b",
        side_cols,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt"),
    )
    pair_cols = ["a", "b", "size_a", "size_b", "twins_a", "twins_b"]
    shared_upper_bound = F.count("*") + F.min(F.least("beyond_a", "beyond_b"))
    candidates = (
        side_a.join(side_b, [*_ALERT_EVENT_KEYS, "salt"])
        .filter(
            (F.struct("size_a", "a") < F.struct("size_b", "b"))
            & meets_thresholds(F.col("size_a"))
        )
        .groupBy(*pair_cols)
        .agg(shared_upper_bound.alias("possible"))
        .filter(meets_thresholds(F.col("possible")))
    )
    # Count each player's events in hash buckets to avoid skew from players with many events.
    num_buckets = F.ceil(F.col("size_a") / _HOT_EVENT_THRESHOLD)
    event_bucket = F.pmod(F.hash(*_ALERT_EVENT_KEYS), num_buckets)
    events_a = select_join_side(events, "a", ["size"]).withColumn("part", event_bucket)
    return (
        candidates.withColumn("part", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .join(events_a, ["a", "size_a", "part"])
        .join(select_join_side(events, "b", []), ["b", *_ALERT_EVENT_KEYS], "left_semi")
        .groupBy(*pair_cols)
        .count()
        .filter(meets_thresholds(F.col("count")))
        .select("a", "b", "twins_a", "twins_b")
    )


def _select_prefix_events(
    events: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Select each player's least frequent events, leaving fewer ``beyond`` them than a link needs.

    The cutoff is computed from counts per event frequency and date rather than individual events,
    to avoid skew from players with many events. Tied events stay together, which can only
    lengthen a prefix.
    """
    numerator, denominator = min_jaccard.as_integer_ratio()
    event_frequencies = events.groupBy(*_ALERT_EVENT_KEYS).agg(
        F.count("*").alias("crowd")
    )
    # Give each hot event a unique sort key, so that a tie never pulls it into a prefix.
    tie_break = F.when(F.col("crowd") > _HOT_EVENT_THRESHOLD, F.col("feed")).otherwise(
        ""
    )
    sort_key = F.struct("crowd", "date", tie_break)
    ranked = events.join(event_frequencies, _ALERT_EVENT_KEYS).withColumn(
        "step", sort_key
    )
    suffix_window = Window.partitionBy("player").orderBy(F.desc("step"))
    remaining = F.col("remaining")
    prefix_keys = (
        ranked.groupBy("player", "size", "step")
        .count()
        .withColumn("remaining", F.sum("count").over(suffix_window))
        .filter(
            (remaining >= min_shared)
            & (remaining * denominator >= F.col("size") * numerator)
        )
        .select(
            "player", "step", remaining, (remaining - F.col("count")).alias("beyond")
        )
    )
    return ranked.join(prefix_keys, ["player", "step"]).drop("step")
