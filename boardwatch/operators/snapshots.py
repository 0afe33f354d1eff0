"""Operations on whole snapshots: the rows that share a feed and a ``time_fetched``.

A normal snapshot is packed into one row, which removes duplicates before the shuffle. Snapshots too
large to pack are detected first. Comparing a feed over time needs only one row per poll.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.arithmetic import array_sum, pct_share
from boardwatch.functions.times import calendar_day
from boardwatch.operators.fingerprints import packed_rows, snapshot_fingerprints
from boardwatch.operators.rates import ROW_KEY, SNAPSHOT
from boardwatch.operators.sequences import (
    merge_runs,
    get_latest_poll,
    build_poll_sequence,
    with_lag_lead,
)
from boardwatch.operators.skew import apply_by_key_size, build_hot_key_filter, lookup

BOARD_COLUMNS = (*ROW_KEY, "player", "team_position", "drops", "adds", "total")


def with_storage_columns(rows: DataFrame) -> DataFrame:
    """Add the history table's ``time_stored`` timestamp and ``fetch_date`` partition column."""
    return rows.withColumns(
        {"time_stored": F.localtimestamp(), "fetch_date": calendar_day()}
    )


def repartition_by_day_range(rows: DataFrame) -> DataFrame:
    """Add ``fetch_date`` and range-partition whole snapshots evenly, with few days per partition.

    A single shuffle serves both grouping by snapshot and a date-partitioned write. Each feed's polls
    for a day are co-located, so their repeated names compress well.
    """
    dated = rows.withColumn("fetch_date", calendar_day())
    return dated.repartitionByRange("fetch_date", "feed", "time_fetched")


def get_latest_snapshot(history: DataFrame) -> DataFrame:
    """Return each feed's current board, excluding players who are no longer on it."""
    return get_latest_poll(history).select(*BOARD_COLUMNS).distinct()


def share_of_total(
    history: DataFrame,
    carry: Sequence[str] = (),
    without: DataFrame | None = None,
    by_day: bool = False,
    largest_snapshot: float = math.inf,
) -> DataFrame:
    """Compute each distinct row's adds as a percentage of all transactions in its snapshot.

    ``carry`` lists additional columns to pass through, and ``without`` lists snapshots to exclude.
    With ``by_day``, the output is partitioned for writing by date. Passing the row count of the
    ``largest_snapshot``, if known, can skip the scan for snapshots too large to pack.
    """
    columns = dict.fromkeys(["player", "adds", "total", *carry])

    def add_totals_by_packing(rows: DataFrame) -> DataFrame:
        rows = rows.select(*ROW_KEY, *columns, F.lit(True).alias("wanted"))
        if without is not None:
            excluded = without.select(*SNAPSHOT, F.lit(False).alias("wanted")).dropna()
            rows = rows.unionByName(excluded, allowMissingColumns=True)
        rows, partition_columns = (
            (repartition_by_day_range(rows), ["fetch_date"]) if by_day else (rows, [])
        )
        return (
            rows.groupBy(*SNAPSHOT, *partition_columns)
            .agg(
                packed_rows(*columns).alias("rows"),
                F.bool_and("wanted").alias("wanted"),
            )
            .filter("wanted")
            .withColumn("transactions", array_sum(F.col("rows.total")).cast("double"))
            .select(*SNAPSHOT, "transactions", F.inline("rows"))
        )

    def add_totals_by_join(rows: DataFrame) -> DataFrame:
        if without is not None:
            rows = lookup(rows, without.select(*SNAPSHOT), SNAPSHOT, "left_anti")
        rows = rows.select(*ROW_KEY, *columns).distinct()
        total = F.sum(F.col("total").cast("decimal(28,0)")).cast("double")
        return lookup(
            rows, rows.groupBy(*SNAPSHOT).agg(total.alias("transactions")), SNAPSHOT
        )

    share = pct_share(F.col("adds"), F.col("transactions")).alias("pct_of_total_adds")
    with_totals = apply_by_key_size(
        history,
        SNAPSHOT,
        ordinary=add_totals_by_packing,
        hot=add_totals_by_join,
        largest=largest_snapshot,
    )
    return with_totals.select(*ROW_KEY, "player", "adds", share, *carry)


def compare_snapshots(
    history: DataFrame,
    compare_columns: Sequence[str] = ("adds",),
    newest_content: bool = False,
    largest_snapshot: float = math.inf,
) -> DataFrame:
    """Flag whether each snapshot is ``unchanged`` from the feed's previous snapshot.

    Only ``compare_columns`` are compared, rank by rank. By default, different names with the same
    adds count as unchanged. With ``newest_content``, each feed's latest snapshot keeps its
    fingerprint in ``content`` for comparison with later polls.
    """
    content = (
        F.col(compare_columns[0])
        if len(compare_columns) == 1
        else F.struct(*compare_columns)
    )
    fingerprints = snapshot_fingerprints(
        history, {"content": content}, largest_snapshot
    )
    lag_columns = {"prev_content": "content", "prev_time_fetched": "time_fetched"}
    lead_columns = {"next_poll": "time_fetched"}
    polls = with_lag_lead(
        fingerprints, ["feed"], ["time_fetched"], lag_columns, lead_columns
    ).select(
        "feed",
        "time_fetched",
        "prev_time_fetched",
        F.col("content").eqNullSafe(F.col("prev_content")).alias("unchanged"),
        F.when(F.isnull("next_poll"), F.col("content")).alias("content"),
    )
    return polls if newest_content else polls.drop("content")


def find_unchanged_snapshots(
    history: DataFrame, compare_columns: Sequence[str] = ("adds",)
) -> DataFrame:
    """Return the feed and fetch time of each unchanged snapshot."""
    return (
        compare_snapshots(history, compare_columns)
        .filter("unchanged")
        .select(*SNAPSHOT)
    )


def changed_snapshots(
    history: DataFrame, compare_columns: Sequence[str] = ("adds",)
) -> DataFrame:
    """Apply change detection to the history, dropping unchanged snapshots and duplicate rows."""
    changed_rows = lookup(
        history,
        find_unchanged_snapshots(history, compare_columns),
        SNAPSHOT,
        "left_anti",
    )
    return changed_rows.select(*BOARD_COLUMNS).distinct()


def stale_feed_spells(history: DataFrame) -> DataFrame:
    """Find the periods in which a board's adds did not change.

    ``hidden_changes`` counts the polls in a period where only other columns changed. Change
    detection discards these polls.
    """
    other_columns = F.struct("player", "team_position", "drops", "total")
    fingerprints = snapshot_fingerprints(
        history, {"adds": F.col("adds"), "others": other_columns}
    )
    lag_columns = {
        "first_time": "time_fetched",
        "prev_adds": "adds",
        "prev_others": "others",
    }
    unchanged_intervals = (
        with_lag_lead(fingerprints, ["feed"], ["time_fetched"], lag_columns)
        .filter(F.col("adds") == F.col("prev_adds"))
        .select(
            "feed",
            "first_time",
            F.col("time_fetched").alias("last_time"),
            F.lit(1).alias("repeats"),
            (F.col("others") != F.col("prev_others"))
            .cast("int")
            .alias("hidden_changes"),
        )
    )
    spells = merge_runs(
        unchanged_intervals,
        keys=["feed"],
        continues=lambda prev: prev("last_time") == F.col("first_time"),
        measures={
            "repeats": F.sum("repeats"),
            "hidden_changes": F.sum("hidden_changes"),
        },
    )
    poll_count = (F.col("repeats") + 1).alias("polls")
    return spells.select(
        "feed", "first_time", "last_time", poll_count, "hidden_changes"
    )


def snapshot_diff(history: DataFrame) -> DataFrame:
    """Return the players who entered, left or changed rank on each board between consecutive polls.

    No per-player window is needed. Each board is packed into one row for comparison, unless any
    board is too large to pack.
    """
    can_pack = build_hot_key_filter(history, SNAPSHOT) is None
    ranks = (
        _compare_ranks_by_board(history) if can_pack else _compare_ranks_by_row(history)
    )
    rank = F.col("buzz_index")
    prev_rank = F.col("prev_buzz_index")
    change_type = (
        F.when(prev_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .otherwise("moved")
    )
    rank_changes = ranks.filter(~rank.eqNullSafe(prev_rank))
    return rank_changes.select(
        "feed", "time_fetched", "player", change_type.alias("change"), rank, prev_rank
    )


def _compare_ranks_by_board(history: DataFrame) -> DataFrame:
    """Build a map from player to best rank for each board, and zip it with the feed's previous map."""

    def is_best_rank(entry: Column, index: Column) -> Column:
        return ~entry["player"].eqNullSafe(F.get("entries", index - 1)["player"])

    def pair_ranks(_player: Column, rank: Column, prev_rank: Column) -> Column:
        return F.struct(rank.alias("buzz_index"), prev_rank.alias("prev_buzz_index"))

    is_ranked = F.isnotnull("player") & F.isnotnull("buzz_index")
    entries = F.sort_array(
        F.collect_list(F.when(is_ranked, F.struct("player", "buzz_index")))
    )
    boards = (
        history.dropna(subset=list(SNAPSHOT))
        .groupBy(*SNAPSHOT)
        .agg(entries.alias("entries"))
        .select(
            *SNAPSHOT,
            F.map_from_entries(F.filter("entries", is_best_rank)).alias("board")
        )
    )
    rank_pairs = F.explode(F.map_zip_with("board", "prev_board", pair_ranks)).alias(
        "player", "places"
    )
    return (
        with_lag_lead(boards, ["feed"], ["time_fetched"], {"prev_board": "board"})
        .select(*SNAPSHOT, rank_pairs)
        .select(*SNAPSHOT, "player", "places.*")
    )


def _compare_ranks_by_row(history: DataFrame) -> DataFrame:
    """Compare ranks by emitting each row as its own poll's current rank and the next poll's previous rank."""

    def build_poll_entry(poll_time: Column, is_current: bool) -> Column:
        return F.struct(poll_time.alias("time_fetched"), F.lit(is_current).alias("new"))

    poll_entries = F.array(
        build_poll_entry(
            F.when(F.col("prev_poll").isNotNull(), F.col("time_fetched")),
            is_current=True,
        ),
        build_poll_entry(F.col("next_poll"), is_current=False),
    )
    rank = F.col("buzz_index")
    return (
        lookup(
            history.filter(F.col("player").isNotNull()),
            build_poll_sequence(history),
            SNAPSHOT,
        )
        .select("feed", "player", "buzz_index", F.inline(poll_entries))
        .filter(F.col("time_fetched").isNotNull())
        .groupBy("feed", "time_fetched", "player")
        .agg(
            F.min(F.when(F.col("new"), rank)).alias("buzz_index"),
            F.min(F.when(~F.col("new"), rank)).alias("prev_buzz_index"),
        )
    )
