"""Recover late-arriving trend pages that the poll job rejected because a newer snapshot existed.

These pages no longer trigger alerts, but they fill gaps in the history, making its rates and
leaderboards more accurate. The output table can be streamed into ``incremental.RepairedRates``
like any other late-arriving data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.times import nearest_second
from boardwatch.operators import intake, trend_pages
from boardwatch.operators.rates import OBSERVATION, SNAPSHOT
from boardwatch.operators.sequences import with_preceding_aggregate
from boardwatch.operators.skew import lookup
from boardwatch.operators.snapshots import (
    find_unchanged_snapshots,
    with_storage_columns,
)
from boardwatch.session import materialize
from boardwatch.sources import schemas
from boardwatch.sources.html_tables import with_tables
from boardwatch.sources.tables import AppendTable


def recover_late_pages(pages: DataFrame, history: DataFrame, path: str) -> DataFrame:
    """Append snapshots missing from ``history`` to the table at ``path`` and return the table.

    A valid page is recovered if it is the first capture in its second, its feed has a later
    snapshot but none at that second, and its adds differ from the previous poll's. Reruns are
    idempotent.
    """
    table = AppendTable(pages.sparkSession, path, schemas.HISTORY, "fetch_date")
    existing_rows = history.select(*OBSERVATION).unionByName(
        table.read().select(*OBSERVATION)
    )
    timestamped_pages = pages.withColumn("poll_time", nearest_second("time_fetched"))
    gaps = materialize(_gaps(timestamped_pages, existing_rows))

    late_pages = lookup(
        timestamped_pages, gaps, ["feed", "poll_time"], "left_semi"
    ).select(*pages.columns)
    boards = trend_pages.boards(with_tables(late_pages))
    first_captures = boards.withColumn("first", intake.is_first_capture()).filter(
        "first"
    )
    late_rows = materialize(trend_pages.parse_snapshot_rows(first_captures))

    previous_keys = gaps.select(
        "feed", F.col("stored_before").alias("time_fetched")
    ).distinct()
    previous_rows = lookup(existing_rows, previous_keys, SNAPSHOT, "left_semi")
    unchanged = find_unchanged_snapshots(
        previous_rows.unionByName(late_rows.select(*OBSERVATION))
    )
    table.write(
        with_storage_columns(late_rows.join(unchanged, list(SNAPSHOT), "left_anti"))
    )
    return table.read()


def _gaps(pages: DataFrame, history: DataFrame) -> DataFrame:
    """Find poll times missing from ``history`` that precede their feed's latest snapshot.

    ``stored_before`` holds the time of the feed's previous stored poll.
    """
    poll_times = history.select("feed", F.col("time_fetched").alias("poll_time"))
    stored_polls = materialize(poll_times.distinct())
    latest_polls = stored_polls.groupBy("feed").agg(F.max("poll_time").alias("newest"))
    missing_polls = (
        lookup(pages.select(*stored_polls.columns), latest_polls, ["feed"])
        .filter(F.col("poll_time") < F.col("newest"))
        .distinct()
        .join(stored_polls, stored_polls.columns, "left_anti")
    )
    is_stored = F.col("newest").isNull()
    polls = stored_polls.unionByName(missing_polls, allowMissingColumns=True)
    stored_time = F.when(is_stored, F.col("poll_time"))
    polls_with_previous = with_preceding_aggregate(
        polls, ["feed"], "poll_time", "stored_before", F.max, stored_time
    )
    return polls_with_previous.filter(~is_stored).drop("newest")
