"""Queries on board snapshots and how they change between polls."""

from pyspark.sql import DataFrame, SparkSession

from boardwatch.jobs import backfill
from boardwatch.operators import snapshots, spells
from boardwatch.session import get_work_folder
from boardwatch.sources.inputs import HISTORY

_BOARD_ROWS_SQL = "SELECT DISTINCT * EXCLUDE (time_stored) FROM trend_snapshots"


def numbered_polls_sql(table: str) -> str:
    """Build SQL for a table's distinct polls, each with its sequence number and next poll time."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY time_fetched) AS poll_no,
           lead(time_fetched) OVER (PARTITION BY feed ORDER BY time_fetched) AS next_poll
    FROM (SELECT DISTINCT feed, time_fetched FROM {table})
    """


LATEST_SNAPSHOT_SQL = f"""
{_BOARD_ROWS_SQL} QUALIFY time_fetched = max(time_fetched) OVER (PARTITION BY feed)
"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the latest stored snapshot for each feed."""
    return snapshots.get_latest_snapshot(HISTORY.read(spark, data_dir))


SHARE_OF_TOTAL_SQL = f"""
SELECT feed, time_fetched, buzz_index, player, adds,
       round_even(adds / nullif(sum(total) OVER (PARTITION BY feed, time_fetched), 0) * 1000, 0)
           / 10 AS pct_of_total_adds
FROM ({_BOARD_ROWS_SQL})
"""


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored row's adds as a percentage of all transactions in its snapshot."""
    return snapshots.share_of_total(HISTORY.read(spark, data_dir))


_COMPARED_SQL = f"""
SELECT feed, time_fetched, lag(time_fetched) OVER polls AS prev_time_fetched,
       adds IS NOT DISTINCT FROM lag(adds) OVER polls AS unchanged,
       rest IS DISTINCT FROM lag(rest) OVER polls AS rest_changed
FROM (
    SELECT feed, time_fetched, list(adds ORDER BY buzz_index) AS adds,
           list((player, team_position, drops, total) ORDER BY buzz_index) AS rest
    FROM ({_BOARD_ROWS_SQL}) GROUP BY ALL
)
WINDOW polls AS (PARTITION BY feed ORDER BY time_fetched)
"""

SNAPSHOT_UNCHANGED_SQL = f"SELECT * EXCLUDE (rest_changed) FROM ({_COMPARED_SQL})"


def snapshot_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots whose adds match the feed's previous snapshot at every rank."""
    return snapshots.compare_snapshots(HISTORY.read(spark, data_dir))


CHANGED_SNAPSHOTS_SQL = f"""
SELECT * FROM ({_BOARD_ROWS_SQL})
SEMI JOIN (SELECT * FROM ({_COMPARED_SQL}) WHERE NOT unchanged) USING (feed, time_fetched)
"""


def changed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out snapshots whose adds are unchanged since the feed's previous poll."""
    return snapshots.changed_snapshots(HISTORY.read(spark, data_dir))


STALE_FEED_SPELLS_SQL = f"""
SELECT feed, min(time_fetched) AS first_time, max(time_fetched) AS last_time, count(*) AS polls,
       count(*) FILTER (unchanged AND rest_changed) AS hidden_changes
FROM (
    SELECT *, count_if(NOT unchanged) OVER (PARTITION BY feed ORDER BY time_fetched) AS spell
    FROM ({_COMPARED_SQL})
)
GROUP BY feed, spell HAVING count(*) > 1
"""


def stale_feed_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's periods of unchanged adds and count discarded changes to other columns."""
    return snapshots.stale_feed_spells(HISTORY.read(spark, data_dir))


_PLACES_SQL = f"""
SELECT feed, player, time_fetched, poll_no, next_poll, min(buzz_index) AS place
FROM trend_snapshots JOIN ({numbered_polls_sql("trend_snapshots")}) USING (feed, time_fetched)
WHERE player IS NOT NULL GROUP BY ALL
"""

SNAPSHOT_DIFF_SQL = f"""
WITH places AS ({_PLACES_SQL})
SELECT feed, time_fetched, player,
       CASE WHEN was.place IS NULL THEN 'entered' WHEN now.place IS NULL THEN 'left'
            ELSE 'moved' END AS change,
       now.place AS buzz_index, was.place AS prev_buzz_index
FROM (SELECT * FROM places WHERE poll_no > 1) now FULL JOIN (
    SELECT feed, player, next_poll AS time_fetched, place FROM places WHERE next_poll IS NOT NULL
) was USING (feed, time_fetched, player)
WHERE now.place IS DISTINCT FROM was.place
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of players who entered, left or changed rank between consecutive polls."""
    return snapshots.snapshot_diff(HISTORY.read(spark, data_dir))


TOP_TEN_SPELLS_SQL = f"""
SELECT feed, player, min(time_fetched) AS first_time, max(time_fetched) AS last_time,
       count(*) AS polls, min(place) AS best_buzz_index, last(next_poll ORDER BY poll_no) AS left_at
FROM (
    SELECT *, poll_no - row_number() OVER (PARTITION BY feed, player ORDER BY poll_no) AS spell
    FROM ({_PLACES_SQL}) WHERE place <= 10
)
GROUP BY feed, player, spell
"""


def top_ten_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive polls in which a player ranks in a board's top ten."""
    return spells.find_top_rank_spells(HISTORY.read(spark, data_dir))


PLAYER_TEAM_HISTORY_SQL = """
WITH sightings AS (
    SELECT feed, player, time_fetched, arg_min(team_position, buzz_index) AS team_position
    FROM trend_snapshots WHERE player IS NOT NULL AND trend_snapshots.team_position IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, team_position IS DISTINCT FROM
              lag(team_position) OVER (PARTITION BY feed, player ORDER BY time_fetched) AS moved
    FROM sightings
), versions AS (
    SELECT *, count_if(moved) OVER (PARTITION BY feed, player ORDER BY time_fetched) AS nth
    FROM marked
)
SELECT feed, player, nth::BIGINT AS version, team_position, min(time_fetched) AS valid_from,
       lead(valid_from) OVER (PARTITION BY feed, player ORDER BY nth) AS valid_to,
       count(*) AS observations
FROM versions GROUP BY feed, player, nth, team_position
"""


def player_team_history(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of each player's team and positions, and read it back."""
    versions = spells.build_team_history(HISTORY.read(spark, data_dir))
    return backfill.publish(versions, get_work_folder(spark, "team-history", tables))
