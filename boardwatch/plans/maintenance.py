"""Queries that check data quality or build and maintain derived tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import timestamp_literal
from boardwatch.jobs import backfill, incremental
from boardwatch.jobs.retention import Retention
from boardwatch.operators import quality
from boardwatch.operators.rates import ROW_KEY
from boardwatch.plans.rates import COUNTER_RATES_SQL
from boardwatch.plans.snapshots import CHANGED_SNAPSHOTS_SQL
from boardwatch.session import get_work_folder
from boardwatch.sources.inputs import (
    FEEDS,
    HISTORY,
    LISTING_PAGES,
    LISTINGS,
    TREND_PAGES,
)
from boardwatch.streaming.replay import split_into_loads

# Default build time of the rate table, before late-arriving rows are applied.
RATES_BUILT_AT = datetime(2024, 1, 15)

# Default retention cutoff. All rows fetched at or after it stay in the live history.
RETENTION_CUTOFF = datetime(2024, 1, 9)


def _rates_over_sql(source_sql: str) -> str:
    return f"WITH chosen AS ({source_sql}) {COUNTER_RATES_SQL.replace('trend_snapshots', 'chosen')}"


HISTORY_QUALITY_SQL = """
WITH distinct_rows AS (
    SELECT *, count(*) AS copies FROM trend_snapshots GROUP BY ALL
), snapshots AS (
    SELECT feed, time_fetched, count(*) AS distinct_rows, sum(copies - 1) AS repeated_rows,
           count(*) - count(player) AS null_players,
           count(*) FILTER (adds IS NULL OR drops IS NULL OR total IS NULL) AS null_counts,
           count(*) FILTER (total < adds + drops) AS bad_totals,
           count(*) FILTER (time_stored > time_fetched + INTERVAL 1 HOUR) AS late_rows,
           1 AS snapshots,
           list(buzz_index ORDER BY buzz_index) <> range(1, count(*) + 1) AS gapped_snapshots,
           count(DISTINCT player) < count(player) AS namesake_snapshots
    FROM distinct_rows GROUP BY feed, time_fetched
)
SELECT feed, time_fetched::DATE AS date, sum(COLUMNS(* EXCLUDE (feed, time_fetched)))::BIGINT
FROM snapshots GROUP BY feed, date
"""


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of duplicates, nulls, invalid totals, gaps and late-arriving rows."""
    return quality.history_quality(HISTORY.read(spark, data_dir))


MISSED_POLLS_SQL = """
WITH polls AS (
    SELECT feed, time_fetched FROM trend_snapshots UNION SELECT feed, time_fetched FROM trend_pages
    UNION SELECT feed, time_fetched FROM listings UNION SELECT feed, time_fetched FROM listing_pages
), days AS (
    SELECT feed, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS midnight
    FROM (
        SELECT feed, min(time_fetched)::DATE AS first_day, max(time_fetched)::DATE AS last_day
        FROM polls GROUP BY feed
    )
), due AS (
    SELECT DISTINCT feed, midnight + to_minutes(entry) AS due_time
    FROM days JOIN (SELECT feed, unnest(poll_minutes) AS entry FROM feeds) USING (feed)
    WHERE entry BETWEEN 0 AND 1439
)
SELECT due.*, earlier.time_fetched AS prev_poll, later.time_fetched AS next_poll
FROM due
ASOF JOIN polls earlier ON earlier.feed = due.feed AND due_time > earlier.time_fetched
ASOF JOIN polls later ON later.feed = due.feed AND due_time <= later.time_fetched
WHERE later.time_fetched >= due_time + INTERVAL 5 MINUTES
"""


def missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's scheduled polls that never ran. A malformed page still counts as a poll."""
    tables = (HISTORY, TREND_PAGES, LISTINGS, LISTING_PAGES)
    poll_dfs = (table.read(spark, data_dir) for table in tables)
    return quality.missed_polls(FEEDS.read(spark, data_dir), *poll_dfs)


HISTORY_REBUILD_SQL = f"""
SELECT kept.*, prev_time_fetched, adds_per_minute, time_fetched::DATE AS fetch_date
FROM ({CHANGED_SNAPSHOTS_SQL}) kept
JOIN ({_rates_over_sql(CHANGED_SNAPSHOTS_SQL)}) USING (feed, time_fetched, buzz_index)
"""


def history_rebuild(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Rewrite the history by day without duplicates or unchanged snapshots, and read it back."""
    path = get_work_folder(spark, "history-rebuild", tables)
    return backfill.rebuild_history(HISTORY.read(spark, data_dir), path)


HISTORY_RETENTION_SQL = f"""
SELECT feed, time_fetched, buzz_index, if(reason IS NULL, 'archive', 'live') AS store, reason,
       player, team_position, drops, adds, total, time_stored
FROM (
    SELECT *, CASE
        WHEN time_fetched >= '{RETENTION_CUTOFF}' THEN 'recent'
        WHEN time_fetched = max(time_fetched) OVER (PARTITION BY feed) THEN 'newest_snapshot'
        WHEN row_number() OVER (PARTITION BY feed, player, time_fetched < '{RETENTION_CUTOFF}'
                                ORDER BY time_fetched DESC, buzz_index DESC) = 1
        THEN 'last_observation' END AS reason
    FROM (SELECT DISTINCT * FROM trend_snapshots)
)
"""


def history_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = RETENTION_CUTOFF,
    tables: str | None = None,
) -> DataFrame:
    """Archive old rows that no later poll needs, then read back the live and archived rows."""
    retention = Retention(spark, get_work_folder(spark, "retention", tables))
    retention.run(HISTORY.read(spark, data_dir), cutoff)
    return retention.read()


LAST_OBSERVATION_UPSERT_SQL = """
SELECT feed, player, time_fetched, buzz_index, team_position, adds FROM trend_snapshots
QUALIFY row_number() OVER (PARTITION BY feed, player
                           ORDER BY time_fetched DESC, buzz_index DESC) = 1
"""


def last_observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each player's latest row batch by batch, in ingestion order."""
    job = incremental.LastObservations(
        spark, get_work_folder(spark, "last-observations")
    )
    for batch_id, batch_df in enumerate(
        split_into_loads(HISTORY.read(spark, data_dir), "time_stored")
    ):
        job.apply(batch_df, batch_id)
    return job.table.read()


DAILY_PEAKS_MERGE_SQL = """
SELECT feed, time_fetched::DATE AS date, player, max(adds) AS max_adds, max(drops) AS max_drops,
       min(buzz_index) AS best_buzz_index,
       min(time_fetched) AS first_seen, max(time_fetched) AS last_seen
FROM trend_snapshots GROUP BY ALL
"""


def daily_peaks_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the history, including late-arriving rows, into daily player summaries."""
    job = incremental.DailySummaries(spark, get_work_folder(spark, "daily-summaries"))
    for batch_id, batch_df in enumerate(
        split_into_loads(HISTORY.read(spark, data_dir), "time_stored")
    ):
        job.apply(batch_df, batch_id)
    return job.table.read()


LATE_ROWS_REPAIR_SQL = f"""
SELECT feed, time_fetched, buzz_index, if(was.feed IS NULL, 'insert', 'update') AS action,
       now.player, now.prev_adds, now.prev_time_fetched, now.adds_per_minute,
       was.adds_per_minute AS old_adds_per_minute
FROM ({COUNTER_RATES_SQL}) now LEFT JOIN (
    {_rates_over_sql(f"SELECT * FROM trend_snapshots WHERE time_stored < '{RATES_BUILT_AT}'")}
) was USING (feed, time_fetched, buzz_index)
WHERE was.feed IS NULL OR now.prev_adds IS DISTINCT FROM was.prev_adds
   OR now.prev_time_fetched IS DISTINCT FROM was.prev_time_fetched
"""


def late_rows_repair(
    spark: SparkSession, data_dir: str, as_of: datetime = RATES_BUILT_AT
) -> DataFrame:
    """Build the rate table at ``as_of``, apply later arrivals and return the inserts and updates."""
    history_df = HISTORY.read(spark, data_dir)
    is_initial_load = F.col("time_stored") < timestamp_literal(as_of)
    job = incremental.RepairedRates(spark, get_work_folder(spark, "rate-repair"))
    job.create(history_df.filter(is_initial_load))
    job.apply(history_df.filter(~is_initial_load), batch=0)
    rate_cols = (
        "prev_adds",
        "prev_time_fetched",
        "adds_per_minute",
        "old_adds_per_minute",
    )
    return job.changes.read().select(*ROW_KEY, "action", "player", *rate_cols)
