"""Queries that analyze players across boards and leagues."""

from pyspark.sql import DataFrame, SparkSession

from boardwatch.operators import identity, leagues
from boardwatch.operators.free_agents import highly_rostered
from boardwatch.plans.buzz import BUZZ_ALERTS_SQL, due_alerts
from boardwatch.plans.free_agents import HIGHLY_ROSTERED_SQL, stored_ledger
from boardwatch.plans.rates import COUNTER_RATES_SQL, history_rates
from boardwatch.rules import BuzzRule, FreeAgentRule
from boardwatch.sources.inputs import FEEDS, HISTORY, LISTINGS

BUZZING_FREE_AGENTS_SQL = f"""
WITH pairs AS (
    SELECT f.feed AS league, a.time_fetched AS alert_time, player, trend_feed, adds_per_minute,
           (SELECT max(l.time_fetched) FROM (SELECT DISTINCT feed, time_fetched FROM listings) l
            WHERE l.feed = f.feed AND l.time_fetched <= a.time_fetched) AS listed_at
    FROM ({BUZZ_ALERTS_SQL}) a JOIN feeds f ON f.trend_feed = a.feed
)
SELECT p.*, l.pct_rost, l.agent_type
FROM pairs p
JOIN listings l ON l.feed = league AND l.time_fetched = listed_at AND l.player = p.player
WHERE listed_at >= alert_time - INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY league, alert_time, p.player ORDER BY l.row_pos) = 1
"""


def buzzing_free_agents(
    spark: SparkSession, data_dir: str, rule: BuzzRule = BuzzRule()
) -> DataFrame:
    """Join each trend alert to the leagues that follow its board and have the player available."""
    listings_df = LISTINGS.read(spark, data_dir)
    feeds_df = FEEDS.read(spark, data_dir)
    return leagues.buzzing_free_agents(
        due_alerts(spark, data_dir, rule), listings_df, feeds_df
    )


FREE_AGENT_TREND_LOOKUP_SQL = f"""
SELECT c.feed, c.time_fetched, c.row_pos, c.player, f.trend_feed,
       r.time_fetched AS trend_time, r.buzz_index, r.adds, r.adds_per_minute
FROM ({HIGHLY_ROSTERED_SQL}) c LEFT JOIN feeds f USING (feed)
LEFT JOIN ({COUNTER_RATES_SQL}) r ON r.feed = f.trend_feed AND r.player = c.player
 AND r.time_fetched BETWEEN c.time_fetched - INTERVAL 24 HOURS AND c.time_fetched
QUALIFY row_number() OVER (PARTITION BY c.feed, c.time_fetched, c.row_pos
                           ORDER BY r.time_fetched DESC, r.buzz_index) = 1
"""


def free_agent_trend_lookup(
    spark: SparkSession, data_dir: str, rule: FreeAgentRule = FreeAgentRule()
) -> DataFrame:
    """As-of join highly rostered free agents to their latest row on the league's trend board."""
    candidates_df = highly_rostered(LISTINGS.read(spark, data_dir), rule)
    feeds_df = FEEDS.read(spark, data_dir)
    return leagues.join_latest_trends(
        candidates_df, history_rates(spark, data_dir), feeds_df
    )


ROSTER_SHARE_MOVERS_SQL = """
WITH closing AS (
    SELECT time_fetched::DATE AS date, player,
           (floor(pct_rost * 10 + 0.5)::INT * 0.1)::DECIMAL(20, 2) AS share
    FROM listings WHERE player IS NOT NULL AND pct_rost BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY feed, date, player
                               ORDER BY time_fetched DESC, row_pos) = 1
), medians AS (
    SELECT date, player, count(*) AS leagues, quantile_disc(share, 0.5) AS median_pct
    FROM closing GROUP BY ALL
)
SELECT now.*, (now.median_pct - was.median_pct)::DECIMAL(20, 2) AS gain,
       rank() OVER (PARTITION BY now.date ORDER BY gain DESC) AS daily_rank
FROM medians now JOIN medians was ON was.player = now.player AND was.date = now.date - 7
QUALIFY gain > 0 AND daily_rank <= 10
"""


def roster_share_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten free agents by week-over-week roster share gain across leagues."""
    return leagues.roster_share_movers(LISTINGS.read(spark, data_dir))


def player_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve variant, shared and abbreviated names in boards, listings and ledgers to players."""
    history_df = HISTORY.read(spark, data_dir)
    listings_df = LISTINGS.read(spark, data_dir)
    return identity.resolve_players(
        history_df, listings_df, stored_ledger(spark, data_dir)
    )
