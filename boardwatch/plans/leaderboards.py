"""Queries that rank players by day or week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.operators import leaderboards, momentum
from boardwatch.operators.leaderboards import PEAK_RATE_COLUMN, DEFAULT_TOP_N
from boardwatch.plans.rates import COUNTED_ROWS_SQL, COUNTER_RATES_SQL, history_rates
from boardwatch.sources.inputs import HISTORY


def _ranked_sql(peaks_sql: str, metric_col: str) -> str:
    return f"""
    SELECT *, rank() OVER (PARTITION BY feed, date ORDER BY {metric_col} DESC NULLS LAST) AS daily_rank
    FROM ({peaks_sql})
    """


DAILY_MAX_ADDS_SQL = """
SELECT feed, time_fetched::DATE AS date, player, max(adds) AS max_adds
FROM trend_snapshots GROUP BY ALL
"""
_COUNTED_DAYS_SQL = f"""
SELECT * FROM ({DAILY_MAX_ADDS_SQL}) WHERE player IS NOT NULL AND max_adds IS NOT NULL
"""


def daily_max_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's maximum add count per feed and day."""
    return leaderboards.daily_max_adds(HISTORY.read(spark, data_dir))


DAILY_MAX_RATE_SQL = f"""
SELECT feed, time_fetched::DATE AS date, player, max(adds_per_minute) AS {PEAK_RATE_COLUMN}
FROM ({COUNTER_RATES_SQL}) GROUP BY ALL
"""


def daily_max_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's maximum adds per minute per feed and day."""
    return leaderboards.daily_max_rate(history_rates(spark, data_dir))


DAILY_RANK_SQL = _ranked_sql(DAILY_MAX_ADDS_SQL, "max_adds")


def daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by adds per feed and day, with no top-N limit."""
    return leaderboards.with_skew_aware_rank(
        daily_max_adds(spark, data_dir), "max_adds"
    )


TOP_DAILY_ADDS_SQL = f"{DAILY_RANK_SQL} QUALIFY daily_rank <= 10"


def top_daily_adds(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each feed's daily leaderboard by add count, including ties, latest day first."""
    leaders_df = leaderboards.top_daily_adds(HISTORY.read(spark, data_dir), places)
    return leaders_df.orderBy("feed", F.desc("date"), F.desc("max_adds"), "player")


_FOLDED_PEAKS_SQL = """
SELECT feed, time_fetched::DATE AS date, min(player) AS player, max(adds) AS max_adds
FROM trend_snapshots GROUP BY feed, date, lower(strip_accents(trend_snapshots.player))
"""
TOP_DAILY_ADDS_COLLATED_SQL = f"""
{_ranked_sql(_FOLDED_PEAKS_SQL, "max_adds")} QUALIFY daily_rank <= 10
"""


def top_daily_adds_collated(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the daily leaderboard by adds using case- and accent-insensitive name matching."""
    return leaderboards.top_daily_adds_collated(HISTORY.read(spark, data_dir), places)


DAILY_RATE_LEADERS_SQL = (
    f"{_ranked_sql(DAILY_MAX_RATE_SQL, PEAK_RATE_COLUMN)} QUALIFY daily_rank <= 10"
)


def daily_rate_leaders(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each feed's daily leaders by peak rate, including ties, one row per leader."""
    return leaderboards.top_with_ties(
        daily_max_rate(spark, data_dir), PEAK_RATE_COLUMN, places
    )


PEAK_TIMES_SQL = f"""
SELECT feed, player, time_fetched, {PEAK_RATE_COLUMN}, peak_days
FROM (SELECT feed, player, time_fetched, adds_per_minute AS {PEAK_RATE_COLUMN} FROM ({COUNTER_RATES_SQL}))
JOIN (SELECT feed, player, {PEAK_RATE_COLUMN}, count(*) AS peak_days
      FROM ({DAILY_MAX_RATE_SQL}) GROUP BY ALL)
    USING (feed, player, {PEAK_RATE_COLUMN})
"""


def peak_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamps matching a player's daily peak rates, with the day count for each peak."""
    return leaderboards.peak_times(history_rates(spark, data_dir))


TOP_DAILY_RATE_SQL = f"""
SELECT p.feed, p.date, p.player, r.time_fetched, p.{PEAK_RATE_COLUMN}, p.daily_rank
FROM ({DAILY_RATE_LEADERS_SQL}) p JOIN ({COUNTER_RATES_SQL}) r
  ON r.feed = p.feed AND r.player = p.player AND r.adds_per_minute = p.{PEAK_RATE_COLUMN}
"""


def top_daily_rate(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each feed's daily leaders by peak rate, with timestamps of that rate on any day."""
    leaders_df = leaderboards.top_daily_rate(history_rates(spark, data_dir), places)
    return leaders_df.orderBy(
        "feed", F.desc(PEAK_RATE_COLUMN), "player", "date", "time_fetched"
    )


TOP_DAILY_RATE_SAME_DAY_SQL = (
    f"{TOP_DAILY_RATE_SQL} WHERE r.time_fetched::DATE = p.date"
)


def top_daily_rate_same_day(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each feed's daily leaders by peak rate, with their peak timestamps for that day."""
    return leaderboards.top_daily_rate_same_day(history_rates(spark, data_dir), places)


LEADERBOARD_STREAKS_SQL = f"""
SELECT feed, player, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       min(daily_rank) AS best_rank, sum(max_adds)::BIGINT AS total_adds
FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY feed, player ORDER BY date))::INT AS streak
    FROM ({TOP_DAILY_ADDS_SQL}) WHERE player IS NOT NULL AND max_adds IS NOT NULL
)
GROUP BY feed, player, streak HAVING count(*) >= 2
"""


def leaderboard_streaks(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Find streaks of two or more consecutive days on the daily leaderboard."""
    leaders_df = leaderboards.top_daily_adds(HISTORY.read(spark, data_dir), places)
    return leaderboards.leaderboard_streaks(leaders_df)


WEEKLY_LEADERS_SQL = f"""
WITH weeks AS (
    SELECT feed, date_trunc('week', date)::DATE AS week_start, player,
           sum(max_adds)::BIGINT AS weekly_adds, count(*) AS days
    FROM ({_COUNTED_DAYS_SQL}) GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feed, week_start ORDER BY weekly_adds DESC) AS weekly_rank
    FROM weeks
)
SELECT r.*, p.weekly_rank AS prev_rank
FROM ranked r LEFT JOIN ranked p
  ON p.feed = r.feed AND p.player = r.player AND p.week_start = r.week_start - 7
WHERE r.weekly_rank <= 10
"""


def weekly_leaders(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each feed's weekly leaders by adds, with their rank in the previous week."""
    return leaderboards.weekly_leaders(HISTORY.read(spark, data_dir), places)


CROSS_FEED_LEADERS_SQL = f"""
SELECT *, rank() OVER (PARTITION BY date ORDER BY total_adds DESC) AS daily_rank
FROM (
    SELECT date, player, sum(max_adds)::BIGINT AS total_adds, count(*) AS feed_count,
           first(feed ORDER BY max_adds DESC, feed) AS top_feed
    FROM ({_COUNTED_DAYS_SQL}) GROUP BY ALL
)
QUALIFY daily_rank <= 10
"""


def cross_feed_leaders(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return one daily leaderboard across all feeds, with each leader's top feed by adds."""
    return leaderboards.cross_feed_leaders(HISTORY.read(spark, data_dir), places)


TEAM_POSITION_ADDS_SQL = f"""
WITH peaks AS (
    SELECT time_fetched::DATE AS date, adds, team_position,
           nullif(strpos(team_position, ' - '), 0) AS cut
    FROM ({COUNTED_ROWS_SQL})
    QUALIFY row_number() OVER (PARTITION BY feed, date, player
                               ORDER BY adds DESC, time_fetched DESC, buzz_index) = 1
), teams AS (
    SELECT date, adds, if(len(listed) > 0, left(team_position, cut - 1), 'unknown') AS team,
           if(len(listed) > 0, list_distinct(listed), ['unknown']) AS positions
    FROM (
        SELECT *, [p FOR p IN split(substr(team_position, cut + 3), ',') IF p <> ''] AS listed
        FROM peaks
    )
), positions AS (
    SELECT date, adds, team, unnest(positions) AS position FROM teams
)
SELECT date, level, team, position, count(*) AS peaks, sum(adds)::BIGINT AS total_adds
FROM (
    SELECT date, adds, 'team_position' AS level, team, position FROM positions
    UNION ALL SELECT date, adds, 'position', NULL, position FROM positions
    UNION ALL SELECT date, adds, 'team', team, NULL FROM teams
    UNION ALL SELECT date, adds, 'all', NULL, NULL FROM teams
)
GROUP BY ALL
"""


def team_position_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily adds across all feeds by team, by position, by both and in total."""
    return leaderboards.team_position_adds(HISTORY.read(spark, data_dir))


UNUSUAL_ADD_DAYS_SQL = f"""
SELECT d.feed, d.player, d.date, d.max_adds, count(*) AS baseline_days,
       avg(b.max_adds) AS baseline_mean, stddev_samp(b.max_adds) AS baseline_sd,
       (d.max_adds - baseline_mean) / baseline_sd AS z_score
FROM ({_COUNTED_DAYS_SQL}) d JOIN ({_COUNTED_DAYS_SQL}) b
  ON b.feed = d.feed AND b.player = d.player AND b.date BETWEEN d.date - 14 AND d.date - 1
GROUP BY d.feed, d.player, d.date, d.max_adds
HAVING baseline_days >= 3 AND min(b.max_adds) < max(b.max_adds) AND round(z_score, 6) >= 3
"""


def unusual_add_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in daily adds against a player's rolling baseline, even in low-volume feeds."""
    return momentum.unusual_add_days(HISTORY.read(spark, data_dir))
