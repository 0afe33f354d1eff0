"""Queries backed by approximate sketches or ML models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from boardwatch.functions.times import week_start
from boardwatch.jobs.backfill import publish
from boardwatch.models import buzz_forecast as buzz_model
from boardwatch.models import curve_clusters, day_end_forecast
from boardwatch.models import pickup_forecast as pickup_model
from boardwatch.operators import sketches
from boardwatch.plans.rates import AS_OF, history_rates
from boardwatch.rules import BuzzRule, FreeAgentRule
from boardwatch.session import get_work_folder
from boardwatch.sources.inputs import HISTORY, LISTINGS

# Default first scoring dates. Models are trained only on rows fetched before the cutoff.
TREND_TRAINING_CUTOFF = date(2024, 1, 12)
PICKUP_TRAINING_CUTOFF = date(2024, 1, 10)

# Default prediction time for the end-of-day forecast.
NOON = AS_OF.replace(hour=12, minute=0, second=0)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate add rate percentiles in each board's top ten, for tuning its threshold."""
    return sketches.estimate_rate_quantiles(history_rates(spark, data_dir))


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Estimate how many leagues listed each free agent per week, from stored daily sketches."""
    daily_sketches_df = sketches.build_daily_reach_sketches(
        LISTINGS.read(spark, data_dir)
    )
    stored_sketches_df = publish(
        daily_sketches_df, get_work_folder(spark, "reach", tables)
    )
    return sketches.reach(stored_sketches_df, week_start("date").alias("week_start"))


def approx_frequent_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent top-ten players across all boards, using bounded memory."""
    return sketches.estimate_frequent_leaders(HISTORY.read(spark, data_dir))


def buzz_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TREND_TRAINING_CUTOFF,
    rule: BuzzRule = BuzzRule(),
) -> DataFrame:
    """Return each player's probability of trending the next day, with the actual outcome."""
    return buzz_model.buzz_forecast(HISTORY.read(spark, data_dir), cutoff, rule)


def buzz_outlook(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rule: BuzzRule = BuzzRule(),
) -> DataFrame:
    """Predict how likely today's players are to trend tomorrow, using data up to ``as_of``."""
    return buzz_model.forecast_buzz(HISTORY.read(spark, data_dir), as_of, rule)


def day_end_adds_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TREND_TRAINING_CUTOFF
) -> DataFrame:
    """Return each player's end-of-day adds as predicted at noon, with the actual count."""
    return day_end_forecast.day_end_adds_forecast(HISTORY.read(spark, data_dir), cutoff)


def day_end_outlook(
    spark: SparkSession, data_dir: str, as_of: datetime = NOON
) -> DataFrame:
    """Predict end-of-day adds for today's players from the morning's observations."""
    return day_end_forecast.forecast_day_end(HISTORY.read(spark, data_dir), as_of)


def pickup_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = PICKUP_TRAINING_CUTOFF,
    rule: FreeAgentRule = FreeAgentRule(),
) -> DataFrame:
    """Predict each highly rostered free agent's probability of pickup by the league's next poll."""
    return pickup_model.pickup_forecast(LISTINGS.read(spark, data_dir), cutoff, rule)


def pickup_urgency(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rule: FreeAgentRule = FreeAgentRule(),
) -> DataFrame:
    """Rank each league's candidates at ``as_of`` by probability of pickup before the next poll."""
    return pickup_model.rank_by_pickup_risk(LISTINGS.read(spark, data_dir), as_of, rule)


def add_curve_clusters(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Assign each player's daily add curve to one of four clusters and write cluster summaries."""
    curves_df = curve_clusters.build_daily_add_curves(HISTORY.read(spark, data_dir))
    clustered_df = curve_clusters.cluster_curves(curves_df)
    publish(
        curve_clusters.summarize_clusters(clustered_df),
        get_work_folder(spark, "curve-shapes", tables),
    )
    return clustered_df
