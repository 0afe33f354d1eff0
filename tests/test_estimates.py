"""Compare sketches with exact results and evaluate models on held-out days."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from boardwatch.functions.times import timestamp_literal, week_start
from boardwatch.models import (
    buzz_forecast,
    curve_clusters,
    day_end_forecast,
    pickup_forecast,
)
from boardwatch.operators import sketches
from boardwatch.plans import estimates
from boardwatch.plans.buzz import BUZZ_ALERTS_SQL
from boardwatch.plans.free_agents import HIGHLY_ROSTERED_SQL
from boardwatch.plans.rates import AS_OF, COUNTER_RATES_SQL
from boardwatch.sources import inputs
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    read_records,
    run_sql,
    collect_sorted,
)

TODAY = AS_OF.date()
FORECASTS = [
    (buzz_forecast.buzz_forecast, inputs.HISTORY),
    (day_end_forecast.day_end_adds_forecast, inputs.HISTORY),
    (pickup_forecast.pickup_forecast, inputs.LISTINGS),
]


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def player_days(messy_dir):
    """(feed, date, player) to its (hour, adds), null players included."""
    rows_by_key = defaultdict(list)
    for row in read_records(messy_dir, inputs.HISTORY):
        time = row["time_fetched"]
        rows_by_key[row["feed"], time.date(), row["player"]].append(
            (time.hour, row["adds"])
        )
    return rows_by_key


def area_under_roc(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_rates = run_sql(data_dir, COUNTER_RATES_SQL).filter("buzz_index <= 10")
    feed_rates = defaultdict(list)
    for feed, rate in exact_rates.select("feed, adds_per_minute").fetchall():
        if rate is not None:
            feed_rates[feed].append(rate)
    result = collect_sorted(estimates.approx_rate_quantiles(spark, data_dir))
    assert {row[:2] for row in result} == {
        (feed, p) for feed in feed_rates for p in (50, 90, 99)
    }
    for feed, percentile, count, rate in result:
        assert count == len(feed_rates[feed]) and rate in feed_rates[feed]
        assert (
            sum(value < rate for value in feed_rates[feed])
            <= (percentile + 0.5) / 100 * count
        )
        assert (
            sum(value <= rate for value in feed_rates[feed])
            >= (percentile - 0.5) / 100 * count
        )


def test_weekly_reach_is_exact_at_low_cardinality(spark, messy_dir):
    appearances = defaultdict(list)
    for row in read_records(messy_dir, inputs.LISTINGS):
        day = row["time_fetched"].date()
        if row["player"] is not None:
            monday = date.fromordinal(day.toordinal() - day.weekday())
            appearances[row["player"], monday].append((day, row["feed"]))
    expected = [
        (*key, *(len(set(column)) for column in zip(*rows)))
        for key, rows in appearances.items()
    ]
    assert_rows_equal(estimates.approx_weekly_reach(spark, messy_dir), expected)


def test_reach_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    listings_df = spark.range(600_000).selectExpr(
        "'Ann' AS player",
        "concat('league ', id div 3) AS feed",
        "timestamp_ntz'2024-01-01' + make_dt_interval(int(id % 7)) AS time_fetched",
    )
    sketches_df = sketches.build_daily_reach_sketches(listings_df)
    assert max(collect_sorted(sketches_df, F.length("league_sketch"))) < (10_000,)
    [(days, leagues)] = collect_sorted(
        sketches.reach(sketches_df, week_start("date")), "days", "leagues"
    )
    assert days == 7 and leagues == pytest.approx(200_000, rel=0.05)


def test_frequent_leaders_are_found_when_players_exceed_sketch_capacity(spark):
    num_rows = 400_000
    history_df = spark.range(num_rows).selectExpr(
        "1 AS buzz_index",
        "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 256 = 1 THEN 'just out'"
        " WHEN id % 4 = 2 THEN 'hot' ELSE string(id) END AS player",
    )
    leaders = {
        row.player: row
        for row in sketches.estimate_frequent_leaders(history_df).collect()
    }
    assert set(leaders) == {"hot", "just in"}
    for player, expected_count in (("hot", num_rows / 4), ("just in", num_rows / 200)):
        assert leaders[player].places == pytest.approx(
            expected_count, abs=num_rows / 1000
        )
        assert leaders[player].total_places == num_rows


def test_frequent_leaders_count_non_null_players_in_top_ranks(spark, messy_dir):
    history = read_records(messy_dir, inputs.HISTORY)
    counts = Counter(row["player"] for row in history if row["buzz_index"] <= 10)
    del counts[None]
    expected = [(player, count, counts.total()) for player, count in counts.items()]
    assert_rows_equal(estimates.approx_frequent_leaders(spark, messy_dir), expected)


def test_buzz_forecast_meets_auc_threshold_on_held_out_days(spark, larger_dir):
    predictions = estimates.buzz_forecast(spark, larger_dir).toPandas()
    assert area_under_roc(predictions.buzzed_next_day, predictions.probability) >= 0.75


def test_pickup_forecast_meets_auc_threshold_on_held_out_polls(spark, larger_dir):
    predictions = estimates.pickup_forecast(spark, larger_dir).toPandas()
    assert area_under_roc(predictions.gone, predictions.probability) >= 0.72


def test_day_end_forecast_beats_noon_adds_baseline(spark, larger_dir):
    forecast_df = estimates.day_end_adds_forecast(spark, larger_dir)
    log_adds = forecast_df.select(
        *(F.log1p(name).alias(name) for name in forecast_df.columns[3:])
    ).toPandas()
    assert (log_adds.predicted_adds >= log_adds.noon_adds).all()
    mae = log_adds.sub(log_adds.day_adds, axis="index").abs().mean()
    assert mae.predicted_adds <= 0.55 * mae.noon_adds


def test_four_curve_clusters_explain_most_variance(spark, larger_dir):
    curves = estimates.add_curve_clusters(spark, larger_dir).toPandas()
    shares = curves[list(curve_clusters.SHARES)]
    by_cluster = shares.groupby(curves.cluster)
    within_cluster_sse = ((shares - by_cluster.transform("mean")) ** 2).to_numpy().sum()
    assert within_cluster_sse <= 0.3 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    mean_shares = by_cluster.mean().sum(axis="columns")
    assert (
        list(mean_shares.index) == [0, 1, 2, 3] and mean_shares.is_monotonic_decreasing
    )


def test_buzz_examples_and_labels(spark, messy_dir, player_days):
    alerts = set(
        run_sql(messy_dir, BUZZ_ALERTS_SQL).select("feed, date, player").fetchall()
    )
    polled_days = {key[:2] for key in player_days}
    expected = []
    for feed, day, player in player_days:
        next_day = date.fromordinal(day.toordinal() + 1)
        if (
            player is not None
            and day >= estimates.TREND_TRAINING_CUTOFF
            and (feed, next_day) in polled_days
        ):
            expected.append((feed, day, player, (feed, next_day, player) in alerts))
    assert_rows_equal(
        estimates.buzz_forecast(spark, messy_dir).drop("probability"), expected
    )


def test_day_end_examples(spark, messy_dir, player_days):
    complete_days = {
        key[:2]
        for key, rows in player_days.items()
        if any(hour >= 20 for hour, _ in rows)
    }
    expected = []
    for key, rows in player_days.items():
        valid_rows = [
            (hour, adds) for hour, adds in rows if adds is not None and adds >= 0
        ]
        morning_adds = [adds for hour, adds in valid_rows if hour < 12]
        is_test_day = (
            key[1] >= estimates.TREND_TRAINING_CUTOFF and key[:2] in complete_days
        )
        if is_test_day and morning_adds and key[2] is not None:
            expected.append(
                (*key, max(morning_adds), max(adds for _, adds in valid_rows))
            )
    assert_rows_equal(
        estimates.day_end_adds_forecast(spark, messy_dir).drop("predicted_adds"),
        expected,
    )


def test_pickup_examples_and_labels(spark, messy_dir):
    listed_players = defaultdict(lambda: defaultdict(set))
    for row in read_records(messy_dir, inputs.LISTINGS):
        listed_players[row["feed"]][row["time_fetched"]].add(row["player"])
    expected = []
    for feed, time, position, player, *_ in run_sql(
        messy_dir, HIGHLY_ROSTERED_SQL
    ).fetchall():
        later_polls = [poll for poll in listed_players[feed] if poll > time]
        if later_polls and time.date() >= estimates.PICKUP_TRAINING_CUTOFF:
            expected.append(
                (
                    feed,
                    time,
                    position,
                    player,
                    player not in listed_players[feed][min(later_polls)],
                )
            )
    assert_rows_equal(
        estimates.pickup_forecast(spark, messy_dir).drop("probability"), expected
    )


def test_daily_add_curves_are_normalized_by_peak(spark, messy_dir, player_days):
    expected = []
    for key, rows in player_days.items():
        *cumulative_adds, peak = (
            max([0, *(adds or 0 for hour, adds in rows if hour < cutoff_hour)])
            for cutoff_hour in (9, 12, 15, 18, 21, 24)
        )
        if key[2] is not None and peak:
            expected.append((*key, *(adds / peak for adds in cumulative_adds)))
    assert_rows_equal(
        curve_clusters.build_daily_add_curves(inputs.HISTORY.read(spark, messy_dir)),
        expected,
    )


@pytest.mark.parametrize("forecast, table", FORECASTS)
def test_forecast_is_unaffected_by_future_rows_and_partitioning(
    spark, sample_dir, forecast, table
):
    full_df = table.read(spark, sample_dir)
    partial_df = full_df.filter(
        F.col("time_fetched") < timestamp_literal(at("01-14 00:00:00"))
    ).repartition(3)
    full_scores, partial_scores = (
        {
            row[:3]: row[-1]
            for row in collect_sorted(forecast(df, estimates.TREND_TRAINING_CUTOFF))
        }
        for df in (full_df, partial_df)
    )
    assert partial_scores and partial_scores == pytest.approx(
        {key: full_scores[key] for key in partial_scores}
    )


@pytest.mark.parametrize("forecast, table", FORECASTS)
def test_forecast_without_training_data_returns_finite_scores(
    spark, messy_dir, forecast, table
):
    scores = [
        row[-1]
        for row in collect_sorted(
            forecast(table.read(spark, messy_dir), date(2000, 1, 1))
        )
    ]
    assert scores and all(map(math.isfinite, scores))


def assert_scores_match_backtest(forecast_df, backtest_df, score_col):
    """Assert that live scores match the backtest, whose accuracy is known, on shared keys."""
    key_cols = forecast_df.columns[:3]
    live_scores, backtest_scores = (
        {r[:3]: r[3] for r in collect_sorted(df, *key_cols, score_col)}
        for df in (forecast_df, backtest_df)
    )
    matched = {
        key: score for key, score in live_scores.items() if key in backtest_scores
    }
    assert matched and matched == pytest.approx(
        {key: backtest_scores[key] for key in matched}
    )


def test_buzz_outlook_covers_all_current_day_players(spark, messy_dir, player_days):
    forecast_df = estimates.buzz_outlook(spark, messy_dir)
    expected = [key for key in player_days if key[1] == TODAY and key[2] is not None]
    assert_rows_equal(forecast_df.drop("probability"), expected)
    assert_scores_match_backtest(
        forecast_df, estimates.buzz_forecast(spark, messy_dir, TODAY), "probability"
    )


def test_day_end_outlook_requires_only_morning_rows(spark, messy_dir, player_days):
    forecast_df = estimates.day_end_outlook(spark, messy_dir)
    expected = []
    for key, rows in player_days.items():
        morning_adds = [
            adds for hour, adds in rows if hour < 12 and adds is not None and adds >= 0
        ]
        if morning_adds and key[1] == TODAY and key[2] is not None:
            expected.append((*key, max(morning_adds)))
    assert_rows_equal(forecast_df.drop("predicted_adds"), expected)
    backtest_df = estimates.day_end_adds_forecast(spark, messy_dir, TODAY)
    assert_scores_match_backtest(forecast_df, backtest_df, "predicted_adds")


def test_urgency_ranks_candidates_from_latest_poll_per_league(spark, messy_dir):
    as_of = estimates.NOON
    polls = {
        (row["time_fetched"], row["feed"])
        for row in read_records(messy_dir, inputs.LISTINGS)
    }
    latest_polls = {feed: time for time, feed in sorted(polls) if time <= as_of}
    candidates = run_sql(messy_dir, HIGHLY_ROSTERED_SQL).fetchall()
    ranked_df = estimates.pickup_urgency(spark, messy_dir, as_of)
    expected = [
        (*row[:4], row[5]) for row in candidates if latest_polls.get(row[0]) == row[1]
    ]
    assert_rows_equal(ranked_df.drop("probability", "urgency_rank"), expected)
    rows = collect_sorted(ranked_df, "feed", "probability", "urgency_rank")
    for feed, probability, rank in rows:
        assert rank == 1 + sum(
            other_feed == feed and other_prob > probability
            for other_feed, other_prob, _ in rows
        )
    assert_scores_match_backtest(
        ranked_df, estimates.pickup_forecast(spark, messy_dir, TODAY), "probability"
    )


def test_urgency_includes_leagues_last_polled_on_earlier_day(spark):
    rows = [
        ("league", at(f"01-0{day} 07:00"), 0, "Ann Lee", "FA", 50.0)
        for day in (1, 2, 9)
    ]
    listings_df = create_df(spark, inputs.LISTINGS.schema, rows)
    ranked_df = pickup_forecast.rank_by_pickup_risk(listings_df, at("01-05 06:00"))
    assert collect_sorted(ranked_df, "time_fetched", "urgency_rank") == [
        (at("01-02 07:00"), 1)
    ]
