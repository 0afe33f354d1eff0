"""Tables that are updated incrementally from each new batch of history rows.

Batch IDs are assigned by the caller, or by Spark when ``apply`` is used as a streaming sink. To
recover from an interrupted run, reapply the same rows with the same batch ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day
from boardwatch.operators import leaderboards, rates
from boardwatch.operators.skew import lookup, null_safe_semi_join
from boardwatch.sources import schemas
from boardwatch.sources.tables import (
    SEED_BATCH,
    AppendTable,
    DatePartitionedTable,
    UpsertTable,
    write_all,
)


class LastObservations:
    """Maintain the latest row per player. A late-arriving row never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = f"{folder}/last_observations"
        self.table = UpsertTable(spark, path, schemas.LAST_OBSERVATIONS, rates.SERIES)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Upsert the latest observation for each player in the batch."""
        existing_rows = self.table.read_for(batch_df, before=batch)
        candidates = existing_rows.unionByName(batch_df.select(*existing_rows.columns))
        self.table.write(rates.last_observations(candidates), batch)


class DailySummaries:
    """Maintain daily peaks per player. Late-arriving rows rewrite only their date partitions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = DatePartitionedTable(
            spark, f"{folder}/daily_summaries", schemas.DAILY_SUMMARIES
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Merge the batch's summaries into the affected date partitions."""
        summaries = leaderboards.daily_summaries(batch_df)
        self.table.merge(summaries, batch, leaderboards.merge_daily_summaries)


class DailyLeaders:
    """Maintain each feed's daily top players by adds, with no cutoff for late-arriving rows."""

    def __init__(
        self, spark: SparkSession, folder: str, places: int = leaderboards.DEFAULT_TOP_N
    ) -> None:
        self.places = places
        self.table = DatePartitionedTable(
            spark, f"{folder}/daily_leaders", schemas.DAILY_LEADERS
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Merge the batch's leaders with the stored leaders for the same dates and re-rank them."""
        self.table.merge(
            leaderboards.top_daily_adds(batch_df, self.places),
            batch,
            lambda stored, incoming: leaderboards.merge_daily_leaders(
                stored, incoming, self.places
            ),
        )


class RepairedRates:
    """Maintain a rate table that matches a full recomputation regardless of row arrival order.

    ``changes`` logs each batch's inserts and updates. To avoid a full table scan, a batch reads
    only the partitions from its earliest date onward, plus each player's latest row.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        # Rebalancing by date would shuffle more than twice as much data as computing the rates.
        schema = f"{schemas.RATES}, date date"
        self.table = DatePartitionedTable(
            spark, f"{folder}/repaired_rates", schema, rebalance=False
        )
        self.changes = AppendTable(
            spark, f"{folder}/rate_changes", schemas.RATE_CHANGES
        )
        path = f"{folder}/last_rated_rows"
        self.last_rows = UpsertTable(spark, path, schemas.OBSERVATIONS, rates.SERIES)

    def create(self, history: DataFrame) -> None:
        """Seed the table from the existing history before the first batch."""
        outputs = {
            self.table: rates.counter_rates(history).withColumn("date", calendar_day()),
            self.last_rows: rates.last_observations(history.select(*rates.OBSERVATION)),
        }
        write_all(SEED_BATCH, outputs)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Compute rates for the batch's rows and update the rates of subsequent rows."""
        min_date = batch_df.agg(F.min(calendar_day())).first()[0]
        if min_date is None:
            return
        recent_rates = self.table.read(before=batch).filter(F.col("date") >= min_date)
        recent_rates = null_safe_semi_join(recent_rates, batch_df, rates.SERIES)
        last_rows = self.last_rows.read_for(batch_df, before=batch)
        outputs = {
            self.changes: rates.rate_changes(
                recent_rates, last_rows, batch_df, min_date
            ),
            self.last_rows: rates.last_observations(
                last_rows.unionByName(batch_df.select(*last_rows.columns))
            ),
        }
        write_all(batch, outputs)
        changes = self.changes.read_batch(batch).withColumn("date", calendar_day())
        self.table.merge(changes, batch, _upsert_changes)


def _upsert_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes``. Only the few updates replace rows, so the anti-join skips inserts."""
    updated_keys = changes.filter(F.col("action") == "update").select(*rates.ROW_KEY)
    unchanged_rows = lookup(stored, updated_keys, rates.ROW_KEY, "left_anti")
    return unchanged_rows.unionByName(changes.select(*stored.columns))
