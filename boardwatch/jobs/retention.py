"""Keep the live history small by archiving rows that future polls do not need."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import calendar_day, timestamp_literal
from boardwatch.operators.rates import ROW_KEY, SNAPSHOT, last_observations
from boardwatch.operators.skew import apply_by_key_size, lookup
from boardwatch.operators.snapshots import repartition_by_day_range
from boardwatch.session import materialize
from boardwatch.sources import inputs
from boardwatch.sources.tables import AppendTable, OverwriteTable, first_day

_STORED_SCHEMA = f"{inputs.HISTORY.schema}, fetch_date date"
_RETENTION_REASONS = ["recent", "newest_snapshot", "last_observation"]


class Retention:
    """Manage a ``live`` history table and its ``archive``, both partitioned by day.

    Every distinct row is in one of the two tables. The live rows alone yield the same latest
    snapshots and recent rates as the full history, so the trend job can use them as its
    ``earlier_history``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        live_schema = f"reason string, {_STORED_SCHEMA}"
        partition_options = {"partition_by": "fetch_date", "rebalance": False}
        self.live = OverwriteTable(
            spark, f"{folder}/live", live_schema, **partition_options
        )
        self.archive = AppendTable(
            spark, f"{folder}/archive", _STORED_SCHEMA, **partition_options
        )

    def run(self, incoming_rows: DataFrame, cutoff: datetime) -> None:
        """Ingest ``incoming_rows``, which may duplicate stored rows, and archive up to ``cutoff``.

        The archive is written first, so an interruption loses no data. The next run removes the
        already archived rows from the live history.
        """
        batch_id = self.archive.next_batch()
        columns = inputs.HISTORY.columns
        rows = self.live.read()
        for interrupted_id in range(self.live.next_batch(), batch_id):
            rows = rows.join(
                self.archive.read_batch(interrupted_id), list(ROW_KEY), "left_anti"
            )
        if batch_id and (start_date := first_day(incoming_rows)):
            archived_rows = self.archive.read().filter(
                F.col("fetch_date") >= start_date
            )
            incoming_rows = incoming_rows.join(
                archived_rows, list(ROW_KEY), "left_anti"
            )
        rows = with_retention_reason(
            rows.select(columns).union(incoming_rows.select(columns)), cutoff
        )
        pre_cutoff_rows = _deduplicate_rows(
            rows.filter(~F.col("reason").eqNullSafe("recent"))
        )
        self.archive.write(pre_cutoff_rows.filter(F.isnull("reason")), batch_id)
        self.live.write(_deduplicate_rows(rows.dropna(subset="reason")), batch_id)

    def read(self) -> DataFrame:
        """Return the union of both tables, with a ``store`` column naming each row's source."""
        live_rows, archived_rows = (
            table.read().withColumn("store", F.lit(store))
            for store, table in (("live", self.live), ("archive", self.archive))
        )
        value_cols = (
            column for column in inputs.HISTORY.columns if column not in ROW_KEY
        )
        return live_rows.unionByName(archived_rows, True).select(
            *ROW_KEY, "store", "reason", *value_cols
        )


def with_retention_reason(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Add a ``reason`` column stating why a row is retained, or null if it is not needed.

    Change detection needs each feed's latest snapshot, and the first rate after ``cutoff`` needs
    the player's last observation before it. Flagging those observations with a join would shuffle
    the whole history, so they are appended as duplicates instead. A row is retained if any of its
    duplicates has a reason.
    """
    fetch_time = F.col("time_fetched")
    latest_times = history.groupBy("feed").agg(F.max(fetch_time).alias("newest"))
    last_rows = last_observations(
        history.filter(fetch_time < timestamp_literal(cutoff))
    ).dropna(subset=list(ROW_KEY))
    last_rows = materialize(last_rows).withColumn("is_last", F.lit(True))
    reason = (
        F.when(fetch_time >= timestamp_literal(cutoff), "recent")
        .when(fetch_time == F.col("newest"), "newest_snapshot")
        .when(F.col("is_last"), "last_observation")
    )
    flagged_rows = lookup(
        history.unionByName(last_rows, allowMissingColumns=True), latest_times, ["feed"]
    )
    return flagged_rows.select(*history.columns, reason.alias("reason"))


def _deduplicate_rows(flagged_rows: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping any non-null ``reason``, for a write partitioned by day."""

    def merge_duplicates(df: DataFrame) -> DataFrame:
        group_cols = df.drop("reason").columns
        reason_position = F.array_position(
            F.lit(_RETENTION_REASONS), F.col("reason")
        ).cast("int")
        return df.groupBy(group_cols).agg(
            F.get(F.lit(_RETENTION_REASONS), F.max(reason_position) - 1).alias("reason")
        )

    return apply_by_key_size(
        flagged_rows,
        SNAPSHOT,
        ordinary=lambda df: merge_duplicates(repartition_by_day_range(df)),
        hot=lambda df: merge_duplicates(df).withColumn("fetch_date", calendar_day()),
    )
