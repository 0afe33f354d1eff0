"""Crash-safe output tables with atomic, idempotent batch writes.

A table is a folder of numbered batches, ``<path>/batch=<n>/``. Each batch is written to a hidden
staging folder and committed by an atomic rename. Writing an existing batch is a no-op, and
``read(before=n)`` returns the snapshot from before batch ``n``. A job that writes several tables
can therefore safely retry an interrupted batch.

Like Spark's own streaming checkpoints, this requires atomic renames and one writer per table.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boardwatch.functions.times import calendar_day, timestamp_literal
from boardwatch.operators.skew import null_safe_semi_join
from boardwatch.session import cached, run_concurrently, overriding
from boardwatch.sources import files

# The batch ID for data that predates a table's first run.
SEED_BATCH = -1

# The number of batches between full compactions of an upsert table.
COMPACT_EVERY = 16

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _parse_batch_id(folder: str) -> int:
    return int(folder.rpartition("batch=")[2])


class Table(ABC):
    """Base class for output tables. Subclasses define which folders hold the current rows.

    Without ``rebalance``, rows are not shuffled before the write, so each task writes a file for
    every partition value it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._ddl = self.schema.toDDL()
        self.partition_by = partition_by
        self.rebalance = rebalance

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        batch_ids = map(
            _parse_batch_id, files.glob_paths(self.spark, f"{self.path}/batch=*")
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def has(self, batch: int) -> bool:
        """Return whether a batch has been committed."""
        return bool(files.glob_paths(self.spark, self._folder(batch)))

    def next_batch(self) -> int:
        """Return the next batch ID, starting from 0."""
        return max(self.batches(), default=SEED_BATCH) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one before a batch. A missing table reads as empty."""
        return self._read_folders(self._current_folders(self.batches(before)))

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._read_folders([self._folder(batch)])

    def write(self, rows: DataFrame, batch: int | None = None) -> None:
        """Write ``rows`` as ``batch`` (the next one by default), unless it already exists."""
        self._publish(batch, lambda folder: self._save(self._typed(rows), folder))

    def superseded(self) -> list[str]:
        """List the folders no longer needed by readers or by a retry of the latest batch.

        Tables never delete data themselves; this list is intended for a cleanup job.
        """
        prior_batches = self.batches()[:-1]
        active_folders = set(self._current_folders(prior_batches))
        active_parents = {folder.rpartition("/")[0] for folder in active_folders}
        candidates = []
        for folder in map(self._folder, prior_batches):
            candidates += (
                self._partitions(folder) if folder in active_parents else [folder]
            )
        return [folder for folder in candidates if folder not in active_folders]

    @abstractmethod
    def _current_folders(self, batches: list[int]) -> list[str]:
        """Return the folders that hold the table's rows when exactly ``batches`` are committed."""

    def _publish(self, batch: int | None, write_fn: Callable[[str], None]) -> None:
        if batch is None:
            batch = self.next_batch()
        elif self.has(batch):
            return
        files.publish(self.spark, self._stage(write_fn), self._folder(batch))

    def _stage(self, write_fn: Callable[[str], None]) -> str:
        staged = f"{self.path}/_staging/{uuid.uuid4().hex}"
        write_fn(staged)
        return staged

    def _typed(self, rows: DataFrame) -> DataFrame:
        casts = (
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self.schema
        )
        return rows.selectExpr(*casts)

    def _partitions(self, folder: str) -> list[str]:
        paths = files.glob_paths(self.spark, f"{folder}/{self.partition_by}=*")
        return [f"{folder}/{path.rpartition('/')[2]}" for path in paths]

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.read.schema(self._ddl).parquet().limit(0)
        # Cap listing parallelism, or Spark launches one task per folder just to list a few files.
        with overriding(
            self.spark, LISTING_TASKS, self.spark.sparkContext.defaultParallelism
        ):
            return self._load(folders).selectExpr(*self.schema.names)

    def _load(self, folders: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self._ddl)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _save(self, rows: DataFrame, folder: str) -> None:
        if self.partition_by and self.rebalance:
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            rows = rows.hint("rebalance", self.partition_by)
        rows.write.parquet(folder, partitionBy=self.partition_by)


def write_all(batch: int, outputs: Mapping[Table, DataFrame]) -> None:
    """Write one batch to several tables concurrently. No output may read another's new rows."""
    writes = (partial(table.write, rows, batch) for table, rows in outputs.items())
    run_concurrently(next(iter(outputs)).spark, *writes)


def list_superseded_folders(job: object) -> list[str]:
    """List the folders that are safe to delete across all ``Table`` attributes of ``job``."""
    tables = (table for table in vars(job).values() if isinstance(table, Table))
    return [folder for table in tables for folder in table.superseded()]


class AppendTable(Table):
    """A table where each batch appends rows."""

    def append_new(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose ``key`` is not already in the table. Keys must be non-null."""
        self.write(rows.join(self.read(), list(key), "left_anti"))

    def _current_folders(self, batches: list[int]) -> list[str]:
        return [self._folder(batch) for batch in batches]


class TimeIndexedTable(AppendTable):
    """An append table that records each batch's latest date so readers can skip old batches."""

    def read_since(self, day: date, before: int | None = None) -> DataFrame:
        """Read the rows whose ``time_fetched`` is on or after ``day``."""
        markers = files.glob_paths(self.spark, f"{self.path}/batch=*/_newest.*")
        bounds = (marker.rsplit("/_newest.", 1) for marker in markers)
        pruned = {
            _parse_batch_id(folder)
            for folder, max_date in bounds
            if max_date < day.isoformat()
        }
        folders = [
            self._folder(batch) for batch in self.batches(before) if batch not in pruned
        ]
        return self._read_folders(folders).filter(
            F.col("time_fetched") >= timestamp_literal(day)
        )

    def append_new(
        self, rows: DataFrame, key: Sequence[str], batch: int | None = None
    ) -> None:
        """Append rows with a new ``key``, which must be non-null and determine the row's date."""
        with cached(rows):
            if (min_date := first_day(rows)) is not None:
                rows = rows.join(
                    self.read_since(min_date, batch), list(key), "left_anti"
                )
            self.write(rows, batch)

    def _save(self, rows: DataFrame, folder: str) -> None:
        super()._save(rows, folder)
        written_df = self.spark.read.schema(self._ddl).parquet(folder)
        max_date = written_df.agg(F.max(calendar_day())).first()[0] or date.min
        files.make_folder(self.spark, f"{folder}/_newest.{max_date}")


def first_day(rows: DataFrame) -> date | None:
    """Return the date of the earliest ``time_fetched``, or None if there are no rows."""
    return rows.agg(F.min(calendar_day())).first()[0]


class UpsertTable(Table):
    """A merge-on-read table where each batch replaces all rows for just the keys it contains.

    To limit the batches merged per read, the first batch in each interval of ``COMPACT_EVERY`` IDs
    stores a full snapshot. Key matching is null-safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)

    def read_for(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Read the current rows for the keys in ``rows``, dropping other keys during the scan."""
        folders = self._current_folders(self.batches(before))
        if not folders:
            return self._read_folders([])
        return self._newest(
            null_safe_semi_join(self._versions(folders), rows, self.key), folders
        )

    def write(
        self,
        rows: DataFrame,
        batch: int | None = None,
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` by key, and delete the keys in ``cleared`` that are not in ``rows``."""
        batch_id = self.next_batch() if batch is None else batch
        self._publish(
            batch_id,
            lambda folder: self._save(self._batch(rows, batch_id, cleared), folder),
        )

    def _batch(
        self, rows: DataFrame, batch: int, cleared: DataFrame | None
    ) -> DataFrame:
        changes = self._typed(rows).withColumn("is_row", F.lit(True))
        if cleared is not None:
            changes = changes.unionByName(
                cleared.select(self.key), allowMissingColumns=True
            )
        prior_batches = self.batches(before=batch)
        if not prior_batches or _period(prior_batches[-1]) == _period(batch):
            return changes
        keys = changes.select(F.struct(self.key).alias("changed"))
        unchanged = self.read(before=batch).join(
            keys, F.struct(self.key) == keys.changed, "anti"
        )
        return changes.unionByName(unchanged.withColumn("is_row", F.lit(True)))

    def _current_folders(self, batches: list[int]) -> list[str]:
        return [self._folder(n) for n in batches if _period(n) == _period(batches[-1])]

    def _load(self, folders: list[str]) -> DataFrame:
        return self._newest(self._versions(folders), folders)

    def _versions(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self._ddl}, is_row boolean, batch bigint")
        return reader.option("basePath", self.path).parquet(*folders)

    def _newest(self, versions: DataFrame, folders: list[str]) -> DataFrame:
        if len(folders) > 1:
            key = F.struct(self.key)
            latest_batches = self._versions(folders[1:]).groupBy(key.alias("changed"))
            latest_batches = latest_batches.agg(F.max("batch").alias("last_batch"))
            is_stale = (key == F.col("changed")) & (
                F.col("batch") < F.col("last_batch")
            )
            versions = versions.join(latest_batches, is_stale, "left_anti")
        return versions.filter("is_row").select(self.schema.names)


def _period(batch: int) -> int:
    return (batch - SEED_BATCH) // COMPACT_EVERY


class OverwriteTable(Table):
    """A table where each batch overwrites all rows."""

    def prepare(self, rows: DataFrame, batch: int) -> Callable[[], None]:
        """Stage a new batch and return a function that commits it."""
        staged = self._stage(partial(self._save, self._typed(rows)))
        return lambda: files.publish(self.spark, staged, self._folder(batch))

    def _current_folders(self, batches: list[int]) -> list[str]:
        return [self._folder(batch) for batch in batches[-1:]]


class DatePartitionedTable(Table):
    """A table where each batch overwrites only the date partitions it has rows for.

    Each batch stores a manifest of every date's current batch, so readers never search older ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, rebalance: bool = True
    ) -> None:
        super().__init__(spark, path, schema, "date", rebalance)

    def write(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the date partitions present in ``rows``."""
        batch_id = self.next_batch() if batch is None else batch
        self._write_days(rows, batch_id, self._holders(self.batches(before=batch_id)))

    def merge(
        self,
        rows: DataFrame,
        batch: int,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions in ``rows`` with ``combine(their existing rows, rows)``."""
        if self.has(batch):
            return
        with cached(rows):
            self._rewrite_days(rows, batch, lambda existing: combine(existing, rows))

    def upsert(
        self,
        rows: DataFrame,
        batch: int,
        key: Sequence[str],
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` on a non-null ``key``, deleting existing rows that match ``cleared``."""
        if self.has(batch):
            return
        with cached(rows.select(*self.schema.names)) as df:
            changes = (
                df
                if cleared is None
                else df.unionByName(cleared, allowMissingColumns=True)
            )
            self._rewrite_days(
                changes,
                batch,
                lambda existing: existing.join(changes, list(key), "anti").unionByName(
                    df
                ),
            )

    def _rewrite_days(
        self,
        changes: DataFrame,
        batch: int,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        manifest = self._holders(self.batches(before=batch))
        days = (str(row.date) for row in changes.select("date").distinct().collect())
        replaced = {day: manifest.pop(day) for day in days if day in manifest}
        self._write_days(
            transform(self._read_folders(self._day_folders(replaced))), batch, manifest
        )

    def _write_days(
        self, rows: DataFrame, batch: int, manifest: dict[str, int]
    ) -> None:
        def write_batch(folder: str) -> None:
            self._save(self._typed(rows), folder)
            written = {
                path.rpartition("=")[2]: batch for path in self._partitions(folder)
            }
            files.write_text(
                self.spark, f"{folder}/_days.json", json.dumps(manifest | written)
            )

        self._publish(batch, write_batch)

    def _holders(self, batches: list[int]) -> dict[str, int]:
        if not batches:
            return {}
        return json.loads(
            files.read_text(self.spark, f"{self._folder(batches[-1])}/_days.json")
        )

    def _day_folders(self, manifest: Mapping[str, int]) -> list[str]:
        return [f"{self._folder(batch)}/date={day}" for day, batch in manifest.items()]

    def _current_folders(self, batches: list[int]) -> list[str]:
        return self._day_folders(self._holders(batches))
