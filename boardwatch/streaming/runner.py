"""Read directories as file streams and run a job on every micro-batch."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from boardwatch.sources import files
from boardwatch.sources.tables import AppendTable

BatchHandler = Callable[[DataFrame, int], None]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, at most ``max_files`` per micro-batch.

    The limit can split the input at any file, so order-sensitive jobs need ``stream_folder``.
    """
    return _read_file_stream(spark, folder, "parquet", schema, max_files)


def read_table_stream(table: AppendTable) -> DataFrame:
    """Stream the rows appended to an unpartitioned table."""
    return read_stream(table.spark, table.path, table.schema)


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and its ``foreachBatch`` handler.

    Spark reprocesses the last batch after a restart, so ``apply`` must be idempotent.
    """

    rows: DataFrame
    apply: BatchHandler
    checkpoint: str

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.rows.writeStream.foreachBatch(self.apply).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start().awaitTermination()


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: str,
    handler: BatchHandler,
    checkpoint: str,
    max_files: int | None = None,
) -> Stream:
    """Stream new Parquet files in ``folder`` to ``handler``, about ``max_files`` per micro-batch.

    Files in a table's ``batch=<n>`` directory are not ordered by time, so they are never split
    across micro-batches: the whole directory is read when its first file by name is picked up.
    """
    file_stream = _read_file_stream(
        spark, folder, "binaryFile", _BINARY_FILE_SCHEMA, max_files
    )
    [root] = files.glob_paths(spark, files.escape_glob(folder))
    batch_dir_pattern = re.compile(rf"{re.escape(root)}(?:/.*)?/batch=-?\d+(?=/)")

    def process_batch(new_files: DataFrame, batch: int) -> None:
        session = new_files.sparkSession

        @cache
        def get_first_file(batch_dir: str) -> str:
            listing = session.read.load(
                batch_dir, "binaryFile", recursiveFileLookup=True
            )
            return min(path for (path,) in listing.select("path").collect())

        paths = []
        for (path,) in new_files.collect():
            if not (batch_dir_match := batch_dir_pattern.match(path)):
                paths.append(files.escape_glob(path))
            elif path == get_first_file(files.escape_glob(batch_dir_match[0])):
                paths.append(files.escape_glob(batch_dir_match[0]))
        if paths:
            handler(
                session.read.schema(schema).parquet(*paths, recursiveFileLookup=True),
                batch,
            )

    return Stream(file_stream.select("path"), process_batch, checkpoint)


def _read_file_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    max_files: int | None,
) -> DataFrame:
    files.make_folder(spark, folder)
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).load(folder)
