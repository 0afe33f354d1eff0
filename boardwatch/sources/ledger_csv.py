"""Free-agent ledgers, stored as one CSV file per league that records its latest alert.

Ledger DataFrames follow ``LEDGER_SCHEMA``. A row with a null ``name`` is a sentinel rather than an
entry. It marks that the league has a ledger, because an empty ledger and a missing ledger produce
different alerts.
"""

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.cells import parse_share
from boardwatch.session import cached, materialize, overriding
from boardwatch.sources import files
from boardwatch.sources.tables import LISTING_TASKS, UpsertTable

LEDGER_SCHEMA = "feed string, name string, pct_rost double, time_fetched timestamp_ntz"

# Ledger columns in file order, mapped to their CSV header names.
CSV_HEADER = {"name": "name", "pct_rost": "%rost", "time_fetched": "time_fetched"}

# Disable Hadoop's checksums on local or mounted disks, since edited files would fail verification.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Each entry must fit on one line, so line feeds in names are encoded as this Unicode symbol.
_LINE_FEED_SYMBOL = "\u240a"
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_ledger_files(ledger_files: DataFrame) -> DataFrame:
    """Parse each (feed, csv_text) into one typed row per line, skipping header and blank lines.

    A malformed field becomes null without affecting the others. ``valid`` marks lines that have
    exactly three fields, all parsed successfully.
    """
    lines = ledger_files.select(
        "feed", F.posexplode(F.split("csv_text", r"\r?\n")).alias("position", "line")
    ).filter((F.col("position") > 0) & (F.col("line") != ""))
    regex = F.lit(rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*)")
    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), "line"), regex), _unquote_field
    )
    name, share, time = (F.get("fields", i) for i in range(len(CSV_HEADER)))
    parsed_cols = {
        "name": F.nullif(name, F.lit("")),
        "pct_rost": parse_share(share),
        "time_fetched": F.when(
            time.rlike(_TIMESTAMP_PATTERN), time.try_cast("timestamp_ntz")
        ),
    }
    is_valid = F.size("fields") == len(CSV_HEADER)
    for column in parsed_cols:
        is_valid &= F.col(column).isNotNull()
    line_no = (F.col("position") + 1).cast("long")
    return (
        lines.withColumn("fields", fields)
        .withColumns(parsed_cols)
        .select("feed", line_no.alias("line_no"), *parsed_cols, is_valid.alias("valid"))
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
        field
    )


def ledger_from_files(ledger_files: DataFrame) -> DataFrame:
    """Build a ledger from the valid lines of each (feed, csv_text), plus one sentinel per file."""
    valid_df = (
        parse_ledger_files(ledger_files).filter("valid").select("feed", *CSV_HEADER)
    )
    return valid_df.unionByName(ledger_files.select("feed"), allowMissingColumns=True)


def filter_player_entries(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows that have a player name, dropping sentinel rows."""
    return ledger.filter(F.col("name").isNotNull())


def _to_csv_lines(ledger: DataFrame) -> DataFrame:
    """Format each league's header and entries as text. Spark writes no file without any rows."""
    labels = (F.lit(label).alias(column) for column, label in CSV_HEADER.items())
    headers = (
        ledger.select("feed")
        .distinct()
        .select("feed", F.lit(0).alias("order"), *labels)
    )
    name = F.translate("name", "\n", _LINE_FEED_SYMBOL)
    time = F.col("time_fetched").cast("string")
    share = _format_plain_decimal(F.col("pct_rost"))
    return headers.union(
        filter_player_entries(ledger).select("feed", F.lit(1), name, share, time)
    )


def _format_plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation, keeping enough digits to round-trip."""
    text = number.cast("string")
    expanded = F.regexp_replace(F.format_string("%.340f", number), r"(?<=\d)0+$", "")
    return (
        F.when(text == "Infinity", "9" * 309)
        .when(text.contains("E"), expanded)
        .otherwise(text)
    )


class _Manifest(UpsertTable):
    """Maps each league to its current file's folder. Files commit atomically with their batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "feed string, folder string", ["feed"])

    def add_files(self, lines: DataFrame, file_format: str, origin: str | None) -> None:
        """Write one "csv" or "text" file per ``feed``, with its rows sorted by ``order``."""
        if origin and files.glob_paths(
            self.spark, f"{self.path}/batch=*/_origin.{origin}"
        ):
            return
        batch = self.next_batch()
        league_lines = lines.select(
            _safe_folder_name(F.col("feed")).alias("league"), "*"
        )
        folder = F.concat(F.lit(f"batch={batch}/_files/league="), "league").alias(
            "folder"
        )

        def write_batch(staged: str) -> None:
            # There are many small files, so the partition count must not depend on data size.
            num_partitions = self.spark.sparkContext.defaultParallelism
            with cached(league_lines.repartition(num_partitions, "feed")) as df:
                self._save(
                    self._batch(df.select("feed", folder).distinct(), batch, None),
                    staged,
                )
                contents = df.sortWithinPartitions(df.columns).drop("feed", "order")
                _write_league_files(contents, file_format, f"{staged}/_files")
            if origin:
                files.make_folder(self.spark, f"{staged}/_origin.{origin}")

        self._publish(batch, write_batch)

    def superseded(self) -> list[str]:
        """List superseded batch folders, excluding any that still hold a league's current file."""
        in_use = (
            self.read().select(F.substring_index("folder", "/", 1)).distinct().collect()
        )
        active_folders = {f"{self.path}/{batch}" for (batch,) in in_use}
        return [
            folder for folder in super().superseded() if folder not in active_folders
        ]


def _write_league_files(contents: DataFrame, file_format: str, folder: str) -> None:
    """Write each ``league``'s contiguous rows to one file under a new staging ``folder``.

    On a local or mounted disk, tasks write the files directly. Hadoop can spawn a process per file
    and folder to set permissions there, and it moves the folders sequentially on commit.
    """
    options = _CSV_OPTIONS if file_format == "csv" else {}
    local_folder = files.local_path(contents.sparkSession, folder)
    if local_folder is None:
        contents.write.save(
            folder, file_format, partitionBy="league", **_NO_CHECKSUM_OPTIONS, **options
        )
        return
    filename = "ledger.csv" if file_format == "csv" else "ledger.txt"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for league, league_rows in groupby(rows, itemgetter(0)):
            league_folder = f"{local_folder}/league={league}"
            os.makedirs(league_folder, exist_ok=True)
            # A retried task replaces its file atomically, and readers skip leftover temp files.
            temp_path = f"{league_folder}/.{uuid.uuid4().hex}"
            with open(temp_path, "xb") as file:
                file.writelines((line or b"") + b"\n" for _, line in league_rows)
            os.replace(temp_path, f"{league_folder}/{filename}")
        yield from ()

    line = (
        F.to_csv(F.struct(*CSV_HEADER), options)
        if file_format == "csv"
        else F.col("text")
    )
    lines = contents.select("league", line.cast("binary").alias("line"))
    lines.mapInArrow(write_partition, lines.schema).write.save(
        format="noop", mode="append"
    )


def _safe_folder_name(feed: Column) -> Column:
    """Build a short, path-safe name from a readable prefix and a hash of the feed name."""
    prefix = F.substring(F.regexp_replace(feed, "[^A-Za-z0-9]+", "-"), 1, 40)
    return F.concat_ws("-", prefix, F.substring(F.sha2(feed, 256), 1, 32))


class CsvLedgerStore:
    """Stores one current CSV file per league, which users may edit or delete between runs.

    Files are never overwritten. ``manifest`` tracks each league's latest file, so reads open only
    those files and an interrupted write loses no data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.manifest = _Manifest(spark, path)

    def read(self, leagues: DataFrame | None = None) -> DataFrame:
        """Read the current ledger for the feeds in ``leagues``, or for all leagues by default."""
        manifest_df = (
            self.manifest.read() if leagues is None else self.manifest.read_for(leagues)
        )
        feeds = {folder: feed for feed, folder in manifest_df.collect()}
        text_df = self._open([f"{self.path}/{folder}" for folder in feeds])
        # The file listing includes zero-byte files, which the reader skips.
        existing = sorted(
            {"/".join(path.split("/")[-4:-1]) for path in text_df.inputFiles()}
        )
        columns = [
            pa.array(names, pa.string())
            for names in (map(feeds.get, existing), existing)
        ]
        folders_df = self.spark.createDataFrame(
            pa.table(columns, names=["feed", "folder"])
        )
        folder = F.regexp_extract(
            "_metadata.file_path", "(batch=[^/]+/[^/]+/[^/]+)/[^/]+$", 1
        )
        text_df = text_df.select(
            folder.alias("folder"), F.col("value").alias("csv_text")
        )
        # Otherwise Spark would launch a task for every few files and reread them on each use.
        text_df = materialize(
            text_df.coalesce(self.spark.sparkContext.defaultParallelism)
        )
        ledger = ledger_from_files(folders_df.join(text_df, "folder", "left"))
        return ledger.withColumn("name", F.translate("name", _LINE_FEED_SYMBOL, "\n"))

    def write(self, ledger: DataFrame, origin: str | None = None) -> None:
        """Replace the files of the leagues in ``ledger``. ``origin`` is an idempotency key."""
        self.manifest.add_files(_to_csv_lines(ledger), "csv", origin)

    def install(self, ledger_files: DataFrame) -> None:
        """Store each (feed, csv_text) as that league's current file, including malformed lines."""
        # Strip the trailing line feed, since the writer appends one.
        text = F.regexp_replace("csv_text", r"\n\z", "").alias("text")
        text_df = ledger_files.select("feed", F.lit(0).alias("order"), text)
        self.manifest.add_files(text_df, "text", origin=None)

    def reset(self, leagues: DataFrame) -> None:
        """Remove the feeds in ``leagues`` from the manifest so that their next poll alerts."""
        self.manifest.write(self.manifest.read().limit(0), cleared=leagues)

    def file_of(self, feed: str) -> str | None:
        """Return the path of a league's current file, or None if it has none."""
        manifest_rows = self.manifest.read().filter(F.col("feed") == feed).collect()
        paths = self._open(
            [f"{self.path}/{row.folder}" for row in manifest_rows]
        ).inputFiles()
        return min(paths, default=None)

    def _open(self, folders: Sequence[str]) -> DataFrame:
        """Read each ledger file as a single row. The glob filter excludes editor backup files."""
        reader = self.spark.read.option("pathGlobFilter", "*.{txt,csv}")
        with overriding(
            self.spark, LISTING_TASKS, self.spark.sparkContext.defaultParallelism
        ):
            try:
                return reader.text(list(folders), wholetext=True)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                existing = [
                    folder for folder in folders if files.glob_paths(self.spark, folder)
                ]
                return reader.text(existing, wholetext=True)
