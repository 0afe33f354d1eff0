"""Input tables and their declared schemas. Schemas are never inferred from the files."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from boardwatch.session import SQL_DEFAULTS, set_defaults
from boardwatch.sources import files


@dataclass(frozen=True)
class InputTable:
    """A Parquet table stored as ``<name>.parquet`` in a data folder.

    Reads union it with the job output folders listed in ``continued_in``, which may be its only
    source of data. An ``optional`` table is read as empty until it is created.
    """

    name: str
    schema: str
    optional: bool = False
    continued_in: tuple[str, ...] = ()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data folder."""
        paths = [
            f"{data_dir}/{part}"
            for part in (f"{self.name}.parquet", *self.continued_in)
        ]
        read_paths = [path for path in paths if files.glob_paths(spark, path)] or paths[
            :1
        ]
        dfs = (self.read_path(spark, path) for path in read_paths)
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file, folder or glob, keeping the ``fetch_date`` partition column if present.

        Also applies the task size settings in ``SQL_DEFAULTS`` to externally created sessions.
        """
        set_defaults(spark, SQL_DEFAULTS)
        paths = [] if self.optional and not files.glob_paths(spark, path) else [path]
        df = spark.read.schema(self.schema).parquet(*paths)
        return df.selectExpr(*self.columns, *({"fetch_date"} & {*df.columns}))

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return [field.split()[0] for field in self.schema.split(",")]


PAGE_SCHEMA = "page_id bigint, feed string, time_fetched timestamp_ntz, html string"

FEEDS = InputTable(
    "feeds",
    "feed string, kind string, trend_feed string, recipient string, sender string,"
    " poll_minutes array<int>",
)
HISTORY = InputTable(
    "trend_snapshots",
    "feed string, time_fetched timestamp_ntz, buzz_index bigint, player string,"
    " team_position string, drops bigint, adds bigint, total bigint, time_stored timestamp_ntz",
    continued_in=("trends/history", "late-history"),
)
LISTINGS = InputTable(
    "listings",
    "feed string, time_fetched timestamp_ntz, row_pos bigint, player string, agent_type string,"
    " pct_rost double",
    continued_in=("leagues/listings",),
)
TREND_PAGES = InputTable("trend_pages", PAGE_SCHEMA)
LISTING_PAGES = InputTable("listing_pages", PAGE_SCHEMA)
BUZZ_LEDGER = InputTable(
    "buzz_ledger",
    "feed string, player string, time_fetched timestamp_ntz",
    optional=True,
    continued_in=("trends/ledger",),
)
COOLDOWN_FILES = InputTable(
    "cooldown_files", "feed string, csv_text string", optional=True
)
