"""Read raw files as input tables, for a fetcher that saves one file per page or ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PAGE_PATH_PATTERN = (
    r"/([^/]+)/(\d+)_(\d{4}-\d\d-\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d+)?)\.html$"
)


def _read_whole_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    # The path is a URI, where "+" is literal. Escape it so url_decode does not turn it into a space.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return files_df.select(path.alias("path"), "value")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pages saved as ``<feed>/<page_id>_2024-01-15T073005.25.html``. Other names are an error."""

    def extract_group(index: int) -> Column:
        path_error = F.raise_error(F.concat(F.lit("misnamed page file: "), "path"))
        extracted = F.regexp_extract("path", _PAGE_PATH_PATTERN, index)
        return F.when(extracted == "", path_error).otherwise(extracted)

    timestamp_str = F.format_string(
        "%s %s:%s:%s", *(extract_group(index) for index in range(3, 7))
    )
    return _read_whole_files(spark, folder, ".html").select(
        extract_group(2).cast("long").alias("page_id"),
        extract_group(1).alias("feed"),
        timestamp_str.cast("timestamp_ntz").alias("time_fetched"),
        F.col("value").alias("html"),
    )


def read_ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read free-agent ledgers saved as ``<feed>.csv`` into (feed, csv_text) rows."""
    feed = F.regexp_extract("path", r"([^/]*)\.csv$", 1).alias("feed")
    return _read_whole_files(spark, folder, ".csv").select(
        feed, F.col("value").alias("csv_text")
    )
