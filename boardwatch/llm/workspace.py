"""Intermediate tables for operators, written to shared storage so they survive executor loss.

A materialized table also has a known size and no partitioning, so adaptive query execution is free
to split skewed keys when joining with it.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from boardwatch.session import overriding, get_work_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet and reload it. The files are kept, as the result reads from them."""
    return _write_and_reload(df, get_work_folder(df.sparkSession, purpose))


class Workspace:
    """Temporary directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = get_work_folder(spark, purpose)
        self._numbers = count()

    def new_path(self) -> str:
        """Return an unused path in the workspace."""
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize ``df`` in the workspace, so it is computed only once."""
        return _write_and_reload(df, self.new_path())

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        folder.getFileSystem(hadoop_conf).delete(folder, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with overriding(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
