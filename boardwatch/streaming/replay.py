"""Replay stored rows through the streaming jobs, to test them or rebuild their tables."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.times import timestamp_literal
from boardwatch.session import run_concurrently, overriding
from boardwatch.sources import files
from boardwatch.streaming.runner import BatchHandler, Stream, read_stream

DEFAULT_NUM_LOADS = 3

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def _build_load_filters(df: DataFrame, time_col: str, loads: int) -> list[Column]:
    """Build range filters on ``time_col`` with similar row counts. Equal timestamps stay together."""
    quantiles = [i / loads for i in range(loads)]
    start_times = df.agg(F.percentile_approx(time_col, quantiles, 100)).first()[0] or []
    start_filters = [
        F.lit(True),
        *(F.col(time_col) >= timestamp_literal(start) for start in start_times[1:]),
        F.lit(False),
    ]
    return [
        current_filter & ~next_filter
        for current_filter, next_filter in pairwise(start_filters)
    ]


def split_into_loads(
    df: DataFrame, time_col: str, loads: int = DEFAULT_NUM_LOADS
) -> list[DataFrame]:
    """Split ``df`` into consecutive loads by ``time_col``."""
    return [
        df.filter(condition) for condition in _build_load_filters(df, time_col, loads)
    ]


@dataclass(frozen=True)
class _ReplayStage:
    """A stream and the input directories it reads replayed rows from."""

    stream: Stream
    inboxes: list[str]

    def take(self, load_id: int) -> None:
        spark = self.stream.rows.sparkSession
        partition = f"load={load_id}"
        for input_dir in self.inboxes:
            if files.glob_paths(spark, f"{input_dir}/_waiting/{partition}"):
                files.publish(
                    spark,
                    f"{input_dir}/_waiting/{partition}",
                    f"{input_dir}/{partition}",
                )
        self.stream.catch_up()


class Replay:
    """Replay stored rows through chained streams load by load, keeping all files in ``folder``."""

    def __init__(self, folder: str, loads: int = DEFAULT_NUM_LOADS) -> None:
        self.folder, self.loads = folder, loads
        self._stages: list[_ReplayStage] = []
        self._inboxes: list[str] = []

    def source(self, df: DataFrame, time_col: str = "time_fetched") -> DataFrame:
        """Stage ``df`` unchanged as a stream in ``time_col`` order, for the next call to ``add``."""
        input_dir = f"{self.folder}/inboxes/{len(self._stages)}-{len(self._inboxes)}"
        load_filters = enumerate(_build_load_filters(df, time_col, self.loads))
        load_id = F.coalesce(*(F.when(condition, i) for i, condition in load_filters))
        # One concurrent file writer per load lets tasks skip sorting by the partition column.
        with overriding(df.sparkSession, _MAX_FILE_WRITERS_CONF, self.loads + 1):
            df.withColumn("load", load_id).write.partitionBy("load").parquet(
                f"{input_dir}/_waiting"
            )
        self._inboxes.append(input_dir)
        return read_stream(df.sparkSession, input_dir, df.schema)

    def add(self, stream_df: DataFrame, handler: BatchHandler) -> None:
        """Add a stage running ``handler`` on ``stream_df``, which may read upstream stages' tables."""
        stream = Stream(
            stream_df, handler, f"{self.folder}/checkpoints/{len(self._stages)}"
        )
        self._stages.append(_ReplayStage(stream, self._inboxes))
        self._inboxes = []

    def run(self) -> None:
        """Restart each stage from its checkpoint once per load, one load behind the previous stage."""
        spark = self._stages[0].stream.rows.sparkSession
        for step in range(self.loads + len(self._stages) - 1):
            tasks = [
                partial(stage.take, step - lag)
                for lag, stage in enumerate(self._stages)
                if 0 <= step - lag < self.loads
            ]
            run_concurrently(spark, *tasks)
