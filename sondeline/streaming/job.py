"""Base classes and helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sondeline.operators.groups import keep_last
from sondeline.session import state_store_settings, tuned
from sondeline.sources.batch_log import BatchLog


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output under one shared ``folder``.

    A new instance on the same folder resumes from the checkpoint. Spark then replays the
    interrupted batch, so ``process`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``process``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from storage."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 second"``, else ``availableNow``."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        """Run until termination. Without an interval, process the available input and return."""
        self.start(stream, every).awaitTermination()


class AppendJob(StreamJob):
    """A job that appends each batch's output to a table.

    If ``key`` is set, each output row is an upsert that supersedes earlier rows with that key. The
    cost of a batch then scales with the rows it changes, not with the size of the full result.
    """

    schema: str
    key: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = BatchLog(spark, f"{folder}/output", self.schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.output.put(batch, batch_id)

    def result(self) -> DataFrame:
        df = self.output.read()
        return (keep_last(df, self.key, ["batch_id"]) if self.key else df).drop(
            "batch_id"
        )


class StatefulJob(AppendJob):
    """A job whose streaming query stores keyed state in RocksDB on the executors' disks.

    A rig can be offline for days and then send its backlog, so by default late rows are never
    dropped and state never expires. Setting ``max_lateness`` adds a watermark, which bounds the
    state at the cost of dropping late rows.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ):
        super().__init__(spark, folder)
        self.max_lateness = max_lateness

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        with tuned(self.spark, state_store_settings(self.spark)):
            return super().start(stream, every)

    def _watermarked(self, stream: DataFrame, time_col: str) -> DataFrame:
        return (
            stream.withWatermark(time_col, self.max_lateness)
            if self.max_lateness
            else stream
        )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch, allowing AQE to coalesce its partitions, and unpersist it on exit."""
    cache_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with tuned(batch.sparkSession, cache_settings):
        try:
            yield batch.persist()
        finally:
            batch.unpersist()


def batch_label(batch: DataFrame, batch_id: int) -> str:
    """Return a label for the current batch that is stable across retries and unique across jobs.

    Batch ids restart from 0 with a new checkpoint, so on their own they can collide in a shared
    table.
    """
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id}-{batch_id}"
