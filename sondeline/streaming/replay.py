"""Replay stored tables as streams to backfill a streaming job or a topic."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, floor, unix_micros

from sondeline.operators.groups import lookup_join
from sondeline.operators.messages import encode, with_well_id
from sondeline.operators.series import with_group_rank
from sondeline.schema import DEFAULT_TOPIC, SAMPLE_SCHEMA
from sondeline.sources.files import Folder
from sondeline.sources.topic import FolderTopic, Topic
from sondeline.streaming.job import AppendJob, StreamJob
from sondeline.workspace import staging_folder, unique_name

NUM_WAVES = 3
NUM_RELEASES = 10

# Size of the offset range reserved for each release.
_OFFSETS_PER_RELEASE = 2**41


def read_parquet_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the Parquet files under ``folder`` recursively as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def assign_waves_by_time(
    df: DataFrame, time_col: str, num_waves: int = NUM_WAVES
) -> DataFrame:
    """Add a ``wave`` column that splits the time range evenly. Equal timestamps share a wave."""
    ts = unix_micros(time_col)
    min_ts, max_ts = (bound or 0 for bound in df.agg(F.min(ts), F.max(ts)).first())
    return df.withColumn(
        "wave", floor((ts - min_ts) / (max_ts - min_ts + 1) * num_waves)
    )


def assign_waves_by_offset(
    messages: DataFrame, num_waves: int = NUM_WAVES
) -> DataFrame:
    """Add a ``wave`` column that splits each partition's offset range evenly, in broker order."""
    keys = ["topic", "msg_partition"]
    offset_ranges = messages.groupBy(*keys).agg(
        expr("double(min(msg_offset)) AS lowest"),
        expr("double(max(msg_offset)) AS highest"),
    )
    wave_expr = (
        f"floor((msg_offset - lowest) / (highest - lowest + 1) * {num_waves}) AS wave"
    )
    return lookup_join(messages, offset_ranges, keys).selectExpr(
        *messages.columns, wave_expr
    )


class Replay:
    """Moves waves (batches of files) one by one from ``pending`` to the stream source ``live``.

    The two folders are the only state, so a resumed replay never releases a wave twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        self.pending = self._folder / "pending"
        self.live = self._folder / "live"
        self.live.create()

    @property
    def is_staged(self) -> bool:
        """Whether all waves have been written."""
        return self._folder.holds("pending")

    def stage(self, df: DataFrame) -> None:
        """Stage ``df`` partitioned by ``wave``. An interrupted write leaves nothing pending."""
        temp_folder = self._folder / unique_name("draft")
        df.write.partitionBy("wave").parquet(temp_folder.path)
        temp_folder.move_to(self.pending)

    def samples(self) -> DataFrame:
        """Read the released rows as a stream of samples."""
        return read_parquet_stream(self.live.spark, self.live.path, SAMPLE_SCHEMA)

    def topic(self, name: str = DEFAULT_TOPIC) -> FolderTopic:
        """Return the topic ``name``, backed by the released messages."""
        return FolderTopic(self.live.spark, self.live.path, name)

    def release(self, publish: Callable[[Folder], None] | None = None) -> bool:
        """Release the next wave, passing it to ``publish`` first. Return False if none is left."""
        pending_waves = [
            int(name.removeprefix("wave=")) for name in self.pending.names()
        ]
        if pending_waves:
            wave_folder = self.pending / f"wave={min(pending_waves)}"
            if publish is not None:
                publish(wave_folder)
            wave_folder.move_to(self.live / f"wave-{min(pending_waves):06d}")
        return bool(pending_waves)


def run_waves(job: StreamJob, stream: DataFrame, *replays: Replay) -> DataFrame:
    """Advance the replays in lockstep, restart the job for each wave, and return its result."""
    while sum(replay.release() for replay in replays):
        job.run(stream)
    return job.result()


@contextmanager
def replayed(df: DataFrame) -> Iterator[Replay]:
    """Yield a temporary replay staged from ``df``, which must have a ``wave`` column."""
    with staging_folder(df.sparkSession, "replay") as folder:
        replay = Replay(df.sparkSession, folder.path)
        replay.stage(df)
        yield replay


def replay_samples(job: StreamJob, samples: DataFrame) -> DataFrame:
    """Run stored samples through a job in ingestion order, and return its result."""
    with replayed(assign_waves_by_time(samples, "ingested_at")) as replay:
        return run_waves(job, replay.samples(), replay)


def replay_messages(
    job: StreamJob, messages: DataFrame, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Run one topic of a broker dump through a job in offset order, and return its result."""
    with replayed(assign_waves_by_offset(messages)) as replay:
        return run_waves(job, replay.topic(topic).subscribe(), replay)


class ThrottledBackfill:
    """Backfills a topic from stored samples, one bounded batch (a release) at a time.

    Each release holds the next equal fraction of every well's samples, which preserves per-well
    order without one well blocking another. Releases go to a topic under ``folder``. If ``broker``
    is set, each is published there first, at least once: a failure in between republishes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: str = DEFAULT_TOPIC,
        broker: Topic | None = None,
    ):
        self._replay = Replay(spark, folder)
        self._broker = broker
        self.topic = self._replay.topic(topic)

    def stage(self, samples: DataFrame, releases: int = NUM_RELEASES) -> None:
        """Deduplicate the samples and stage all releases, unless they are already staged."""
        if self._replay.is_staged:
            return
        release_no = expr(f"{releases} * (rank_no - 1) div group_rows + 1")
        ranked = with_group_rank(
            samples.dropDuplicates(["well_id", "seq"]), ["well_id"], ["seq"]
        )
        messages = encode(
            ranked.withColumns({"release_no": release_no, "wave": release_no}),
            "ingested_at",
            ["release_no", "seq"],
        )
        offset = expr(f"release_no * {_OFFSETS_PER_RELEASE}L + table_row")
        self._replay.stage(self.topic.records(messages, offset, "wave"))

    def release(self) -> bool:
        """Publish the next release. Return False if none is left."""
        return self._replay.release(self._send if self._broker else None)

    def _send(self, wave_folder: Folder) -> None:
        messages = FolderTopic(
            wave_folder.spark, wave_folder.path, self.topic.name
        ).read()
        self._broker.publish(messages.orderBy("msg_offset"))

    def feed(self, consumer: StreamJob, releases: int = NUM_RELEASES) -> None:
        """Publish up to ``releases`` releases, waiting for the consumer to process each one."""
        query = consumer.start(self.topic.subscribe(), every="0 seconds")
        try:
            query.processAllAvailable()
            for _ in range(releases):
                if not self.release():
                    break
                query.processAllAvailable()
        finally:
            query.stop()


class ReleaseCounter(AppendJob):
    """Counts the messages received per well and backfill release."""

    schema = "well_id string, release_no int, messages bigint, min_seq bigint, max_seq bigint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_well_id(stream).selectExpr(
            "well_id",
            "int(headers['release_no']) AS release_no",
            "bigint(headers['seq']) AS seq",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("well_id", "release_no").agg(
            count("*").alias("messages"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
        self.output.put(counts, batch_id)

    def result(self) -> DataFrame:
        # Folder moves are not atomic on object stores, so a release may span two micro-batches.
        return (
            self.output.read()
            .groupBy("well_id", "release_no")
            .agg(
                F.sum("messages").alias("messages"),
                F.min("min_seq").alias("min_seq"),
                F.max("max_seq").alias("max_seq"),
            )
        )
