"""Message topics backed by a Kafka cluster or a folder of Parquet files.

Both backends read rows in ``RECORD_SCHEMA`` and publish rows with ``msg_time``, ``msg_key``,
``msg_value`` and ``headers``, as produced by ``operators.messages.encode``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from sondeline.schema import DEFAULT_TOPIC, MESSAGE_SCHEMA
from sondeline.sources.files import Folder
from sondeline.workspace import unique_name

RECORD_SCHEMA = f"{MESSAGE_SCHEMA}, headers map<string, string>"

_KAFKA_SCHEME = "kafka://"
_KAFKA_READ_OPTIONS = {"startingOffsets": "earliest", "includeHeaders": "true"}
_FOLDER_PARTITIONS = 8
_PUBLICATION_PREFIX = "publication-"


class FolderTopic:
    """A topic stored as Parquet files. Like a broker dump, the folder may hold other topics too."""

    def __init__(self, spark: SparkSession, path: str, name: str = DEFAULT_TOPIC):
        self.spark = spark
        self.path = path
        self.name = name

    def _load(self, reader, path: str) -> DataFrame:
        return (
            reader.schema(RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._load(self.spark.read, self.path).filter(col("topic") == self.name)

    def subscribe(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest message, with at most ``batch_limit`` files per micro-batch."""
        reader = self.spark.readStream
        if batch_limit is not None:
            reader = reader.option("maxFilesPerTrigger", batch_limit)
        return self._load(reader, self.path).filter(col("topic") == self.name)

    def records(
        self, messages: DataFrame, offset: Column, *extra_cols: str
    ) -> DataFrame:
        """Convert messages to this topic's record format, assigning partitions by key hash."""
        return messages.select(
            lit(self.name).alias("topic"),
            expr(f"pmod(hash(msg_key), {_FOLDER_PARTITIONS})").alias("msg_partition"),
            offset.alias("msg_offset"),
            "msg_time",
            "msg_key",
            "msg_value",
            "headers",
            *extra_cols,
        )

    def publish(self, messages: DataFrame, order: str | None = None) -> None:
        """Append the messages atomically, with increasing offsets that may have gaps.

        Offsets follow ``order``, a column of unique non-negative integers, or row order by default.
        """
        folder = Folder(self.spark, self.path)
        publications = [
            name for name in folder.names() if name.startswith(_PUBLICATION_PREFIX)
        ]
        first_offset = 0
        if publications:
            latest_df = self._load(self.spark.read, (folder / publications[-1]).path)
            max_offset = latest_df.agg(F.max("msg_offset")).first()[0]
            first_offset = (
                max(
                    max_offset or 0,
                    int(publications[-1].removeprefix(_PUBLICATION_PREFIX)),
                )
                + 1
            )
        temp_folder = folder / unique_name("_draft")
        relative_offset = col(order) if order else monotonically_increasing_id()
        self.records(
            _sort_within_partitions(messages, order), relative_offset + first_offset
        ).write.parquet(temp_folder.path)
        temp_folder.move_to(folder / f"{_PUBLICATION_PREFIX}{first_offset:019d}")


class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package."""

    connector = "kafka"

    def __init__(
        self, spark: SparkSession, bootstrap_servers: str, name: str = DEFAULT_TOPIC
    ):
        self.spark = spark
        self.servers = bootstrap_servers
        self.name = name

    def _load(self, reader) -> DataFrame:
        reader = reader.format(self.connector).option(
            "kafka.bootstrap.servers", self.servers
        )
        return from_kafka(
            reader.options(subscribe=self.name, **_KAFKA_READ_OPTIONS).load()
        )

    def read(self) -> DataFrame:
        """Read all messages still retained by the broker."""
        return self._load(self.spark.read)

    def subscribe(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest offset, with up to ``batch_limit`` messages per micro-batch."""
        reader = self.spark.readStream
        if batch_limit is not None:
            reader = reader.option("maxOffsetsPerTrigger", batch_limit)
        return self._load(reader)

    def publish(self, messages: DataFrame, order: str | None = None) -> None:
        """Publish with at-least-once delivery. Each task sends in row order, or by ``order``.

        If a well spans several tasks, its messages reach the broker interleaved, and their
        ``headers`` record the original order.
        """
        kafka_df = to_kafka(_sort_within_partitions(messages, order))
        writer = kafka_df.write.format(self.connector).option("topic", self.name)
        writer.option("kafka.bootstrap.servers", self.servers).save(mode="append")


Topic = FolderTopic | KafkaTopic


def _sort_within_partitions(messages: DataFrame, order: str | None) -> DataFrame:
    return messages.sortWithinPartitions(order) if order else messages


def open_topic(spark: SparkSession, address: str, name: str = DEFAULT_TOPIC) -> Topic:
    """Open the topic at ``address``, either ``kafka://host:port[,host:port]`` or a folder path."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopic(spark, address.removeprefix(_KAFKA_SCHEME), name)
    return FolderTopic(spark, address, name)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to ``RECORD_SCHEMA``, keeping the first value per header key."""
    keys = "array_distinct(headers.key)"
    values = f"transform({keys}, k -> string(headers[array_position(headers.key, k) - 1].value))"
    return kafka_df.selectExpr(
        "topic",
        "partition AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS msg_time",
        "key AS msg_key",
        "value AS msg_value",
        f"map_from_arrays({keys}, {values}) AS headers",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. The producer sets the timestamp."""
    headers = "transform(map_entries(headers), h -> struct(h.key AS key, binary(h.value) AS value))"
    return messages.selectExpr(
        "msg_key AS key", "msg_value AS value", f"{headers} AS headers"
    )
