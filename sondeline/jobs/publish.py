"""Publish a folder of LAS files to the sample topic, and run the end-to-end pipeline."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, from_json

from sondeline.functions.barrier import pushdown_barrier
from sondeline.operators.las_data import is_valid_sample, extract_measures
from sondeline.operators.messages import encode, with_well_id
from sondeline.operators.statistics import compute_curve_statistics
from sondeline.schema import MEASUREMENT_COLUMNS, double_columns_ddl
from sondeline.sources.las_folder import read_data_lines
from sondeline.sources.topic import FolderTopic, Topic
from sondeline.streaming.consumer import ENRICHED_TABLE, RAW_TABLE, TopicConsumer

logger = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    """Counts of data lines loaded and of valid lines published as messages."""

    data_lines: int
    messages: int


def publish_las_folder(
    spark: SparkSession, las_folder: str, topic: Topic
) -> PublishResult:
    """Publish each valid data line as a JSON message keyed by well, in delivery and line order.

    The message timestamp is the file's delivery time, and the headers identify the file and line.
    Every call publishes all files; use ``streaming.consumer.LasFolderLoader`` for incremental loads.
    """
    observation = Observation()
    metrics = [count("*").alias("data_lines"), count_if("loads").alias("messages")]
    lines_df = read_data_lines(spark, las_folder, in_turn=True).withColumn(
        "loads", pushdown_barrier(is_valid_sample())
    )
    samples_df = extract_measures(
        lines_df.observe(observation, *metrics).filter("loads")
    )
    topic.publish(
        encode(samples_df, "delivered_at", ["file_id", "line_no"]), order="turn"
    )
    result = PublishResult(**observation.get)
    logger.info("Loaded %d data lines and published %d messages.", *result)
    return result


def read_published_samples(topic: Topic) -> DataFrame:
    """Read samples sent by ``publish_las_folder`` at full precision, with source file and line."""
    return (
        with_well_id(topic.read())
        .withColumn(
            "sample",
            from_json(
                col("msg_value").cast("string"), double_columns_ddl(MEASUREMENT_COLUMNS)
            ),
        )
        .selectExpr(
            "bigint(headers['file_id']) AS file_id",
            "bigint(headers['line_no']) AS line_no",
            "well_id",
            "sample.*",
        )
    )


def run_all_stages(
    spark: SparkSession,
    las_folder: str,
    work_folder: str,
    raw_table: str = RAW_TABLE,
    enriched_table: str = ENRICHED_TABLE,
) -> DataFrame:
    """Publish LAS files, consume them into the daily tables, and return the view's statistics.

    The topic, the consumer checkpoint and the tables are all stored under ``work_folder``.
    """
    topic = FolderTopic(spark, f"{work_folder}/topic")
    publish_las_folder(spark, las_folder, topic)
    consumer = TopicConsumer(spark, work_folder, raw_table, enriched_table)
    consumer.run(topic.subscribe())
    # Offsets increase in delivery order, so they identify the latest sample for each depth.
    return compute_curve_statistics(
        consumer.result().withColumnRenamed("msg_offset", "seq")
    )
