"""Quarantine invalid input records so they can be inspected and replayed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from sondeline.operators.las_data import rejected_lines
from sondeline.operators.messages import validate
from sondeline.sources.files import Folder


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the rejected LAS data lines to a new table at ``path``, and return that table."""
    rejected_df = rejected_lines(lines)
    rejected_df.hint("rebalance").write.parquet(path)
    return lines.sparkSession.read.schema(rejected_df.schema).parquet(path)


def quarantine_messages(messages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Split messages into new accepted and quarantine tables under ``path``, preserving raw bytes.

    Both tables are written in a single pass and returned as ``(accepted, quarantine)``.
    """
    spark = messages.sparkSession
    validated_df = validate(messages)
    target_table = when(col("reason").isNull(), "accepted").otherwise("quarantine")
    validated_df.withColumn("table", target_table).write.partitionBy("table").parquet(
        path
    )

    def read_partition(table_name: str) -> DataFrame:
        folder = Folder(spark, path) / f"table={table_name}"
        folder.create()
        return spark.read.schema(validated_df.schema).parquet(folder.path)

    return read_partition("accepted").select(messages.columns), read_partition(
        "quarantine"
    )
