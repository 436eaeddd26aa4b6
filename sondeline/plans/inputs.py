"""Readers for the input DataFrames shared by most queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sondeline.operators.view import clean_log, current_view
from sondeline.schema import DEFAULT_TOPIC
from sondeline.sources.tables import read_table


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log samples."""
    return read_table(spark, data_dir, "log_samples")


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned logs for all wells."""
    return clean_log(samples(spark, data_dir))


def view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned logs filtered to the viewer's depth range."""
    return current_view(samples(spark, data_dir))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sample topic's messages from the broker dump."""
    return read_table(spark, data_dir, "log_messages").filter(
        col("topic") == DEFAULT_TOPIC
    )


def las_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered LAS files."""
    return read_table(spark, data_dir, "las_files")


def wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well metadata table."""
    return read_table(spark, data_dir, "wells")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the display settings for each plotted curve."""
    return read_table(spark, data_dir, "curve_catalog")
