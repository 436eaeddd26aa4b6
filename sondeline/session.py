"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression takes longer than building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch generates more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation on, each stream gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Job defaults, applied with ``tuned``. Results do not depend on these settings or on ANSI mode.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(app_name: str = "sondeline") -> SparkSession:
    """Return the active session or create one. Master and memory are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def parallelism(spark: SparkSession) -> int:
    """Return the target task count, allowing for cluster executors that have not started yet."""
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return cores if is_local(spark) else max(cores, shuffle_partitions)


def file_listing_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings that run parallel file listing with one task per core instead of per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(spark)
    }


def state_store_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings for an off-heap RocksDB state store with changelog checkpointing."""
    prefix = "spark.sql.streaming.stateStore"
    return {
        f"{prefix}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        # The state partition count is fixed on the first run; adaptive execution cannot change it.
        "spark.sql.shuffle.partitions": parallelism(spark),
    }


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply ``settings``, without overriding any that the user has already set."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
