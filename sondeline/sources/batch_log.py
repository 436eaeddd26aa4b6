"""A Parquet streaming sink that appends each micro-batch exactly once."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sondeline.session import file_listing_settings, tuned
from sondeline.sources.files import Folder
from sondeline.sources.tables import empty_table


class BatchLog:
    """A table partitioned by ``batch_id``, so a retried batch overwrites its previous attempt.

    If the schema has an ``ingest_date`` or a time ``slot`` column, it is partitioned by that first.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, batch_id bigint"
        self._columns = StructType.fromDDL(self._schema).names

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the output of the given micro-batch."""
        partition_columns = [
            name
            for name in ("ingest_date", "slot", "batch_id")
            if name in self._columns
        ]
        (
            df.withColumn("batch_id", lit(batch_id))
            .selectExpr(*self._columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_columns)
            .parquet(self._folder.path)
        )

    def read(self, slots: Collection[int] | None = None) -> DataFrame:
        """Read the given slots, or the whole table by default, including the ``batch_id`` column."""
        base_path = self._folder.path
        partition_dirs = self._folder.names()
        if slots is None:
            paths = [base_path] if partition_dirs else []
        else:
            # Pass explicit partition paths so that Spark does not list the files of other slots.
            requested_dirs = {f"slot={slot}" for slot in slots}
            paths = [
                f"{base_path}/{name}"
                for name in partition_dirs
                if name in requested_dirs
            ]
        if not paths:
            return empty_table(self.spark, self._schema)
        reader = self.spark.read.schema(self._schema).option("basePath", base_path)
        with tuned(self.spark, file_listing_settings(self.spark)):
            return reader.parquet(*paths).selectExpr(*self._columns)
