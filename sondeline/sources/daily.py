"""Catalog tables partitioned by ingest date."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sondeline.sources.files import Folder
from sondeline.workspace import unique_name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class DailyTable:
    """A Parquet table ``namespace.table`` under ``warehouse``, partitioned by ``ingest_date``."""

    def __init__(self, spark: SparkSession, warehouse: str, name: str, schema: str):
        self.spark = spark
        self.name = name
        self._namespace, _, table = name.rpartition(".")
        if not self._namespace:
            raise ValueError(f"The table name {name!r} has no namespace.")
        self._namespace_folder = Folder(spark, warehouse) / self._namespace
        self._folder = self._namespace_folder / table
        self._schema = schema

    def ensure(self) -> None:
        """Create the namespace and table if they do not exist, recovering existing partitions."""
        if self.spark.catalog.tableExists(self.name):
            self._check_existing()
            return
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._namespace} "
            f"LOCATION {_quote_literal(self._namespace_folder.uri)}"
        )
        self._folder.create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._schema}) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (ingest_date date) "
            f"LOCATION {_quote_literal(self._folder.uri)}"
        )
        if self._folder.names():
            self.spark.catalog.recoverPartitions(self.name)

    def _check_existing(self) -> None:
        # Without dynamic partition overwrite, replacing one partition would delete all the others.
        ddl = self.spark.sql(f"SHOW CREATE TABLE {self.name}").first()[0]
        if "'partitionoverwritemode' = 'dynamic'" not in ddl.lower():
            raise ValueError(f"{self.name} exists without dynamic partition overwrite.")

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``, rebalancing to control file size."""
        df = df.select(self.spark.table(self.name).columns).hint(
            "rebalance", "ingest_date"
        )
        df.write.insertInto(self.name, overwrite=True)

    def append_once(self, df: DataFrame, idempotency_key: str) -> None:
        """Append ``df`` to its date partitions, unless ``idempotency_key`` was already used.

        Files are fully staged and then moved into place. A retry only moves the remaining files,
        so no file is ever overwritten and a stream reading the table sees each row exactly once.
        """
        staging_root = self._folder / "_appended"
        if not staging_root.holds(idempotency_key):
            temp_dir = staging_root / unique_name("draft")
            df = df.select(self.spark.table(self.name).columns)
            df.write.partitionBy("ingest_date").parquet(temp_dir.path)
            temp_dir.move_to(staging_root / idempotency_key)
        partitions = (staging_root / idempotency_key).names()
        for partition in partitions:
            staged_dir = staging_root / f"{idempotency_key}/{partition}"
            target_dir = self._folder / partition
            target_dir.create()
            for name in staged_dir.names():
                staged_dir.move_entry(name, target_dir)
        if partitions:
            partition_specs = (
                f"PARTITION (ingest_date = '{name.partition('=')[2]}')"
                for name in partitions
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days, or the whole table by default. Missing partitions return no rows."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return df if days is None else df.filter(col("ingest_date").isin(list(days)))
