"""Table maintenance for the raw store, the merged log and the version history."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from sondeline.functions.clock import utc_day_end
from sondeline.operators.groups import keep_last
from sondeline.operators.versions import HISTORY_SCHEMA, extend_history
from sondeline.operators.view import (
    filter_by_ingest_date,
    latest_per_depth,
    filter_valid_depths,
)
from sondeline.schema import (
    DEPTH_KEY,
    MEASUREMENT_COLUMNS,
    SAMPLE_SCHEMA,
    double_columns_ddl,
)
from sondeline.sources.snapshots import KeyedTable, SnapshotTable, depth_buckets
from sondeline.workspace import materialize


class RawStore:
    """Raw samples partitioned by ingest date. Compaction is safe with concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(
            spark, path, f"{SAMPLE_SCHEMA}, ingest_date date", "ingest_date"
        )

    def store(self, samples: DataFrame, days: Collection[date] | None = None) -> None:
        """Overwrite the partitions for ``days`` (default: every ingest date in ``samples``)."""
        filtered_df = filter_by_ingest_date(samples, days)
        self.table.replace(filtered_df, self.table.partitions_of(filtered_df))

    def compact(self) -> DataFrame:
        """Deduplicate on well and all measurements across partitions, keeping the latest arrival.

        All partitions are replaced atomically, so an interrupted run leaves the table unchanged.
        Returns the row counts before and after compaction for each ingest date and well.
        """
        before_df = self.table.read()
        self.table.replace(
            keep_last(before_df, [*MEASUREMENT_COLUMNS, "well_id"], ["seq"])
        )

        group_keys = ["ingest_date", "well_id"]
        after_counts_df = (
            self.table.read()
            .groupBy(*group_keys)
            .agg(
                count("*").alias("rows_after"),
                F.min("seq").alias("min_seq"),
                F.max("seq").alias("max_seq"),
            )
        )
        before_counts_df = before_df.groupBy(*group_keys).agg(
            count("*").alias("rows_before")
        )
        return before_counts_df.join(after_counts_df, group_keys, "left").fillna(
            {"rows_after": 0}
        )


class MergedLog:
    """Table with one row per well and depth, where readings from files override streamed ones.

    ``outcome`` records the last merge action applied to a row, or ``kept`` if there has been none.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"well_id string, {double_columns_ddl(MEASUREMENT_COLUMNS)}, outcome string, file_id bigint"
        self.table = KeyedTable(spark, path, schema, depth_buckets(spark), DEPTH_KEY)

    def start_from(self, samples: DataFrame) -> None:
        """Overwrite the table with the latest streamed row for each well and depth."""
        latest_df = latest_per_depth(filter_valid_depths(samples)).selectExpr(
            "well_id",
            *MEASUREMENT_COLUMNS,
            "'kept' AS outcome",
            "bigint(NULL) AS file_id",
        )
        self.table.replace(latest_df)

    def merge_files(self, file_samples: DataFrame) -> None:
        """Upsert the latest delivered sample for each depth, at the store's 32-bit precision."""
        rounded_df = file_samples.withColumns(
            {c: expr(f"double(float({c}))") for c in MEASUREMENT_COLUMNS}
        )
        order_cols = ["delivered_at", "file_id", "line_no"]
        latest_df = materialize(
            keep_last(filter_valid_depths(rounded_df), DEPTH_KEY, order_cols)
        )
        existing_df = materialize(self.table.matching(latest_df, DEPTH_KEY))
        matched_df = existing_df.selectExpr(*DEPTH_KEY, "'replaced' AS outcome")
        upserts_df = latest_df.join(matched_df, list(DEPTH_KEY), "left").fillna(
            {"outcome": "inserted"}
        )
        self.table.exchange(existing_df, upserts_df)


class VersionHistory:
    """Version history (SCD Type 2) of each depth's readings. Days are loaded once, in order."""

    def __init__(self, spark: SparkSession, path: str):
        key_cols = [*DEPTH_KEY, "version_no"]
        self.table = KeyedTable(
            spark, path, HISTORY_SCHEMA, depth_buckets(spark), key_cols
        )

    @property
    def last_day(self) -> date | None:
        """The latest date included in the history."""
        label = self.table.current.label
        return None if label is None else date.fromisoformat(label)

    def extend(self, samples: DataFrame, through: date) -> None:
        """Merge samples ingested after ``last_day``, up to and including ``through``.

        The data for ``through`` must be complete.
        """
        new_df = filter_valid_depths(samples).filter(
            col("ingested_at") < utc_day_end(through)
        )
        if self.last_day is not None:
            new_df = new_df.filter(col("ingested_at") >= utc_day_end(self.last_day))
        if not new_df.isEmpty():
            current_df = materialize(
                self.table.matching(new_df, DEPTH_KEY).filter("is_current")
            )
            self.table.exchange(
                current_df, extend_history(current_df, new_df), through.isoformat()
            )
