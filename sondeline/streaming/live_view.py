"""Incrementally maintain the viewer's accumulated log and its statistics from a sample stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from sondeline.operators.groups import lookup_join
from sondeline.operators.statistics import PANEL_ROWS, compute_curve_statistics
from sondeline.operators.view import nullify_sentinels, enrich, filter_valid_depths
from sondeline.schema import (
    DEPTH_KEY,
    ENRICHED_COLUMNS,
    VIEW_WINDOW,
    DepthWindow,
    double_columns_ddl,
)
from sondeline.sources.snapshots import (
    BAND_METRES,
    KeyedTable,
    depth_buckets,
    well_buckets,
)
from sondeline.streaming.job import StreamJob
from sondeline.workspace import materialize


class LiveView(StreamJob):
    """Keep the row with the highest ``seq`` for each well and depth in the window.

    Merges are idempotent and independent of batch order. Each batch is appended without reading
    or rewriting existing rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window: DepthWindow = VIEW_WINDOW
    ):
        super().__init__(spark, folder)
        self.window = window
        schema = f"well_id string, seq bigint, {double_columns_ddl(ENRICHED_COLUMNS)}"
        buckets = depth_buckets(spark)
        self.view = KeyedTable(
            spark, f"{folder}/view", schema, buckets, DEPTH_KEY, ["seq"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        enriched_df = nullify_sentinels(
            enrich(filter_valid_depths(stream, self.window))
        )
        return enriched_df.selectExpr("well_id", "seq", *ENRICHED_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(batch)

    def merge(self, updates: DataFrame) -> None:
        """Upsert the enriched rows in ``updates`` that fall within the depth window."""
        self.view.upsert(
            filter_valid_depths(updates, self.window).select(
                "well_id", "seq", *ENRICHED_COLUMNS
            )
        )

    def result(self) -> DataFrame:
        return self.view.read()


class LiveStatistics(LiveView):
    """Maintain the live view along with per-well statistics from ``compute_curve_statistics``.

    Superseded rows must be excluded and quartiles cannot be updated incrementally, so the
    statistics are recomputed from the view, but only for the wells affected by a batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window: DepthWindow = VIEW_WINDOW
    ):
        super().__init__(spark, folder, window)
        _, *stat_cols = PANEL_ROWS.values()
        schema = (
            f"well_id string, curve string, n bigint, {double_columns_ddl(stat_cols)}"
        )
        layout = schema, well_buckets(spark), ["well_id", "curve"]
        self.statistics = KeyedTable(spark, f"{folder}/statistics", *layout)

    def merge(self, updates: DataFrame) -> None:
        is_initial_load = not self.view.current.folders
        super().merge(updates)
        logs = (
            self.view.contenders()
            if is_initial_load
            else self._logs_touched_by(updates)
        )
        # The statistics use only the row with the highest ``seq`` at each depth.
        logs = logs.withColumn("seq", col("precedence"))
        self.statistics.upsert(compute_curve_statistics(logs, self.window))

    def _logs_touched_by(self, updates: DataFrame) -> DataFrame:
        wells = materialize(updates.select("well_id").distinct())
        top, base = (int(depth // BAND_METRES) * BAND_METRES for depth in self.window)
        band_tops = expr(f"explode(sequence({top}, {base}, {BAND_METRES}))")
        buckets = self.view.partitions_of(wells.withColumn("depth", band_tops))
        return lookup_join(
            self.view.contenders(buckets), wells, ["well_id"], "left_semi"
        )

    def result(self) -> DataFrame:
        return self.statistics.read()
