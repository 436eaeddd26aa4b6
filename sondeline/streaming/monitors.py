"""Running aggregates and alerts that keep their state in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, floor

from sondeline.functions.readings import reading
from sondeline.operators.messages import decode
from sondeline.operators.tracks import resolve_curve_styles
from sondeline.operators.view import clean_readings, filter_valid_depths
from sondeline.schema import (
    CURVES,
    DERIVED_COLUMNS,
    MEASUREMENT_COLUMNS,
    VIEW_WINDOW,
    DepthWindow,
)
from sondeline.streaming.job import StatefulJob

# Deduplication key. Duplicates share a timestamp, and including it lets a watermark evict state.
_ARRIVAL_COLUMNS = ["well_id", "seq", "ingested_at"]


class FeedHealth(StatefulJob):
    """Aggregates message volume, unreadable message count and depth range per well and hour."""

    key = ("well_id", "hour_start")
    schema = (
        "well_id string, hour_start timestamp, messages bigint, value_bytes bigint, "
        "no_depth bigint, min_depth double, max_depth double"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            decode(self._watermarked(stream, "msg_time"), ["depth"])
            .withColumn("depth", reading("depth"))
            .groupBy("well_id", F.window("msg_time", "1 hour"))
            .agg(
                count("*").alias("messages"),
                F.expr("sum(coalesce(length(msg_value), 0))").alias("value_bytes"),
                F.expr("count_if(depth IS NULL)").alias("no_depth"),
                F.min("depth").alias("min_depth"),
                F.max("depth").alias("max_depth"),
            )
            .withColumn("hour_start", col("window.start"))
        )


class DrillingRate(StatefulJob):
    """Computes rate of penetration per well from samples, in 1-hour windows sliding by 15 min."""

    key = ("well_id", "window_start")
    schema = (
        "well_id string, window_start timestamp, first_depth double, last_depth double, "
        "metres_per_hour double"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        point = F.expr("struct(unix_micros(ingested_at) AS micros, seq, depth)")
        elapsed_hours = "(latest.micros - earliest.micros) / 3.6e9"
        return (
            filter_valid_depths(self._watermarked(stream, "ingested_at"))
            .groupBy("well_id", F.window("ingested_at", "1 hour", "15 minutes"))
            .agg(F.min(point).alias("earliest"), F.max(point).alias("latest"))
            .selectExpr(
                "well_id",
                "window.start AS window_start",
                "earliest.depth AS first_depth",
                "latest.depth AS last_depth",
                f"try_divide(latest.depth - earliest.depth, {elapsed_hours}) AS metres_per_hour",
            )
        )


class DepthBinStatistics(StatefulJob):
    """Computes mean porosity and water saturation per depth bin from deduplicated samples."""

    key = ("well_id", "bin_top")
    schema = (
        "well_id string, bin_top double, arrivals bigint, phi_values bigint, mean_phi double, "
        "sw_values bigint, mean_sw double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_lateness: str | None = None,
        bin_metres: float = 10.0,
        window: DepthWindow = VIEW_WINDOW,
    ):
        super().__init__(spark, folder, max_lateness)
        self.bin_metres = float(bin_metres)
        self.window = window

    def prepare(self, stream: DataFrame) -> DataFrame:
        bin_top = floor(col("depth") / self.bin_metres) * self.bin_metres
        agg_exprs = [
            expr
            for name in DERIVED_COLUMNS
            for expr in (
                count(name).alias(f"{name}_values"),
                avg(name).alias(f"mean_{name}"),
            )
        ]
        return (
            clean_readings(
                filter_valid_depths(
                    self._watermarked(stream, "ingested_at"), self.window
                )
            )
            .select(*_ARRIVAL_COLUMNS, bin_top.alias("bin_top"), *DERIVED_COLUMNS)
            .dropDuplicates(_ARRIVAL_COLUMNS)
            .groupBy("well_id", "bin_top")
            .agg(count("*").alias("arrivals"), *agg_exprs)
        )


class OffScaleAlerts(StatefulJob):
    """Emits one alert for each sample reading outside its curve's chart axis range."""

    schema = (
        "well_id string, seq bigint, curve string, depth double, reading double, side string, "
        "axis_limit double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        axes: DataFrame,
        max_lateness: str | None = None,
    ):
        super().__init__(spark, folder, max_lateness)
        self._ranges = resolve_curve_styles(catalog, axes).select(
            "curve", "axis_lo", "axis_hi"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Deduplicate last, so the state store holds only alerts rather than every reading.
        return (
            self._watermarked(stream, "ingested_at")
            .withColumns({name: reading(name) for name in MEASUREMENT_COLUMNS})
            .unpivot([*_ARRIVAL_COLUMNS, "depth"], list(CURVES), "curve", "reading")
            .join(broadcast(self._ranges), "curve")
            .filter("reading < axis_lo OR reading > axis_hi")
            .selectExpr(
                "* EXCEPT (axis_lo, axis_hi)",
                "IF(reading < axis_lo, 'low', 'high') AS side",
                "IF(reading < axis_lo, axis_lo, axis_hi) AS axis_limit",
            )
            .dropDuplicates([*_ARRIVAL_COLUMNS, "curve"])
        )
