"""Streaming jobs that process each well's rows in order.

Spark's stateful operators for this, session windows and ``applyInPandasWithState``, send all of a
well's rows in a micro-batch to one task. These jobs instead keep a few state rows per well in a
table and run each micro-batch as a parallel batch query. The state is labelled with its batch ID
and committed last, so a retried batch is either recomputed from the previous state or skipped.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

from sondeline.functions.clock import micros, time_bucket
from sondeline.functions.readings import reading
from sondeline.operators.groups import skew_safe_join, unpivot_curves
from sondeline.operators.messages import with_well_id
from sondeline.operators.quality import with_depth_watermark
from sondeline.operators.series import (
    Series,
    next_non_null,
    group_overlapping_intervals,
)
from sondeline.operators.view import filter_valid_depths
from sondeline.sources.batch_log import BatchLog
from sondeline.sources.snapshots import KeyedTable, well_buckets
from sondeline.streaming.job import AppendJob, StreamJob, cached
from sondeline.workspace import materialize

# One curve for each downhole tool: gamma ray, sonic, resistivity, density and neutron.
TOOL_CURVES = ("dgrc", "btcs", "r15p", "alcdlc", "tnps")

_ARRIVAL_ORDER = "struct(ingested_at, seq)"

# Sentinel ``curve`` value for the state row that holds a well's high-water mark.
_WELL_LEVEL_KEY = ""


class _PerWellJob(StreamJob):
    state_schema: str
    state_key: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        table_args = self.state_schema, well_buckets(spark), self.state_key
        self.state = KeyedTable(spark, f"{folder}/state", *table_args)

    @abstractmethod
    def advance(self, state: DataFrame, batch: DataFrame, batch_id: int) -> None:
        """Given the state of the batch's wells, write the output and then the updated state."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.current.label != batch_id:
            with cached(batch):
                self.advance(self.state.matching(batch, ["well_id"]), batch, batch_id)


class DepthTail(_PerWellJob, AppendJob):
    """Emits samples deeper than their well's previous maximum depth, in ingestion time order."""

    schema = "well_id string, seq bigint, ingested_at timestamp, depth double, mark_depth double"
    state_schema = "well_id string, deepest double"
    state_key = ("well_id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_depths(stream).select(
            "well_id", "seq", "ingested_at", "depth"
        )

    def advance(self, state: DataFrame, batch: DataFrame, batch_id: int) -> None:
        # Seed each well's depth watermark with a row that has a null ``seq`` and sorts first.
        seeds = state.selectExpr(
            "well_id", "timestamp'1900' AS ingested_at", "deepest AS depth"
        )
        combined = batch.unionByName(seeds, allowMissingColumns=True)
        is_deeper = "seq IS NOT NULL AND (mark_depth IS NULL OR depth > mark_depth)"
        self.output.put(with_depth_watermark(combined).where(is_deeper), batch_id)
        max_depths = combined.groupBy("well_id").agg(F.max("depth").alias("deepest"))
        self.state.upsert(max_depths, batch_id)


class LoggingSessions(_PerWellJob):
    """Sessionizes each well's messages, ending a session at a gap longer than ``max_pause``.

    A late message extends or merges stored sessions as if it had arrived on time.
    """

    state_schema = (
        "well_id string, started_at timestamp, ended_at timestamp, messages bigint"
    )
    state_key = ("well_id", "started_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_pause: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, folder)
        self.max_pause = max_pause

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_well_id(stream).select("well_id", "msg_time")

    def advance(self, state: DataFrame, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate into buckets too short to contain a session gap, so each is in one session.
        # This bounds the intervals per well by the time span, regardless of message volume.
        buckets = batch.groupBy("well_id", time_bucket("msg_time", self.max_pause)).agg(
            F.min("msg_time").alias("started_at"),
            F.max("msg_time").alias("ended_at"),
            count("*").alias("messages"),
        )
        intervals = state.unionByName(buckets.select(state.columns))
        expires_at = f"unix_micros(ended_at) + {micros(self.max_pause)}L"
        series = Series.uncut(
            intervals, ["well_id"], ["started_at", "ended_at", "messages"]
        )
        sessions = (
            group_overlapping_intervals(series, "unix_micros(started_at)", expires_at)
            .groupBy("well_id", "interval_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("messages").alias("messages"),
            )
        )
        self.state.exchange(state, sessions, batch_id)

    def result(self) -> DataFrame:
        return self.state.read()


class SensorOutages(_PerWellJob, AppendJob):
    """Detects runs of at least ``min_rows`` samples, in arrival order, missing a tool's reading.

    An outage is emitted while it is open, and again as it grows and when the tool recovers. The
    state holds every open run, however short, and each well's high-water mark (its last processed
    row). Late rows behind that mark cannot be applied and are written to ``out_of_order``.
    """

    key = ("well_id", "curve", "first_seq")
    _run = "well_id string, curve string, first_seq bigint, started_at timestamp, missed_rows bigint"
    schema = f"{_run}, recovered_at timestamp"
    state_schema = f"{_run}, counted struct<ingested_at: timestamp, seq: bigint>"
    state_key = ("well_id", "curve")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        curves: Sequence[str] = TOOL_CURVES,
        min_rows: int = 10,
    ):
        super().__init__(spark, folder)
        self.curves = curves
        self.min_rows = min_rows
        arrival_schema = "well_id string, ingested_at timestamp, seq bigint"
        self.out_of_order = BatchLog(spark, f"{folder}/out_of_order", arrival_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        null_flags = (
            reading(curve).isNull().cast("bigint").alias(curve) for curve in self.curves
        )
        return stream.select("well_id", "ingested_at", "seq", *null_flags)

    def advance(self, state: DataFrame, batch: DataFrame, batch_id: int) -> None:
        watermarks = state.where(col("curve") == _WELL_LEVEL_KEY).select(
            "well_id", "counted"
        )
        joined = skew_safe_join(batch.distinct(), watermarks, ["well_id"])
        self.out_of_order.put(joined.where(f"{_ARRIVAL_ORDER} < counted"), batch_id)
        new_rows = joined.where(f"counted IS NULL OR {_ARRIVAL_ORDER} > counted").drop(
            "counted"
        )

        runs = materialize(
            self._runs(state.where(col("curve") != _WELL_LEVEL_KEY), new_rows)
        )
        changed_runs = runs.where("has_grown OR recovered_at IS NOT NULL")
        self.output.put(
            changed_runs.where(col("missed_rows") >= self.min_rows), batch_id
        )
        new_watermarks = (
            watermarks.union(batch.selectExpr("well_id", _ARRIVAL_ORDER))
            .groupBy("well_id", lit(_WELL_LEVEL_KEY).alias("curve"))
            .agg(F.max("counted").alias("counted"))
        )
        new_state = runs.where("recovered_at IS NULL").unionByName(
            new_watermarks, allowMissingColumns=True
        )
        self.state.exchange(state, new_state, batch_id)

    def _runs(self, state: DataFrame, batch: DataFrame) -> DataFrame:
        """Group each curve's missing readings into runs, keyed by the next row with a reading."""
        new_rows = batch.withColumn("is_new", lit(True))
        # Represent each open run as one row with its missed-row count, and null for other curves.
        open_runs = state.selectExpr(
            "well_id",
            "started_at AS ingested_at",
            "first_seq AS seq",
            *(f"IF(curve = '{c}', missed_rows, NULL) AS {c}" for c in self.curves),
            "false AS is_new",
        )
        series = Series.by_range(
            new_rows.union(open_runs), ["well_id"], ["ingested_at", "seq"]
        ).scan(
            **{
                f"recovery_{c}": next_non_null(f"IF({c} = 0, {_ARRIVAL_ORDER}, NULL)")
                for c in self.curves
            }
        )
        value_templates = {"missed": "{c}", "recovery": "recovery_{c}"}
        return (
            unpivot_curves(series.rows, new_rows.columns, self.curves, value_templates)
            .where("missed > 0")
            .groupBy("well_id", "curve", "recovery")
            .agg(
                expr(f"min({_ARRIVAL_ORDER}).seq").alias("first_seq"),
                F.min("ingested_at").alias("started_at"),
                F.sum("missed").alias("missed_rows"),
                bool_or("is_new").alias("has_grown"),
            )
            .selectExpr("* EXCEPT (recovery)", "recovery.ingested_at AS recovered_at")
        )
