"""Streaming jobs that deduplicate messages and measure topic-to-store latency.

By default neither job expires state, because a matching row can arrive arbitrarily late. A batch
looks up only the keys or time buckets it affects, so its cost does not grow with history.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, window

from sondeline.functions.clock import micros, time_bucket, utc_date
from sondeline.operators.groups import skew_safe_join
from sondeline.operators.messages import decode, with_well_id
from sondeline.operators.view import filter_valid_depths
from sondeline.sources.batch_log import BatchLog
from sondeline.streaming.job import AppendJob, StatefulJob, cached
from sondeline.workspace import materialize


class MessageDeduplicator(StatefulJob):
    """Deduplicate byte-identical messages, keeping the first with its raw key and value.

    Input must be in offset order. Deduplication is scoped to one partition and one UTC day. The
    state holds only a digest and an offset per distinct message, not the payload.
    """

    schema = (
        "msg_partition int, msg_offset bigint, well_id string, ingest_date date, "
        "msg_time timestamp, msg_key binary, msg_value binary"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Hash key and value separately to preserve their boundary and distinguish null from empty.
        hashes = "nvl(sha2(msg_key, 256), '-') || nvl(sha2(msg_value, 256), '-')"
        digest = expr(f"unhex(sha2({hashes}, 256))")
        first_offsets = (
            self._watermarked(stream, "msg_time")
            .groupBy(digest, "msg_partition", window("msg_time", "1 day"))
            .agg(F.min("msg_offset").alias("msg_offset"))
            .select("msg_partition", "msg_offset")
        )
        messages = with_well_id(stream).withColumn("ingest_date", utc_date("msg_time"))
        return messages.unionByName(first_offsets, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_message = col("well_id").isNotNull()
        join_keys = ["msg_partition", "msg_offset"]
        with cached(batch):
            deduped_df = batch.filter(is_message).join(
                batch.filter(~is_message), join_keys, "left_semi"
            )
            self.output.put(deduped_df.hint("rebalance", "ingest_date"), batch_id)


def union_sent_and_stored(messages: DataFrame, samples: DataFrame) -> DataFrame:
    """Union the message and stored sample streams to form the input of ``StoreLatency``."""
    sent = decode(messages, ["depth"]).selectExpr(
        "well_id", "depth", "msg_time AS seen_at", "msg_partition", "msg_offset"
    )
    stored = samples.selectExpr("well_id", "depth", "ingested_at AS seen_at")
    return filter_valid_depths(sent.unionByName(stored, allowMissingColumns=True))


class StoreLatency(AppendJob):
    """Measure the latency until each message's well and depth is stored, up to ``max_delay``.

    A stream-stream join would pair every resend of a depth with every stored copy of it. Instead,
    both streams are ordered together by event time and each message matches the next stored row.
    """

    schema = (
        "msg_partition int, msg_offset bigint, well_id string, depth double, seen_at timestamp, "
        "stored_at timestamp"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(hours=1),
    ):
        if not timedelta(0) < max_delay <= timedelta(days=1):
            raise ValueError("The delay must be positive and at most one day.")
        super().__init__(spark, folder)
        self.max_delay = max_delay
        event_schema = (
            "well_id string, depth double, seen_at timestamp, msg_partition int, "
            "msg_offset bigint, slot bigint"
        )
        self._events = BatchLog(spark, f"{folder}/events", event_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("slot", time_bucket("seen_at", self.max_delay))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch.hint("rebalance", "slot"))
        self._events.put(new_events, batch_id)
        buckets = new_events.select("slot").distinct().collect()
        buckets_to_read = {
            bucket + offset for (bucket,) in buckets for offset in (-1, 0, 1)
        }
        affected_keys = new_events.select("well_id", "depth").distinct()
        candidate_events = self._events.read(buckets_to_read)
        affected_events = materialize(
            skew_safe_join(
                candidate_events, affected_keys, ["well_id", "depth"], "left_semi"
            )
        )

        sent = affected_events.filter("msg_offset IS NOT NULL")
        matches = skew_safe_join(
            sent, self._matches(affected_events), ["well_id", "depth", "seen_at"]
        )
        new_matches = matches.filter(
            lit(batch_id).isin(col("batch_id"), col("stored_in"))
        )
        self.output.put(new_matches, batch_id)

    def _matches(self, events: DataFrame) -> DataFrame:
        """Return the next stored row's time and batch id for each well, depth and send time."""
        distinct_events = events.groupBy(
            "well_id", "depth", "seen_at", col("msg_offset").isNull().alias("is_stored")
        ).agg(F.min("batch_id").alias("stored_in"))
        # Buckets of max_delay bound the window. Stored rows are also added to the previous bucket.
        bucket = time_bucket("seen_at", self.max_delay)
        buckets = sequence(bucket - col("is_stored").cast("int"), bucket)
        next_stored = """
            lead(IF(is_stored, struct(seen_at AS stored_at, stored_in), NULL)) IGNORE NULLS
            OVER (PARTITION BY depth, well_id, slot ORDER BY seen_at, is_stored)
        """
        delay = "unix_micros(next.stored_at) - unix_micros(seen_at)"
        return (
            distinct_events.withColumn("slot", explode(buckets))
            .withColumn("next", expr(next_stored))
            .filter(f"NOT is_stored AND {delay} <= {micros(self.max_delay)}L")
            .select("well_id", "depth", "seen_at", "next.*")
        )

    def result(self) -> DataFrame:
        # A later batch can only update a match to an earlier stored row, so take the minimum.
        return (
            self.output.read()
            .groupBy("msg_partition", "msg_offset", "well_id", "depth", "seen_at")
            .agg(F.min("stored_at").alias("stored_at"))
            .selectExpr(
                "* EXCEPT (seen_at)",
                "(unix_micros(stored_at) - unix_micros(seen_at)) div 1000 AS latency_ms",
            )
        )
