"""Queries that replay stored tables through the streaming jobs and return their final output.

Each table is replayed in several waves, and the job restarts from its checkpoint for each wave.
"""

from pyspark.sql import DataFrame, SparkSession

from sondeline.plans import inputs
from sondeline.plans.shared_sql import (
    DERIVED_COLUMNS_SQL,
    SENTINELS_AS_NULL,
    MEASURE_LIST,
    WITH_LAS,
    WITH_MESSAGES,
    expand_template,
    nullify_non_finite_sql,
    is_present_sql,
    unpivot_sql,
    utc_date_sql,
)
from sondeline.schema import CURVES, ENRICHED_COLUMNS, MEASUREMENT_COLUMNS
from sondeline.sources.database import database_from_config
from sondeline.sources.las_folder import write_las_files, read_text_stream
from sondeline.sources.tables import read_table
from sondeline.streaming.consumer import (
    ENRICHED_TABLE,
    LAS_TABLE,
    RAW_TABLE,
    DatabaseConsumer,
    LasFolderLoader,
    TopicConsumer,
)
from sondeline.streaming.delivery import (
    MessageDeduplicator,
    StoreLatency,
    union_sent_and_stored,
)
from sondeline.streaming.job import StreamJob
from sondeline.streaming.live_view import LiveStatistics, LiveView
from sondeline.streaming.monitors import (
    DepthBinStatistics,
    DrillingRate,
    FeedHealth,
    OffScaleAlerts,
)
from sondeline.streaming.per_well import (
    TOOL_CURVES,
    DepthTail,
    LoggingSessions,
    SensorOutages,
)
from sondeline.streaming.recovery import restart_drill
from sondeline.streaming.replay import (
    NUM_RELEASES,
    ReleaseCounter,
    Replay,
    ThrottledBackfill,
    replay_messages,
    replay_samples,
    replayed,
    run_waves,
    assign_waves_by_offset,
    assign_waves_by_time,
)
from sondeline.workspace import create_scratch_folder, scratch_table_name


def _load_samples(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return inputs.samples(spark, data_dir).select(
        "well_id", "seq", "ingested_at", *columns
    )


def _replay_samples(job: StreamJob, data_dir: str, *columns: str) -> DataFrame:
    return replay_samples(job, _load_samples(job.spark, data_dir, *columns))


def _replay_messages(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_messages(job, read_table(job.spark, data_dir, "log_messages"))


def _new_table_names() -> tuple[str, str]:
    return scratch_table_name(RAW_TABLE), scratch_table_name(ENRICHED_TABLE)


def topic_to_daily_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the sample topic into daily raw and enriched tables, and return the enriched one."""
    consumer = TopicConsumer(
        spark, create_scratch_folder(spark, "consumer"), *_new_table_names()
    )
    return _replay_messages(consumer, data_dir)


ENRICHED_MESSAGES_SQL = f"""
    {WITH_MESSAGES}
    SELECT msg_partition, msg_offset, well_id, ingest_date, {MEASURE_LIST}, {DERIVED_COLUMNS_SQL} FROM decoded
"""


def topic_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the sample topic into daily database tables, and return the enriched rows."""
    folder = create_scratch_folder(spark, "database_consumer")
    return _replay_messages(
        DatabaseConsumer(spark, folder, database_from_config(spark)), data_dir
    )


STORED_MESSAGES_SQL = f"""
    SELECT msg_partition, msg_offset,
           'petrophysics.petrophysics_' || strftime(ingest_date, '%Y%m%d') AS table_name, well_id,
           {nullify_non_finite_sql(ENRICHED_COLUMNS)}
    FROM ({ENRICHED_MESSAGES_SQL})
"""


def consumer_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the consumer between its two writes, restart it, and count the rows in both tables."""
    folder = create_scratch_folder(spark, "restart_drill")
    return restart_drill(
        read_table(spark, data_dir, "log_messages"), folder, *_new_table_names()
    )


MESSAGE_COUNTS_SQL = f"""
    {WITH_MESSAGES}
    SELECT ingest_date, msg_partition, count(*) AS raw_rows, count(*) AS enriched_rows,
           count(*) AS distinct_offsets,
           min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
    FROM messages GROUP BY ALL
"""


def stream_las_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a landing folder, and append each new LAS file's samples to the raw table once."""
    folder = create_scratch_folder(spark, "las_folder")
    landing = Replay(spark, f"{folder}/landing")
    las_files = assign_waves_by_time(inputs.las_files(spark, data_dir), "delivered_at")
    write_las_files(las_files, landing.pending.path, "wave")
    loader = LasFolderLoader(spark, folder, scratch_table_name(LAS_TABLE))
    return run_waves(loader, read_text_stream(spark, landing.live.path), landing)


LOADED_FILES_SQL = f"""
    {WITH_LAS}
    SELECT well_id, {utc_date_sql("delivered_at")} AS ingest_date, count(DISTINCT file_id) AS files,
           count(*) AS samples, min(depth) FILTER ({is_present_sql("depth")}) AS top_depth,
           max(depth) FILTER ({is_present_sql("depth")}) AS base_depth
    FROM file_samples GROUP BY ALL
"""


def throttled_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a topic in ten releases, pausing halfway, and count the messages consumed."""
    folder = create_scratch_folder(spark, "throttled_replay")
    counter = ReleaseCounter(spark, f"{folder}/consumer")
    for num_releases in (NUM_RELEASES // 2, NUM_RELEASES):
        backfill = ThrottledBackfill(spark, f"{folder}/backfill")
        backfill.stage(inputs.samples(spark, data_dir))
        backfill.feed(counter, num_releases)
    return counter.result()


RELEASE_COUNTS_SQL = """
    WITH released AS (
        SELECT *, 10 * (row_number() OVER (PARTITION BY well_id ORDER BY seq) - 1)
                  // count(*) OVER (PARTITION BY well_id) + 1 AS release
        FROM (SELECT DISTINCT well_id, seq FROM log_samples))
    SELECT well_id, release::INT AS release_no, count(*) AS messages, min(seq) AS min_seq,
           max(seq) AS max_seq
    FROM released GROUP BY ALL
"""


def live_view_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed samples into the live view, keeping the latest row per well and depth."""
    job = LiveView(spark, create_scratch_folder(spark, "live_view"))
    return _replay_samples(job, data_dir, *MEASUREMENT_COLUMNS)


LIVE_VIEW_SQL = f"""
    SELECT well_id, seq, {SENTINELS_AS_NULL}, {DERIVED_COLUMNS_SQL}
    FROM log_samples WHERE depth BETWEEN 7500 AND 11000 AND NOT isnan(depth)
    QUALIFY row_number() OVER (PARTITION BY well_id, depth ORDER BY seq DESC) = 1
"""


def live_view_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh per-well statistics as samples arrive. The final result matches the batch query."""
    job = LiveStatistics(spark, create_scratch_folder(spark, "live_statistics"))
    return _replay_samples(job, data_dir, *MEASUREMENT_COLUMNS)


def stream_depth_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit only the rows whose depth exceeds their well's high-water mark."""
    return _replay_samples(
        DepthTail(spark, create_scratch_folder(spark, "depth_tail")), data_dir, "depth"
    )


DEPTH_TAIL_SQL = f"""
    SELECT well_id, seq, ingested_at, depth,
           max(depth) OVER (PARTITION BY well_id ORDER BY epoch_us(ingested_at)
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_depth
    FROM log_samples WHERE {is_present_sql("depth")} QUALIFY coalesce(depth > mark_depth, true)
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent messages in the stream before they reach a daily table."""
    deduped = _replay_messages(
        MessageDeduplicator(spark, create_scratch_folder(spark, "resends")), data_dir
    )
    return deduped.select(
        "msg_partition", "msg_offset", "well_id", "ingest_date", "msg_time"
    )


DEDUPLICATED_MESSAGES_SQL = f"""
    {WITH_MESSAGES}
    SELECT msg_partition, msg_offset, well_id, ingest_date, msg_time FROM messages
    QUALIFY msg_offset = min(msg_offset) OVER (
        PARTITION BY msg_partition, ingest_date, msg_key, msg_value)
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly feed metrics per rig: message volume, unreadable messages and depth range."""
    return _replay_messages(
        FeedHealth(spark, create_scratch_folder(spark, "feed_health")), data_dir
    )


FEED_HEALTH_SQL = f"""
    {WITH_MESSAGES}
    SELECT well_id, to_timestamp(floor(epoch(msg_time) / 3600) * 3600) AS hour_start,
           count(*) AS messages, sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes,
           count(*) - count(*) FILTER ({is_present_sql("depth")}) AS no_depth,
           min(depth) FILTER ({is_present_sql("depth")}) AS min_depth,
           max(depth) FILTER ({is_present_sql("depth")}) AS max_depth
    FROM decoded GROUP BY ALL
"""


def stream_drilling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each well's rate of penetration over a one-hour sliding window."""
    job = DrillingRate(spark, create_scratch_folder(spark, "drilling_rate"))
    return _replay_samples(job, data_dir, "depth")


DRILLING_RATE_SQL = f"""
    WITH windowed AS (
        SELECT *, to_timestamp((floor(epoch(ingested_at) / 900) - unnest([0, 1, 2, 3])) * 900)
                      AS window_start
        FROM log_samples WHERE {is_present_sql("depth")})
    SELECT well_id, window_start, first(depth ORDER BY ingested_at, seq) AS first_depth,
           last(depth ORDER BY ingested_at, seq) AS last_depth,
           (last_depth - first_depth) * 3.6e9
               / nullif(epoch_us(max(ingested_at)) - epoch_us(min(ingested_at)), 0)
               AS metres_per_hour
    FROM windowed GROUP BY well_id, window_start
"""


def stream_logging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each rig's feed, starting a new logging session after a gap of over 30 minutes."""
    return _replay_messages(
        LoggingSessions(spark, create_scratch_folder(spark, "sessions")), data_dir
    )


LOGGING_SESSIONS_SQL = f"""
    {WITH_MESSAGES},
    paused AS (
        SELECT *, msg_time - lag(msg_time) OVER (PARTITION BY well_id ORDER BY msg_time)
                  > INTERVAL 30 MINUTE AS opens
        FROM messages),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY well_id ORDER BY msg_time) AS session
        FROM paused)
    SELECT well_id, min(msg_time) AS started_at, max(msg_time) AS ended_at, count(*) AS messages
    FROM numbered GROUP BY well_id, session
"""


def stream_depth_bin_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running porosity and water saturation averages per well and 10 m depth bin."""
    job = DepthBinStatistics(spark, create_scratch_folder(spark, "depth_bins"))
    return _replay_samples(job, data_dir, "depth", "r15p", "r09p", "r39p")


_VALID_READING_SQL = f"CASE WHEN {is_present_sql('{c}')} THEN {{c}} END AS {{c}}"

DEPTH_BIN_STATISTICS_SQL = f"""
    WITH arrivals AS (
        SELECT DISTINCT well_id, seq, depth, {expand_template(_VALID_READING_SQL, ["r15p", "r09p", "r39p"])}
        FROM log_samples WHERE depth BETWEEN 7500 AND 11000 AND NOT isnan(depth))
    SELECT well_id, 10 * floor(depth / 10) AS bin_top, count(*) AS arrivals,
           count(phi) AS phi_values, avg(phi) AS mean_phi,
           count(sw) AS sw_values, avg(sw) AS mean_sw
    FROM (SELECT *, {DERIVED_COLUMNS_SQL} FROM arrivals) GROUP BY ALL
"""


def stream_off_scale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming reading outside its chart axis range."""
    catalog = inputs.catalog(spark, data_dir)
    axes = read_table(spark, data_dir, "track_axes")
    job = OffScaleAlerts(
        spark, create_scratch_folder(spark, "off_scale"), catalog, axes
    )
    return _replay_samples(job, data_dir, *MEASUREMENT_COLUMNS)


OFF_SCALE_ALERTS_SQL = f"""
    WITH ranges AS (
        SELECT curve, if(overlay_scale IS NULL, axis_lo, overlay_lo) AS lo,
               if(overlay_scale IS NULL, axis_hi, overlay_hi) AS hi
        FROM curve_catalog c LEFT JOIN track_axes a ON a.track_no = coalesce(c.track_no, 1))
    SELECT DISTINCT well_id, seq, curve, {expand_template(_VALID_READING_SQL, ["depth"])}, value AS reading,
           if(value < lo, 'low', 'high') AS side, if(value < lo, lo, hi) AS axis_limit
    FROM {unpivot_sql("log_samples", CURVES)} JOIN ranges USING (curve)
    WHERE {is_present_sql("value")} AND (value < lo OR value > hi)
"""


def stream_sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect in real time when a downhole tool stops reporting and when it recovers."""
    job = SensorOutages(spark, create_scratch_folder(spark, "sensor_outages"))
    return _replay_samples(job, data_dir, *TOOL_CURVES)


SENSOR_OUTAGES_SQL = f"""
    WITH arrivals AS (SELECT DISTINCT * FROM log_samples),
    runs AS (
        SELECT *, count(*) FILTER ({is_present_sql("value")}) OVER in_turn AS run,
               lead(ingested_at) OVER in_turn AS next_at
        FROM {unpivot_sql("arrivals", TOOL_CURVES)}
        WINDOW in_turn AS (PARTITION BY well_id, curve ORDER BY ingested_at, seq))
    SELECT well_id, curve, first(seq ORDER BY ingested_at, seq) AS first_seq,
           min(ingested_at) AS started_at, count(*) AS missed_rows,
           last(next_at ORDER BY ingested_at, seq) AS recovered_at
    FROM runs WHERE {is_present_sql("value")} IS NOT TRUE
    GROUP BY well_id, curve, run HAVING missed_rows >= 10
"""


def stream_store_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each message to its stored sample, or null if over an hour."""
    job = StoreLatency(spark, create_scratch_folder(spark, "store_latency"))
    with (
        replayed(
            assign_waves_by_offset(read_table(spark, data_dir, "log_messages"))
        ) as broker,
        replayed(
            assign_waves_by_time(_load_samples(spark, data_dir, "depth"), "ingested_at")
        ) as store,
    ):
        events = union_sent_and_stored(broker.topic().subscribe(), store.samples())
        return run_waves(job, events, broker, store)


STORE_LATENCY_SQL = f"""
    {WITH_MESSAGES}
    SELECT msg_partition, msg_offset, m.well_id, m.depth, min(ingested_at) AS stored_at,
           (epoch_us(stored_at) - epoch_us(msg_time)) // 1000 AS latency_ms
    FROM decoded m LEFT JOIN log_samples s
      ON s.well_id = m.well_id AND s.depth = m.depth
     AND ingested_at BETWEEN msg_time AND msg_time + INTERVAL 1 HOUR
    WHERE {is_present_sql("m.depth")} GROUP BY msg_partition, msg_offset, m.well_id, m.depth, msg_time
"""
