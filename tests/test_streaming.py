"""Tests for streaming jobs, covering state recovery across restarts and micro-batch retries."""

import pytest
from pyspark.errors import StreamingQueryException

from sondeline.schema import MESSAGE_SCHEMA, SAMPLE_SCHEMA
from sondeline.sources.batch_log import BatchLog
from sondeline.sources.files import Folder
from sondeline.streaming.delivery import (
    MessageDeduplicator,
    StoreLatency,
    union_sent_and_stored,
)
from sondeline.streaming.live_view import LiveStatistics, LiveView
from sondeline.streaming.monitors import DepthBinStatistics, FeedHealth
from sondeline.streaming.per_well import DepthTail, LoggingSessions, SensorOutages
from sondeline.streaming.replay import (
    ReleaseCounter,
    ThrottledBackfill,
    read_parquet_stream,
)
from sondeline.workspace import unique_name
from tests.builders import NOON, later, messages, count_rows_on_disk, samples, values


class FolderStreamSource:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, spark, folder, build_df, schema):
        folder.mkdir()
        self._write = (
            lambda rows: build_df(spark, rows).write.mode("append").parquet(str(folder))
        )
        self.stream = read_parquet_stream(spark, str(folder), schema)

    def add(self, *rows):
        self._write(rows)
        return self.stream


@pytest.fixture
def store(spark, tmp_path):
    return FolderStreamSource(spark, tmp_path / "store", samples, SAMPLE_SCHEMA)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderStreamSource(spark, tmp_path / "topic", messages, MESSAGE_SCHEMA)


@pytest.fixture
def run_twice(spark, tmp_path):
    """Run a job that fails right after writing a batch, then restart it to replay that batch."""

    def run(job_cls, stream, **job_kwargs):
        class FailingJob(job_cls):
            def process(self, batch_df, batch_id):
                super().process(batch_df, batch_id)
                raise InterruptedError("stopped by the test")

        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            FailingJob(spark, f"{tmp_path}/job", **job_kwargs).run(stream)
        job = job_cls(spark, f"{tmp_path}/job", **job_kwargs)
        job.run(stream)
        return job.result()

    return run


def _unique_table_names():
    return f"{unique_name('raw')}.rows", f"{unique_name('enriched')}.rows"


def test_live_view_accepts_late_rows_and_ignores_stale_rows(
    spark, tmp_path, store, run_twice
):
    assert LiveView(spark, f"{tmp_path}/job").result().count() == 0
    run_twice(LiveView, store.add(dict(seq=5, depth=8000), dict(seq=6, depth=9000)))
    new_rows = [
        dict(seq=1, depth=7900),
        dict(seq=2, depth=8000),
        dict(seq=7, depth=9000),
    ]
    expected = [(7900, 1), (8000, 5), (9000, 7)]
    assert values(run_twice(LiveView, store.add(*new_rows)), "depth", "seq") == expected
    assert (
        values(run_twice(LiveView, store.add(dict(seq=9, depth=10))), "depth", "seq")
        == expected
    )


def test_live_statistics_exclude_superseded_readings(store, run_twice):
    rows = [
        dict(depth=7500, dgrc=10),
        dict(depth=11000, dgrc=90),
        dict(well_id="v", depth=8000),
    ]
    run_twice(LiveStatistics, store.add(*rows))
    stats_df = run_twice(LiveStatistics, store.add(dict(seq=9, depth=11000, dgrc=20)))
    gamma_df = stats_df.filter("curve = 'dgrc'")
    assert values(gamma_df, "well_id", "n", "p50") == [("v", 0, None), ("w", 2, 15)]


def _make_sample_batch(minutes, first_seq, *depths):
    time = later(minutes=minutes)
    return [
        dict(seq=seq, depth=d, ingested_at=time)
        for seq, d in enumerate(depths, first_seq)
    ]


def test_depth_tail_restores_high_water_mark_after_restart(store, run_twice):
    run_twice(DepthTail, store.add(*_make_sample_batch(0, 1, 8000, 8002)))
    tail_df = run_twice(
        DepthTail, store.add(*_make_sample_batch(1, 3, 8001, 8002, 8004, 8003))
    )
    assert values(tail_df, "seq", "mark_depth") == [
        (1, None),
        (2, None),
        (5, 8002),
        (6, 8002),
    ]


def test_depth_tail_recovers_from_failed_state_commit(
    spark, tmp_path, store, monkeypatch
):
    def fail_write(*_):
        raise InterruptedError

    job = DepthTail(spark, f"{tmp_path}/job")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "write_text", fail_write)
        job.run(store.add(*_make_sample_batch(0, 1, 8000)))
    job.run(store.add(*_make_sample_batch(1, 2, 8000, 8001)))
    assert values(job.result(), "seq") == [1, 3]


def test_outage_is_reported_while_open_and_closed_on_recovery(store, run_twice):
    def detect_outages(*rows):
        result_df = run_twice(
            SensorOutages, store.add(*rows), curves=["dgrc"], min_rows=3
        )
        return values(result_df, "first_seq", "missed_rows", "recovered_at IS NOT NULL")

    assert detect_outages(dict(seq=1, dgrc=50), dict(seq=2), dict(seq=3)) == []
    assert detect_outages(dict(seq=3), dict(seq=4), dict(seq=4)) == [(2, 3, False)]
    assert detect_outages(dict(seq=5), dict(seq=6, dgrc=50), dict(seq=7)) == [
        (2, 4, True)
    ]


def test_out_of_order_rows_are_quarantined(spark, tmp_path, store):
    job = SensorOutages(spark, f"{tmp_path}/job", ["dgrc"], min_rows=1)
    job.run(store.add(dict(seq=5, dgrc=50)))
    job.run(store.add(dict(seq=4), dict(seq=5, dgrc=50), dict(seq=6)))
    assert values(job.result(), "first_seq", "missed_rows") == [(6, 1)]
    assert values(job.out_of_order.read(), "seq") == [4]


def test_batch_writes_only_changed_sessions(spark, tmp_path, topic):
    job = LoggingSessions(spark, f"{tmp_path}/job")
    history = (
        dict(msg_key=b"%d" % (n % 10), msg_time=later(days=n)) for n in range(200)
    )
    job.run(topic.add(*history))
    job.run(topic.add(dict(msg_offset=200, msg_key=b"0", msg_time=later(minutes=5))))
    assert count_rows_on_disk(tmp_path / "job" / "state") == 201
    assert values(job.result(), "messages") == [1] * 199 + [2]


def test_latency_reads_only_hours_near_batch(
    spark, tmp_path, topic, store, monkeypatch
):
    def read_spy(*args):
        row_counts.append(original_read(*args).count())
        return original_read(*args)

    job = StoreLatency(spark, f"{tmp_path}/job")
    original_read = BatchLog.read
    row_counts = []
    monkeypatch.setattr(BatchLog, "read", read_spy)
    for hours in (range(10), [10]):
        stored_stream = store.add(
            *(dict(depth=1, ingested_at=later(hours=hour)) for hour in hours)
        )
        job.run(union_sent_and_stored(topic.stream, stored_stream))
    assert row_counts == [10, 2]


def test_keyed_state_is_stored_in_rocksdb(spark, tmp_path, topic):
    query = MessageDeduplicator(spark, f"{tmp_path}/job").start(
        topic.add(dict(), dict())
    )
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert state.numRowsTotal == 1 and any(
        "rocksdb" in name for name in state.customMetrics
    )


def test_late_message_merges_two_sessions(topic, run_twice):
    initial_stream = topic.add(dict(msg_time=NOON), dict(msg_time=later(minutes=60)))
    assert values(run_twice(LoggingSessions, initial_stream), "messages") == [1, 1]
    updated_stream = topic.add(dict(msg_offset=2, msg_time=later(minutes=30)))
    assert values(run_twice(LoggingSessions, updated_stream), "messages") == [3]


def test_messages_are_deduplicated_across_restarts(topic, run_twice):
    run_twice(
        MessageDeduplicator,
        topic.add(dict(msg_value=b"a"), dict(msg_value=b"a"), dict()),
    )
    later_messages = [
        dict(msg_offset=3, msg_value=b"a"),
        dict(msg_offset=4, msg_value=b""),
        dict(msg_offset=5, msg_value=b"a", msg_time=later(days=-3)),
        dict(msg_offset=6, msg_value=b"a", msg_partition=1),
        dict(msg_offset=7),
    ]
    deduplicated_df = run_twice(MessageDeduplicator, topic.add(*later_messages))
    expected = [(0, b"a"), (2, None), (4, b""), (5, b"a"), (6, b"a")]
    assert values(deduplicated_df, "msg_offset", "msg_value") == expected


def test_latency_is_computed_regardless_of_arrival_order(topic, store, run_twice):
    def compute_latencies():
        result_df = run_twice(
            StoreLatency, union_sent_and_stored(topic.stream, store.stream)
        )
        return values(result_df, "latency_ms", by="msg_offset")

    before_midnight = later(hours=12, seconds=-1)
    topic.add(dict(msg_value=b'{"depth":1}', msg_time=before_midnight))
    store.add(dict(depth=2, ingested_at=later(hours=1)))
    assert compute_latencies() == [None]
    topic.add(dict(msg_offset=1, msg_value=b'{"depth":2}'))
    store.add(dict(seq=2, depth=1, ingested_at=later(hours=12, seconds=9)))
    assert compute_latencies() == [10_000, 3_600_000]
    store.add(dict(seq=3, depth=1, ingested_at=before_midnight))
    assert compute_latencies() == [0, 3_600_000]


@pytest.mark.parametrize("max_lateness", [None, "1 day"])
def test_duplicate_row_in_later_batch_is_counted_once(store, run_twice, max_lateness):
    for batch in ([dict(depth=8001)], [dict(depth=8001), dict(depth=8001)]):
        bins_df = run_twice(
            DepthBinStatistics, store.add(*batch), max_lateness=max_lateness
        )
    assert values(bins_df, "bin_top", "arrivals") == [(8000, 2)]


@pytest.mark.parametrize(("max_lateness", "counted"), [(None, 2), ("1 day", 1)])
def test_drops_late_messages_only_with_max_lateness(
    spark, tmp_path, topic, max_lateness, counted
):
    job = FeedHealth(spark, f"{tmp_path}/job", max_lateness)
    for offset, event_time in enumerate([NOON, later(days=30), NOON]):
        job.run(topic.add(dict(msg_offset=offset, msg_time=event_time)))
    assert values(job.result(), "messages", by="hour_start") == [counted, 1]


def test_resumed_backfill_sends_one_release_per_batch_in_order(spark, tmp_path):
    samples_df = samples(
        spark, (dict(seq=seq) for seq in [8, 1, 2, 2, 3, 5, 13, 21, 34])
    )
    counter = ReleaseCounter(spark, f"{tmp_path}/consumer")
    for num_releases in (1, 0, 9):
        backfill = ThrottledBackfill(spark, f"{tmp_path}/backfill")
        backfill.stage(samples_df, releases=4)
        backfill.feed(counter, num_releases)

    batches = values(
        counter.output.read(), "batch_id", "release_no", "min_seq", "max_seq"
    )
    assert batches == [(0, 1, 1, 2), (1, 2, 3, 5), (2, 3, 8, 13), (3, 4, 21, 34)]
    sent_seqs = values(backfill.topic.read(), "int(headers['seq'])", by="msg_offset")
    assert sent_seqs == [1, 2, 3, 5, 8, 13, 21, 34]
