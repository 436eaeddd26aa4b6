"""Tests for the options and records KafkaTopic passes to its connector, using a fake data source."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from sondeline.sources.topic import KafkaTopic, open_topic
from sondeline.streaming.delivery import MessageDeduplicator
from sondeline.streaming.replay import ThrottledBackfill
from tests.builders import NOON, samples, values


@pytest.fixture
def sent(spark, tmp_path, monkeypatch) -> Path:
    """Register a fake Kafka connector and return the file that captures its last written record.

    The stream reader emits one message containing the connector options as JSON.
    """
    capture_path = tmp_path / "sent.json"
    timestamp = NOON

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            for row in rows:
                headers = {header.key: header.value.decode() for header in row.headers}
                capture_path.write_text(
                    json.dumps([self.options, row.key.decode(), headers])
                )
            return WriterCommitMessage()

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.rows = [
                (b"w", json.dumps(options).encode(), "t", 0, 7, timestamp, None)
            ]

        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter(self.rows[start["read"] :]), {"read": 1}

        def readBetweenOffsets(self, start, end):
            return iter(self.rows[start["read"] : end["read"]])

    class StandIn(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, headers array<struct<key: string, value: binary>>"
            )

        def writer(self, schema, overwrite):
            return Writer(dict(self.options))

        def simpleStreamReader(self, schema):
            return Reader(dict(self.options))

    spark.dataSource.register(StandIn)
    monkeypatch.setattr(KafkaTopic, "connector", StandIn.name())
    return capture_path


def test_backfill_publishes_one_release_at_a_time(spark, sent, tmp_path):
    backfill = ThrottledBackfill(
        spark, f"{tmp_path}/b", broker=open_topic(spark, "kafka://a:1")
    )
    backfill.stage(samples(spark, [dict(seq=7), dict(seq=3)]), releases=2)
    for release_no, seq in (("1", "3"), ("2", "7")):
        assert backfill.release()
        assert json.loads(sent.read_text())[2] == {"release_no": release_no, "seq": seq}
    assert not backfill.release()


@pytest.mark.usefixtures("sent")
def test_subscription_starts_from_earliest_offset(spark, tmp_path):
    job = MessageDeduplicator(spark, f"{tmp_path}/job")
    job.run(open_topic(spark, "kafka://a:1", "t").subscribe(batch_limit=500))
    [(well_id, offset, options)] = values(
        job.result(), "well_id", "msg_offset", "msg_value"
    )
    assert (well_id, offset) == ("w", 7)
    assert json.loads(options) == {
        "kafka.bootstrap.servers": "a:1",
        "subscribe": "t",
        "startingoffsets": "earliest",
        "includeheaders": "true",
        "maxoffsetspertrigger": "500",
    }
