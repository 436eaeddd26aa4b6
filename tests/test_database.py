"""Tests for the daily database tables, using the embedded Derby database that ships with Spark."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql.functions import spark_partition_id
from sondeline.sources.database import Database, database_from_config
from tests.builders import later, messages, samples, table, values

FIRST_DAY = date(2024, 3, 1)
SECOND_DAY = date(2024, 3, 2)


@pytest.fixture
def database(spark):
    return database_from_config(spark)


def _make_two_day_samples(spark, r15p):
    return samples(
        spark, (dict(depth=d, r15p=r15p, ingested_at=later(days=d)) for d in (0, 1))
    )


def test_range_partitioned_read_returns_each_row_once(spark, database, monkeypatch):
    monkeypatch.setattr("sondeline.sources.database._ROWS_PER_CONNECTION", 10)
    source_df = spark.range(-20, 20).union(spark.range(2**40, 2**40 + 9))
    database.ensure_tables(["numbers"], "id bigint")
    database.stage("numbers", source_df, 49)
    result_df = database.read_in_ranges("numbers", "id").withColumn(
        "task", spark_partition_id()
    )
    assert (
        values(result_df, "id") == values(source_df, "id")
        and len(set(values(result_df, "task"))) > 1
    )


def test_connection_fails_after_ten_attempts_five_seconds_apart(spark, monkeypatch):
    retry_delays = []
    monkeypatch.setattr("sondeline.sources.database.sleep", retry_delays.append)
    with pytest.raises(ConnectionError, match="10 attempts"):
        Database(spark, "jdbc:absent:wells").tables()
    assert retry_delays == [5] * 9
