"""Helpers for building small input DataFrames from inline test rows."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sondeline.sources.tables import TABLE_SCHEMAS
from tests.awkward_data import to_arrow_table

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)

# Prepend a depth and append one more reading to form a complete LAS data line.
TWELVE_CURVE_VALUES = "75 1.75 80 0 140 2 3 1 2.5 0.5 2.25 18"


def later(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build the input table ``name``. Columns omitted from a row are null."""
    return spark.createDataFrame(to_arrow_table(name, list(rows)), TABLE_SCHEMAS[name])


def samples(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build samples, defaulting to well ``w``, ``NOON`` and ``seq`` values in input order."""
    defaults = {"well_id": "w", "ingested_at": NOON}
    return table(
        spark, "log_samples", (defaults | {"seq": i} | r for i, r in enumerate(rows, 1))
    )


def messages(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build messages, defaulting to well ``w``, ``NOON`` and offsets in input order."""
    defaults = {
        "topic": "well_logs",
        "msg_partition": 0,
        "msg_time": NOON,
        "msg_key": b"w",
    }
    records = (
        defaults | {"msg_offset": offset} | row for offset, row in enumerate(rows)
    )
    return table(spark, "log_messages", records)


def las_files(spark: SparkSession, *texts: str) -> DataFrame:
    """Build LAS file rows for well ``w``, with file IDs starting at 1."""
    defaults = {"well_id": "w", "file_name": "w.las", "delivered_at": NOON}
    rows = (
        defaults | {"file_id": i, "las_text": text} for i, text in enumerate(texts, 1)
    )
    return table(spark, "las_files", rows)


def values(rows: DataFrame, *columns: str, by: str | list[str] | None = None) -> list:
    """Collect columns or SQL expressions as tuples (scalars if one), sorted by value or ``by``."""
    selected = (
        rows.orderBy(by).selectExpr(*columns) if by else rows.selectExpr(*columns)
    )
    collected = [
        tuple(row) if len(columns) > 1 else row[0] for row in selected.collect()
    ]
    return collected if by else sorted(collected)


def count_rows_on_disk(folder: Path) -> int:
    """Count the rows in all Parquet files under ``folder``, including unreferenced files."""
    return sum(pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet"))
