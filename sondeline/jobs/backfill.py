"""Backfill the enriched table from stored samples."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from sondeline.operators.view import filter_by_ingest_date, enrich
from sondeline.schema import ENRICHED_COLUMNS, double_columns_ddl
from sondeline.sources.daily import DailyTable

BACKFILL_TABLE = "petrophysics.samples"


def backfill(
    samples: DataFrame,
    warehouse: str,
    table_name: str = BACKFILL_TABLE,
    days: Collection[date] | None = None,
) -> DailyTable:
    """Enrich the samples for ``days`` (default: all) and overwrite only those date partitions."""
    schema = f"well_id string, seq bigint, {double_columns_ddl(ENRICHED_COLUMNS)}"
    enriched_table = DailyTable(samples.sparkSession, warehouse, table_name, schema)
    enriched_table.ensure()
    enriched_table.replace_days(enrich(filter_by_ingest_date(samples, days)))
    return enriched_table
