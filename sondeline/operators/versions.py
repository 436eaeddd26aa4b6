"""Version history of the log at each depth, as a type 2 slowly changing dimension (SCD2)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sondeline.operators.groups import MAX_GROUP_ROWS, keep_last, split_by_group_size
from sondeline.operators.series import (
    Series,
    next_non_null,
    previous_non_null,
    running_sum,
)
from sondeline.operators.view import filter_valid_depths
from sondeline.schema import CURVES, DEPTH_KEY, MEASUREMENT_COLUMNS, double_columns_ddl

HISTORY_SCHEMA = (
    "well_id string, version_no int, seq bigint, valid_from timestamp, valid_to timestamp, "
    f"is_current boolean, {double_columns_ddl(MEASUREMENT_COLUMNS)}"
)

_ARRIVAL_ORDER = ["valid_from", "seq"]


def extend_history(
    history: DataFrame, samples: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Merge new samples into ``history``. All must have been ingested after its existing rows.

    A row that differs from the previous one at its depth closes that version and opens the next.
    Unchanged duplicates do not create a version.
    """
    # The current version is the first row at its depth and seeds the running version count.
    current = history.filter("is_current").selectExpr(
        "well_id", "seq", "valid_from", "version_no AS versions", *MEASUREMENT_COLUMNS
    )
    incoming = filter_valid_depths(samples).selectExpr(
        "well_id",
        "seq",
        "ingested_at AS valid_from",
        "1 AS versions",
        *MEASUREMENT_COLUMNS,
    )
    regular_rows, skewed_rows = split_by_group_size(
        current.unionByName(incoming), DEPTH_KEY, max_group_rows
    )
    versions = _build_versions(Series.uncut(regular_rows, DEPTH_KEY, _ARRIVAL_ORDER))
    if skewed_rows is not None:
        deduplicated = keep_last(
            skewed_rows, [*DEPTH_KEY, *_ARRIVAL_ORDER], ["versions"]
        )
        versions = versions.unionByName(
            _build_versions(Series.by_range(deduplicated, DEPTH_KEY, _ARRIVAL_ORDER))
        )
    return history.filter("NOT is_current").unionByName(versions)


def _build_versions(series: Series) -> DataFrame:
    curves = f"struct({', '.join(CURVES)})"
    return (
        series.scan(before=previous_non_null(curves))
        .then(lambda df: df.filter(f"NOT before <=> {curves}"))
        .scan(version_no=running_sum("versions"), valid_to=next_non_null("valid_from"))
        .rows.selectExpr(
            "well_id",
            "int(version_no) AS version_no",
            "seq",
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
            *MEASUREMENT_COLUMNS,
        )
    )


def snapshot_as_of(history: DataFrame, timestamp: datetime | Column) -> DataFrame:
    """Return the log as of ``timestamp``, with one row per well and depth ingested by then."""
    has_started = col("valid_from") <= timestamp
    return history.filter(
        has_started & (col("is_current") | (col("valid_to") > timestamp))
    )
