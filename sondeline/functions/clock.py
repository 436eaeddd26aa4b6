"""UTC date and time-bucket helpers that are independent of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, expr, lit


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(ts_col: str, interval: timedelta) -> Column:
    """Return a timestamp's bucket index, counting ``interval``-wide buckets from the Unix epoch."""
    epoch_micros = f"unix_micros({ts_col})"
    bucket_micros = micros(interval)
    return expr(
        f"({epoch_micros} - pmod({epoch_micros}, {bucket_micros}L)) div {bucket_micros}L"
    )


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(time_bucket(ts_col, timedelta(days=1)).cast("int"))


def utc_day_end(day: date) -> datetime:
    """Return the exclusive end of a UTC date, which is the start of the next day."""
    return datetime.combine(day + timedelta(days=1), time(), UTC)


def is_on_dates(ts_col: str, days: Collection[date]) -> Column:
    """Return a predicate for timestamps on the given UTC dates, range-bounded for file skipping."""
    if not days:
        return lit(False)
    start = utc_day_end(min(days) - timedelta(days=1))
    end = utc_day_end(max(days))
    return (
        (col(ts_col) >= start) & (col(ts_col) < end) & utc_date(ts_col).isin(list(days))
    )
