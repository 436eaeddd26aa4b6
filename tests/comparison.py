"""Compare a query's result against its reference SQL, run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sondeline.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.from_arrow(pq.read_table(path)).create(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamps to epoch microseconds, so comparisons are independent of time zone."""
    is_timestamp = pa.types.is_timestamp
    fields = [
        (f.name, pa.int64() if is_timestamp(f.type) else f.type) for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row: tuple) -> list:
    exact_keys = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    float_keys = [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]
    return [[value is None for value in row], exact_keys, float_keys]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-10)
    return ours == theirs


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the SQL's columns, types and rows, ignoring row order."""
    actual = _normalize_timestamps(result.toArrow())
    expected = _normalize_timestamps(run_sql(sql, data_dir))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows > 0
    for ours, theirs in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert ours == theirs or all(
            map(_values_match, ours, theirs)
        ), f"{ours} != {theirs}"
