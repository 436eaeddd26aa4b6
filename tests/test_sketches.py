"""Tests that sketch estimates stay within their stated error bounds."""

from collections import Counter

import numpy as np
import pandas as pd

from sondeline.operators.sketches import approx_distinct_depths, find_frequent_readings
from sondeline.plans import summaries
from sondeline.schema import CURVES, NULL_SENTINEL, PLOTTED_CURVES
from tests.builders import values


def _load_samples(data_dir: str) -> pd.DataFrame:
    samples = pd.read_parquet(f"{data_dir}/log_samples.parquet")
    return samples.assign(day=samples.ingested_at.dt.date)


def _is_present(column: pd.Series) -> pd.Series:
    return np.isfinite(column) & (column != NULL_SENTINEL)


def test_quartile_rank_error_is_within_half_a_percent(spark, data_dir):
    samples = _load_samples(data_dir)
    periods = {"all": samples, **{str(day): pdf for day, pdf in samples.groupby("day")}}
    valid_readings = {
        (period, curve): pdf[curve][_is_present(pdf[curve])]
        for period, pdf in periods.items()
        for curve in CURVES
        if _is_present(pdf[curve]).any()
    }
    actual = summaries.approx_curve_quartiles(spark, data_dir).collect()
    assert sorted((row.period_name, row.curve) for row in actual) == sorted(
        valid_readings
    )
    for period, curve, n, min_value, *quartiles, max_value in actual:
        readings = valid_readings[period, curve]
        assert (n, min_value, max_value) == (
            len(readings),
            readings.min(),
            readings.max(),
        )
        assert [min_value, *quartiles, max_value] == sorted(
            [min_value, *quartiles, max_value]
        )
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (readings < estimate).sum() <= (probability + 0.005) * n + 1
            assert (readings <= estimate).sum() >= (probability - 0.005) * n - 1


def test_distinct_depth_counts_are_within_five_percent(spark, data_dir):
    samples = _load_samples(data_dir)
    samples = samples[_is_present(samples.depth)]
    actual = summaries.approx_distinct_depths(spark, data_dir).collect()
    assert sorted(row.ingest_date for row in actual) == sorted(samples.day.unique())
    for day, row_count, daily, cumulative in actual:
        assert row_count == (samples.day == day).sum()
        for estimate, mask in (
            (daily, samples.day == day),
            (cumulative, samples.day <= day),
        ):
            exact_count = len(samples[mask].drop_duplicates(["well_id", "depth"]))
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_distinct_depth_counts_ignore_duplicates_and_row_order(spark):
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "'w' AS well_id",
        "double(id) AS depth",
        "timestamp_seconds(id * 5) AS ingested_at",
    )
    variants = [df, df.union(df).repartition(5), df.sortWithinPartitions(-df.depth)]
    columns = ["depths_today", "depths_to_date"]
    estimates = [
        values(approx_distinct_depths(variant), *columns) for variant in variants
    ]
    assert estimates[0] == estimates[1] == estimates[2]


def test_reports_all_frequent_values_and_no_rare_values(spark, data_dir):
    samples = _load_samples(data_dir)
    actual = summaries.approx_frequent_readings(spark, data_dir).collect()
    for curve in PLOTTED_CURVES:
        exact_counts = Counter(samples[curve][np.isfinite(samples[curve])])
        total = exact_counts.total()
        reported = [row for row in actual if row.curve == curve]
        frequent = {
            value for value, count in exact_counts.items() if count >= 0.005 * total
        }
        assert frequent <= {row.reading for row in reported}
        for row in reported:
            assert row.n == total and exact_counts[row.reading] >= 0.004 * total
            assert 0 <= row.occurrences - exact_counts[row.reading] <= 0.001 * total


def test_frequent_value_is_found_when_pruned_from_most_partitions(spark):
    # In nine partitions the value occurs 9 times in 5,000 rows, so it is pruned locally.
    # The first partition raises its overall frequency to 0.5%.
    value_expr = "IF(id % 5000 < 9 OR id < 169, -1D, id)"
    df = spark.range(0, 50_000, 1, 10).selectExpr(
        *(f"{value_expr} AS {c}" for c in PLOTTED_CURVES)
    )
    actual = find_frequent_readings(df).collect()
    assert [(row.reading, row.n) for row in actual] == [(-1, 50_000)] * len(
        PLOTTED_CURVES
    )
    assert all(250 <= row.occurrences < 300 for row in actual)


def test_positive_and_negative_zero_count_as_one_frequent_value(spark):
    value_expr = "CASE id % 300 WHEN 0 THEN 0D WHEN 1 THEN double('-0.0') ELSE id END"
    df = spark.range(3000).selectExpr(*(f"{value_expr} AS {c}" for c in PLOTTED_CURVES))
    assert {tuple(row)[1:] for row in find_frequent_readings(df).collect()} == {
        (0, 3000, 20)
    }
    assert find_frequent_readings(df.limit(0)).collect() == []
