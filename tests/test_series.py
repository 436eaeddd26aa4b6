"""Tests comparing block-wise scans, ranking and quantiles with plain Python references."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import desc

from sondeline.operators import groups
from sondeline.operators.quantiles import summarize_curves
from sondeline.operators.series import (
    Series,
    next_non_null,
    max_before,
    previous_non_null,
    with_group_rank,
    running_sum,
    series_sum,
)
from tests.builders import values


def _make_sparse_rows() -> list[tuple]:
    """Return rows for three wells, with some blocks all null and others empty."""
    rng = random.Random(1)
    rows = [("lone", 5.0, None)]
    for well_id, size in (("dense", 900), ("sparse", 25)):
        for step in rng.sample(range(-800, 3000), size):
            has_value = rng.random() < 0.3 and not 500 < step < 1500
            rows.append((well_id, step / 4, rng.randint(-9, 9) if has_value else None))
    return sorted(rows)


@pytest.mark.parametrize("layout", ["by_depth", "by_range", "uncut"])
def test_scans_carry_state_across_block_boundaries(spark, layout):
    rows = _make_sparse_rows()
    df = spark.createDataFrame(rows, "well_id string, depth double, v int")
    scanned = getattr(Series, layout)(df, keys=["well_id"], order=["depth"]).scan(
        so_far=running_sum("v"),
        overall=series_sum("v"),
        peak=max_before("v"),
        before=previous_non_null("v"),
        after=next_non_null("v"),
    )
    expected = []
    for _, well_rows in groupby(rows, key=lambda row: row[0]):
        well_rows = list(well_rows)
        for well_id, depth, value in well_rows:
            preceding = [v for _, d, v in well_rows if d < depth and v is not None]
            following = [v for _, d, v in well_rows if d > depth and v is not None]
            cumsum = sum(preceding) + (value or 0)
            neighbors = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            expected.append(
                (
                    cumsum,
                    cumsum + sum(following),
                    max(preceding, default=None),
                    *neighbors,
                )
            )
    columns = ["so_far", "overall", "peak", "before", "after"]
    assert values(scanned.rows, *columns, by=["well_id", "depth"]) == expected


def test_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("IF(id % 10 = 0, 'b', 'a') AS name", "id")
    ranked_df = with_group_rank(df, ["name"], [desc("id")])
    actual = values(
        ranked_df, "table_row", "rank_no", "group_rows", by=["name", desc("id")]
    )
    first_group = [(rank, rank, 4500) for rank in range(1, 4501)]
    assert actual == first_group + [(4500 + rank, rank, 500) for rank in range(1, 501)]


@pytest.mark.parametrize("group_limit", [0, 100, 10_000])
def test_quantiles_are_exact_by_sorting_and_by_selection(spark, group_limit):
    rng = np.random.default_rng(2)
    wells = {
        "spread": rng.normal(0, 1, 1001) * 10.0 ** rng.integers(-30, 30, 1001),
        "narrow": 2.4 + rng.random(700) * 1e-9,
        "repeats": rng.choice([-1.0, -0.0, 0.0, 5e-324, 1.0], 600),
        "pair": np.array([-3.0, 1e6]),
        "one": np.array([7.0]),
    }
    rows = [
        (name, float(value), None)
        for name, readings in wells.items()
        for value in readings
    ]
    df = spark.createDataFrame(
        rows + [("one", None, None)], "well string, x double, y double"
    )
    probabilities = {"low": 0.0, "p5": 0.05, "p50": 0.5, "p75": 0.75, "high": 1.0}
    summary = summarize_curves(
        df, ["well"], ["x", "y"], probabilities, group_limit=group_limit
    )

    actual = {(row.well, row.curve): tuple(row)[2:] for row in summary.collect()}
    assert len(actual) == 2 * len(wells)
    for name, readings in wells.items():
        n, mean, std, *quantiles = actual[name, "x"]
        expected = np.quantile(readings, [0, 1, *probabilities.values()])
        assert quantiles == pytest.approx(expected, rel=1e-13, abs=0)
        assert (n, mean) == pytest.approx((len(readings), readings.mean()))
        assert std == (pytest.approx(readings.std(ddof=1)) if n > 1 else None)
        assert actual[name, "y"] == (0, *[None] * 9)


def test_split_by_group_size_handles_too_many_large_groups_to_collect(spark):
    df = spark.range(5000).selectExpr("IF(id < 4000, id div 2, id) AS name")
    small_df, large_df = groups.split_by_group_size(df, ["name"], limit=1)
    assert (small_df.count(), large_df.count(), large_df.columns) == (
        1000,
        4000,
        ["name"],
    )
