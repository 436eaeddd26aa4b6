"""Tests for missing values, derived curves and the cleaned view, using hand-calculated examples."""

import random
from math import inf, isnan, nan

import pytest

from sondeline.functions.petrophysics import porosity
from sondeline.functions.readings import two_decimals
from sondeline.operators.reading_tables import build_labelled_readings
from sondeline.operators.statistics import (
    compute_curve_statistics,
    format_statistics_panel,
)
from sondeline.operators.tracks import count_curve_points, find_curve_segments
from sondeline.operators.view import nullify_sentinels, clean_log, current_view, enrich
from tests.builders import samples, table, values


@pytest.mark.parametrize(
    ("r15p", "r09p", "r39p", "phi", "sw"),
    [
        (2, 3, 1, 0.24528301886792447, 0.25),
        (10, 1, 3, -2.7735849056603774, 0.75),
        (-1, -3, 1, 1.3773584905660377, -0.5),
        (0, 0, 1, None, None),
        (-999.25, 1, -999.25, None, None),
        (None, 1, 0, None, None),
        (2, 2, -2, 0.24528301886792447, None),
        (inf, inf, 1, -inf, 0.0),
    ],
)
def test_derived_curves(spark, r15p, r09p, r39p, phi, sw):
    df = samples(spark, [dict(r15p=r15p, r09p=r09p, r39p=r39p)])
    assert values(enrich(df), "phi", "sw") == [(phi, sw)]


def test_nan_propagates_through_enrichment_but_is_null_in_clean_log(spark):
    df = samples(spark, [dict(depth=1, r15p=nan, r09p=1, r39p=inf)])
    [(phi, sw)] = values(enrich(df), "phi", "sw")
    assert isnan(phi) and sw == 1
    assert values(clean_log(df), "r15p", "r39p", "phi", "sw") == [(None,) * 4]


def test_porosity_accepts_custom_curve_and_matrix(spark):
    df = samples(spark, [dict(alcdlc=2.0)])
    assert df.select(porosity("alcdlc", matrix=4)).first()[0] == 0.5


def test_only_exact_sentinel_is_nullified(spark):
    df = samples(spark, [dict(depth=-999.25, dgrc=-999, btcs=inf, tnps=0)])
    assert values(nullify_sentinels(df), "depth", "dgrc", "btcs", "tnps") == [
        (None, -999, inf, 0)
    ]


def test_view_depth_bounds_are_inclusive(spark):
    df = samples(
        spark, (dict(depth=d) for d in (7499.5, 7500, 11000, 11000.5, None, nan))
    )
    assert values(current_view(df), "depth") == [7500, 11000]


def test_view_keeps_entire_latest_row_per_depth(spark):
    df = samples(spark, [dict(depth=8000, dgrc=50, tnps=20), dict(depth=8000, tnps=21)])
    assert values(current_view(df), "seq", "dgrc", "tnps") == [(2, None, 21)]


def _make_gamma_samples(spark, readings):
    return samples(spark, (dict(depth=100 * i, dgrc=r) for i, r in enumerate(readings)))


def test_statistics_interpolate_quartiles_and_skip_missing_values(spark):
    stats_df = compute_curve_statistics(
        _make_gamma_samples(spark, [1, 2, 3, 4, None, nan, -999.25]), window=None
    )
    by_curve = {row.curve: tuple(row)[2:] for row in stats_df.collect()}
    assert by_curve["dgrc"] == pytest.approx(
        (4, 2.5, 1.2909944487358056, 1, 1.75, 2.5, 3.25, 4)
    )
    assert by_curve["tnps"] == (0, *[None] * 7)


def test_panel_rounds_exact_binary_values_to_two_decimals(spark):
    sample = dict(depth=8300.125, dgrc=0.125, btcs=2.675, btcss=1.005, tnps=-0.001)
    panel_df = format_statistics_panel(
        compute_curve_statistics(samples(spark, [sample]))
    )
    cells = {
        row.statistic: [row[column] for column in sample] for row in panel_df.collect()
    }
    assert cells["max"] == ["8300.12", "0.12", "2.67", "1.00", "-0.00"]
    assert cells["count"] == ["1.00"] * 5
    assert cells["std"] == [None] * 5


def test_two_decimals_matches_python_formatting_across_magnitudes(spark):
    rng = random.Random(8)
    numbers = [
        rng.uniform(-9, 9) * 10**power for power in range(-6, 80) for _ in range(40)
    ]
    numbers += [sign * (2**power + 0.125) for power in range(52) for sign in (1, -1)]
    numbers += [thousandths / 1000 for thousandths in range(-2995, 3000, 10)]
    df = spark.createDataFrame([(number,) for number in numbers], "x double")
    actual = [text for (text,) in df.select(two_decimals(df.x)).collect()]
    assert actual == [f"{number:.2f}" for number in numbers]


def test_curve_segments_split_only_at_missing_values(spark):
    log_df = clean_log(_make_gamma_samples(spark, [1, 0, None, None, 3, None, 4, 5]))
    segments = values(
        find_curve_segments(log_df), "segment_no", "top_depth", "base_depth", "points"
    )
    assert segments == [(1, 0, 100, 2), (2, 400, 400, 1), (3, 600, 700, 2)]
    assert values(count_curve_points(log_df), "curve", "points") == [("dgrc", 5)]


def test_table_filters_apply_to_default_labels(spark):
    log_df = clean_log(_make_gamma_samples(spark, [1, None, 3]))
    catalog_df = table(spark, "curve_catalog", [])

    def get_readings(**filters):
        return values(
            build_labelled_readings(log_df, catalog_df, filters), "unit", "reading"
        )

    assert get_readings(
        descr=lambda col: col == "DGRC", reading=lambda col: col != 1
    ) == [("Units", 3)]
    assert get_readings(unit=lambda col: col == "none such") == []
    with pytest.raises(ValueError, match="colour"):
        get_readings(colour=lambda col: col == "red")
