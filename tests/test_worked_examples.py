"""Tests for audits and conversions using small cases with hand-calculated results."""

from math import exp, pi, sqrt

import pytest

from sondeline.operators.evaluation import (
    find_bad_hole_intervals,
    build_synthetic_seismogram,
)
from sondeline.operators.quality import compute_repeatability
from sondeline.operators.trajectory import compute_vertical_depths
from sondeline.operators.view import clean_log
from tests.builders import NOON, later, samples, table, values


def test_sensor_bias_excludes_sentinel_values(spark):
    readings = [(1, 2.0), (2, 2.0), (3, -9999), (1, 2.25), (2, 1.5), (3, 2.0)]
    samples_df = samples(
        spark, (dict(depth=depth, alcdlc=density) for depth, density in readings)
    )
    result_df = compute_repeatability(samples_df)
    rms = sqrt((0.25**2 + 0.5**2) / 2)
    assert values(result_df, *result_df.columns) == [("w", "alcdlc", 2, 1, -0.125, rms)]


def test_bad_hole_detection_ignores_sentinel_values(spark):
    corrections = [0.2, -0.3, 0.0, -9999, -999, 0.1, None]
    rows = (
        dict(depth=d, aldclc=c, btsflag=int(c is None))
        for d, c in enumerate(corrections)
    )
    result_df = find_bad_hole_intervals(clean_log(samples(spark, rows)))
    assert values(result_df, *result_df.columns[1:]) == [
        (0, 1, 1, 2, 2, 0),
        (6, 6, 0, 1, 0, 1),
    ]


def test_single_reflector_produces_single_wavelet(spark):
    # A slowness of 304.8 microseconds per foot gives a two-way travel time of 2 ms per metre.
    rows = (dict(depth=d, btcs=304.8, alcdlc=2 if d == 0 else 3) for d in (0, 1.5))
    result_df = build_synthetic_seismogram(clean_log(samples(spark, rows)))
    trace = dict(values(result_df, "two_way_ms", "amplitude"))
    phase = (pi * 30 * 0.01) ** 2
    assert (min(trace), max(trace)) == (-32, 36) and trace[2] == pytest.approx(0.2)
    assert trace[-8] == trace[12] == pytest.approx(0.2 * (1 - 2 * phase) * exp(-phase))


def test_quarter_circle_arc_increases_vertical_depth_by_radius(spark):
    # The well is vertical to 100 m, then builds to horizontal along an arc of radius 200 m.
    landing_depth = 100 + 100 * pi
    stations = [(100, 0, NOON), (landing_depth, 90, later(days=1))]
    stations += [(landing_depth, 45, NOON), (50, 181, NOON)]
    columns = ("station_id", "measured_depth", "inclination", "surveyed_at")
    paths = (
        dict(zip(columns, (n, *s)), well_id="w", azimuth=-30)
        for n, s in enumerate(stations)
    )
    depths = [-1, 60, 60, 100 + 100 * pi / 3, landing_depth, 900]
    df = samples(
        spark, [*(dict(depth=depth) for depth in depths), dict(well_id="v", depth=5)]
    )
    result_df = compute_vertical_depths(df, table(spark, "well_paths", paths))
    assert values(result_df, "round(vertical_depth, 6)", "basis", by="depth") == [
        (None, "unsurveyed"),
        (60, "surveyed"),
        (200, "surveyed"),
        (300, "surveyed"),
        (300, "projected"),
    ]
