"""Tests for propagating and predicting formation tops in wells without picks."""

import numpy as np
import pytest

from sondeline.operators.geology import get_latest_tops, predict_tops
from sondeline.operators.top_propagation import propagate_tops
from sondeline.operators.view import clean_log
from sondeline.plans import inputs
from sondeline.sources.tables import read_table
from tests.builders import NOON, samples, table, values


def _generate_log_gamma(seed: int) -> np.ndarray:
    """Generate 200 metres of log-transformed gamma readings, centred on zero."""
    return np.random.default_rng(seed).normal(0, 0.4, 200)


def _make_picks(spark, *picks: tuple):
    columns = ("pick_id", "well_id", "formation", "top_depth", "picked_at")
    rows = (
        dict(zip(columns, (pick_id, *pick, NOON))) for pick_id, pick in enumerate(picks)
    )
    return table(spark, "formation_tops", rows)


def _make_wells(spark, **locations: tuple):
    rows = (
        dict(well_id=w, field_name=f, east_m=x, north_m=0)
        for w, (f, x) in locations.items()
    )
    return table(spark, "wells", rows)


def _run_propagation(spark, logs: dict[str, tuple], *picks: tuple):
    """Propagate picks across ``logs``, a mapping of well ID to (start depth, log-gamma series).

    All wells share a field except the one named ``other_field``.
    """
    rows = (
        dict(well_id=well_id, depth=start_depth + offset, dgrc=60 * np.exp(log_gamma))
        for well_id, (start_depth, series) in logs.items()
        for offset, log_gamma in enumerate(series)
    )
    locations = {
        well_id: (str(well_id == "other_field"), 100 * i)
        for i, well_id in enumerate(logs)
    }
    log_df = clean_log(samples(spark, rows))
    return propagate_tops(
        log_df, _make_picks(spark, *picks), _make_wells(spark, **locations)
    )


def test_propagation_returns_depth_or_failure_reason_per_logged_well(spark):
    baseline = _generate_log_gamma(0)
    noisy = _generate_log_gamma(0) + 0.25 * _generate_log_gamma(1)
    logs = {
        "a": (1000, baseline),
        "deeper": (1100, baseline),
        "other_rock": (1000, _generate_log_gamma(2)),
    }
    logs |= {
        "swapped": (1000, np.r_[noisy[100:], baseline[:100]]),
        "other_field": (1000, baseline),
    }
    picks = [("a", " Chalk", 1050.25), ("a", "marl", 1150), ("a", "salt", 5000)]
    tops_df = _run_propagation(spark, logs, *picks).filter("origin <> 'picked'")
    assert values(
        tops_df, "well_id", "formation", "nvl(reason, string(top_depth))"
    ) == [
        (well_id, formation, outcome)
        for well_id, outcomes in {
            "deeper": ("1150.25", "1250.0"),
            "other_rock": ("no_match", "no_match"),
            "swapped": ("1150.25", "out_of_order"),
        }.items()
        for formation, outcome in zip(
            ("chalk", "marl", "salt"), (*outcomes, "no_logged_pick")
        )
    ]


def test_multi_hop_propagation_reaches_distant_wells_and_corrects_false_match(spark):
    # The gamma signature drifts from the picked well through three intermediate wells to the last
    # two. The last also contains a decoy of the picked well's pattern, initially its only match.
    def blend_series(angle: float) -> np.ndarray:
        return np.cos(angle) * _generate_log_gamma(0) + np.sin(
            angle
        ) * _generate_log_gamma(1)

    decoy = (blend_series(-0.45))[50:150]
    logs = {
        "a": (1000, blend_series(0)),
        **dict.fromkeys(["b1", "b2", "b3"], (1010, blend_series(0.4))),
    }
    logs |= {
        "far": (1020, blend_series(0.8)),
        "misled": (970, np.r_[decoy, blend_series(0.8)[50:]]),
    }
    tops_df = _run_propagation(spark, logs, ("a", "chalk", 1100))
    expected = [(1100, 0), (1110, 1), (1110, 1), (1110, 1), (1120, 2), (1120, 2)]
    assert values(tops_df, "top_depth", "least(hops, 2)", by="well_id") == expected

    single_hop_df = _run_propagation(
        spark,
        {well_id: logs[well_id] for well_id in ("a", "misled")},
        ("a", "chalk", 1100),
    )
    assert values(single_hop_df, "top_depth", by="well_id") == [1100, 1020]


def test_propagated_tops_match_held_out_picks(spark, medium_dir):
    log_df = inputs.log(spark, medium_dir)
    picks_df = read_table(spark, medium_dir, "formation_tops")
    is_held_out = "hash(well_id) % 2 = 0"
    tops_df = propagate_tops(
        log_df, picks_df.filter(f"NOT {is_held_out}"), inputs.wells(spark, medium_dir)
    )

    held_out_df = get_latest_tops(picks_df.filter(is_held_out)).withColumnRenamed(
        "top_depth", "picked"
    )
    nearby_df = held_out_df.join(log_df, "well_id").filter(
        "abs(depth - picked) <= 16 AND dgrc > 0"
    )
    logged_picks_df = (
        nearby_df.groupBy("well_id", "formation", "picked")
        .count()
        .filter("count >= 50")
    )
    propagated_df = logged_picks_df.join(
        tops_df.filter("origin = 'carried'"), ["well_id", "formation"]
    )
    depth_errors = values(propagated_df, "abs(top_depth - picked)")
    assert len(depth_errors) >= 0.5 * logged_picks_df.count() >= 10
    assert np.mean(np.array(depth_errors) <= 3) >= 0.9


def test_prediction_covers_every_formation_in_field_regardless_of_distance(spark):
    eastings = dict(new=0, a=10, b=-20, c=20, d=30, remote=99_980, unplaced=None)
    wells_df = _make_wells(
        spark,
        **{well_id: ("f", x) for well_id, x in eastings.items()},
        elsewhere=("g", 0),
    )
    picks = [
        (well_id, "chalk", depth)
        for well_id, depth in zip("abcd", (100, 130, 160, 999))
    ]
    tops_df = predict_tops(
        wells_df, _make_picks(spark, *picks, ("remote", "salt", 700))
    )
    *new_well_tops, chalk, salt = values(tops_df, *tops_df.columns)
    # The inverse squared distance weights are 1/100, 1/400 and 1/400.
    assert new_well_tops == [
        ("new", "chalk", pytest.approx(115), 3, 10, 60),
        ("new", "salt", pytest.approx(700), 1, 99_980, 0),
    ]
    assert chalk[:2] == ("unplaced", "chalk") and salt[2:] == (
        pytest.approx(700),
        1,
        None,
        0,
    )
