"""Compare the iterative and numerical operators against brute-force reference implementations."""

import random
from functools import cache
from math import dist, inf

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sondeline.operators.beds import detect_bed_boundaries
from sondeline.operators.conditioning import smooth
from sondeline.operators.minerals import (
    ENDMEMBER_RESPONSES,
    TOOL_UNCERTAINTIES,
    estimate_mineral_volumes,
)
from sondeline.operators.spatial import find_nearest_wells
from sondeline.operators.view import clean_log
from sondeline.operators.warping import cheapest_path
from sondeline.plans import inputs, interpretation, preparation
from sondeline.plans.shared_sql import WITH_LOG
from sondeline.schema import FEATURES
from sondeline.session import tuned
from tests.builders import samples, table, values
from tests.comparison import assert_matches_sql, run_sql


def _load_depth_bins(data_dir: str, bin_size_m: int) -> dict[str, pd.DataFrame]:
    query = f"""
        {WITH_LOG}
        SELECT well_id, field_name, {bin_size_m} * floor(depth / {bin_size_m}) AS top, avg(dgrc) AS gamma
        FROM log LEFT JOIN wells USING (well_id) WHERE dgrc > 0 GROUP BY ALL ORDER BY top
    """
    return dict(list(run_sql(query, data_dir).to_pandas().groupby("well_id")))


def _reference_beds(tops: np.ndarray, gammas: np.ndarray) -> list[tuple]:
    def cost(segment: np.ndarray) -> float:
        return np.square(segment - segment.mean()).sum()

    splits = [
        (cost(gammas[:split]) + cost(gammas[split:]), split)
        for split in range(3, len(gammas) - 2)
    ]
    split_cost, split = min(splits, default=(inf, 0))
    if cost(gammas) - split_cost <= 1000:
        return [(tops[0], tops[-1] + 1, len(gammas), gammas.mean())]
    upper_beds = _reference_beds(tops[:split], gammas[:split])
    return upper_beds + _reference_beds(tops[split:], gammas[split:])


@pytest.mark.parametrize("task_bins", [400, 100_000])
def test_beds_match_reference_binary_segmentation(spark, data_dir, task_bins):
    beds_df = detect_bed_boundaries(inputs.log(spark, data_dir), task_bins=task_bins)
    expected = [
        (well_id, bed_no, *bed[:-1], pytest.approx(bed[-1]))
        for well_id, bins in sorted(_load_depth_bins(data_dir, 1).items())
        for bed_no, bed in enumerate(
            _reference_beds(bins.top.values, bins.gamma.values), 1
        )
    ]
    assert values(beds_df, *beds_df.columns) == expected


@pytest.mark.parametrize("task_bins", [2, 100])
def test_segmentation_breaks_ties_with_shallower_split(spark, task_bins):
    gammas = [10.1, 10.1, 10.1, 55.1, 100.1, 100.1, 100.1]
    log_df = clean_log(
        samples(spark, (dict(depth=50 * i, dgrc=g) for i, g in enumerate(gammas)))
    )
    assert values(
        detect_bed_boundaries(log_df, task_bins=task_bins), "bed_no", "bins"
    ) == [(1, 3), (2, 4)]


def test_segmentation_handles_many_distributed_split_iterations(spark):
    # Gamma grows tenfold per bed, so each split separates only the last bed.
    rows = (dict(depth=i, dgrc=100 * 10 ** (i // 3)) for i in range(39))
    beds_df = detect_bed_boundaries(clean_log(samples(spark, rows)), task_bins=4)
    assert values(beds_df, "bed_no", "bins") == [(bed_no, 3) for bed_no in range(1, 14)]


def _min_alignment_cost(series, type_series) -> float:
    @cache
    def cost(i: int, j: int) -> float:
        if j < 0:
            return inf
        prev_cost = (
            0 if i == 0 else min(cost(i - 1, j), cost(i - 1, j - 1), cost(i, j - 1))
        )
        return prev_cost + (series[i] - type_series[j]) ** 2

    cost_matrix = [
        [cost(i, j) for j in range(len(type_series))] for i in range(len(series))
    ]
    return min(cost_matrix[-1])


def _constrained_alignment_cost(series, type_series, match_indices) -> float:
    """Return the minimum path cost when each bin is first aligned at its given match index."""
    assert list(match_indices) == sorted(match_indices)
    ends = [*match_indices[1:], 0]
    return sum(
        (value - type_series[j]) ** 2
        for value, start, end in zip(series, match_indices, ends)
        for j in range(start, max(start + 1, end))
    )


_SERIES = st.lists(
    st.sampled_from([1.0, 2.0, 3.0, 50.0, 51.5, 1e30]), min_size=1, max_size=24
)


@given(_SERIES, _SERIES, st.integers(1, 200))
def test_dtw_finds_optimal_path_for_any_memory_budget(series, type_series, max_cells):
    cost, match_indices = cheapest_path(
        np.array(series), np.array(type_series), max_cells
    )
    assert cost == pytest.approx(_min_alignment_cost(series, type_series))
    assert cost == pytest.approx(
        _constrained_alignment_cost(series, type_series, match_indices)
    )


def test_wells_are_aligned_to_longest_well_in_field(spark, data_dir):
    wells = {
        well_id: bins
        for well_id, bins in _load_depth_bins(data_dir, 5).items()
        if bins.field_name.iloc[0]
    }
    longest_first = sorted(wells, key=lambda well_id: (-len(wells[well_id]), well_id))
    type_wells = {
        wells[well_id].field_name.iloc[0]: well_id
        for well_id in reversed(longest_first)
    }

    aligned_pdf = (
        interpretation.well_alignment(spark, data_dir).toPandas().sort_values("bin_top")
    )
    assert set(aligned_pdf.well_id) == set(wells) - set(type_wells.values()) != set()
    for well_id, path in aligned_pdf.groupby("well_id"):
        well_bins, type_well_id = (
            wells[well_id],
            type_wells[wells[well_id].field_name.iloc[0]],
        )
        series = (list(well_bins.gamma), list(wells[type_well_id].gamma))
        match_indices = [
            list(wells[type_well_id].top).index(top) for top in path.type_bin_top
        ]
        assert list(path.bin_top) == list(well_bins.top) and set(path.type_well_id) == {
            type_well_id
        }
        assert path.path_cost.values == pytest.approx(_min_alignment_cost(*series))
        assert path.path_cost.values == pytest.approx(
            _constrained_alignment_cost(*series, match_indices)
        )


def test_mineral_volumes_satisfy_optimality_conditions(spark, data_dir):
    features_pdf = run_sql(f"{WITH_LOG} FROM feature_rows", data_dir).to_pandas()
    result_pdf = (
        interpretation.mineral_volumes(spark, data_dir).toPandas().merge(features_pdf)
    )
    assert len(result_pdf) == len(features_pdf)

    volumes = result_pdf[list(ENDMEMBER_RESPONSES)].to_numpy()
    components = np.array(list(ENDMEMBER_RESPONSES.values())) / TOOL_UNCERTAINTIES
    residuals = (
        volumes @ components
        - result_pdf[list(FEATURES)].to_numpy() / TOOL_UNCERTAINTIES
    )
    assert (volumes >= 0).all() and np.allclose(volumes.sum(axis=1), 1)
    assert np.allclose(result_pdf.misfit, np.square(residuals).sum(axis=1))
    # Moving volume from a nonzero component to any other must not reduce the misfit.
    gradients = residuals @ components.T
    assert np.isclose(gradients, gradients.min(axis=1, keepdims=True), atol=1e-6)[
        volumes > 0
    ].all()


def test_exact_mixture_gives_zero_volume_for_absent_minerals(spark):
    mix = 0.75 * np.array(ENDMEMBER_RESPONSES["quartz"]) + 0.25 * np.array(
        ENDMEMBER_RESPONSES["water"]
    )
    [row] = estimate_mineral_volumes(
        samples(spark, [dict(zip(FEATURES, mix))])
    ).collect()
    assert (row.quartz, row.calcite, row.clay) == (pytest.approx(0.75), 0, 0)


def test_nearest_neighbours_are_exact_in_dense_grid_cells(spark):
    rng = random.Random(3)
    clusters = [
        ((0, 0), 0),
        ((0, 0), 2),
        ((900, -40), 30),
        ((4000, 3000), 0),
        ((0, 0), 9000),
    ]
    clusters.append(((1, 1), 1e-5))
    points = [
        (east + rng.gauss(0, stddev), north + rng.gauss(0, stddev))
        for (east, north), stddev in clusters
        for _ in range(60)
    ]
    locations = {f"w{i:03}": point for i, point in enumerate(points)}
    logged_ids = set(rng.sample(sorted(locations), 150))
    rows = (
        dict(well_id=well_id, east_m=x, north_m=y)
        for well_id, (x, y) in locations.items()
    )
    wells_df = table(spark, "wells", rows)

    result_df = find_nearest_wells(
        wells_df,
        wells_df.where(wells_df.well_id.isin(logged_ids)),
        3,
        5000,
        cell_capacity=6,
    )
    expected = []
    for well_id, point in locations.items():
        nearest = sorted(
            (dist(point, locations[other_id]), other_id)
            for other_id in logged_ids - {well_id}
        )[:3]
        expected += [
            (well_id, rank, other_id)
            for rank, (d, other_id) in enumerate(nearest, 1)
            if d <= 5000
        ]
    assert values(result_df, "well_id", "rank_no", "offset_well_id") == expected


@pytest.mark.parametrize("batch_rows", [7, 37])
def test_spike_detection_is_independent_of_arrow_batch_size(
    spark, awkward_dir, batch_rows
):
    with tuned(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        spikes_df = preparation.despike_curves(spark, awkward_dir)
        assert_matches_sql(spikes_df, preparation.SPIKES_SQL, awkward_dir)


def test_extreme_spike_affects_only_nearby_smoothed_values(spark):
    rows = (dict(depth=i / 2, dgrc=3e38 if i == 21 else 0.5) for i in range(40))
    smoothed_df = smooth(clean_log(samples(spark, rows)))
    assert values(smoothed_df.where("dgrc_smooth <> 0.5"), "depth * 2") == list(
        range(16, 27)
    )
