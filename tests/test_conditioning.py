"""Compare smoothing, resampling and despiking against NumPy, using non-default parameters."""

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from sondeline.operators.conditioning import resample, smooth
from sondeline.operators.spikes import find_spikes
from sondeline.operators.view import clean_log
from tests.builders import samples, values

_RNG = np.random.default_rng(9)
DEPTHS = (
    np.cumsum(_RNG.choice([0.125, 0.5, 1.5, 70], 400, p=[0.4, 0.4, 0.18, 0.02])) - 100
)
GAMMAS = _RNG.lognormal(4, 0.5, 400)


@pytest.fixture
def log(spark):
    return clean_log(
        samples(spark, (dict(depth=d, dgrc=g) for d, g in zip(DEPTHS, GAMMAS)))
    )


@pytest.mark.parametrize("width", [0.25, 3, 200])
def test_smoothing_matches_moving_average(log, width):
    expected = [GAMMAS[abs(DEPTHS - depth) <= width / 2].mean() for depth in DEPTHS]
    smoothed_df = smooth(log, ["dgrc"], width)
    assert values(smoothed_df, "dgrc_smooth", by="depth") == pytest.approx(expected)


@pytest.mark.parametrize("step", [0.1524, 10])
def test_resampling_interpolates_across_gaps_longer_than_a_block(log, step):
    grid = step * np.arange(np.ceil(DEPTHS[0] / step), DEPTHS[-1] // step + 1)
    actual = values(resample(log, step, max_jump=70), "dgrc", by="grid_depth")
    assert actual == pytest.approx(np.interp(grid, DEPTHS, GAMMAS))


@pytest.mark.parametrize("half", [1, 40])
def test_spike_detection_matches_rolling_mad_reference(log, half):
    windows = sliding_window_view(GAMMAS, 2 * half + 1)
    deviations = abs(windows - np.median(windows, axis=1, keepdims=True))
    expected = DEPTHS[half:-half][
        deviations[:, half] > 3 * np.median(deviations, axis=1)
    ]
    assert values(find_spikes(log, half, threshold=3), "depth") == list(expected) != []
