"""Estimate mineral volumes from four sensor readings using constrained least squares."""

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct

from sondeline.schema import FEATURES, double_columns_ddl

# Gamma, sonic, density and neutron tool responses of each pure component.
ENDMEMBER_RESPONSES = {
    "quartz": (15.0, 55.5, 2.65, 0.0),
    "calcite": (10.0, 47.5, 2.71, 4.0),
    "clay": (150.0, 90.0, 2.6, 28.0),
    "water": (0.0, 189.0, 1.0, 100.0),
}

# Uncertainty of each tool, in the same order. A residual of this size is one unit of misfit.
TOOL_UNCERTAINTIES = (10.0, 3.0, 0.03, 2.0)

# Smaller volumes are floating-point noise, so the solution without that component is used.
_VOLUME_TOLERANCE = 1e-12


def estimate_mineral_volumes(
    rows: DataFrame,
    endmember_responses: Mapping[str, Sequence[float]] = ENDMEMBER_RESPONSES,
    tool_uncertainties: Sequence[float] = TOOL_UNCERTAINTIES,
) -> DataFrame:
    """For each of the ``feature_rows``, find the volumes that sum to 1 and minimize the misfit."""
    uncertainties = np.array(tool_uncertainties)
    endmembers = np.array(list(endmember_responses.values())) / uncertainties
    columns = [*endmember_responses, "misfit"]

    @pandas_udf(double_columns_ddl(columns))
    def solve(readings: pd.DataFrame) -> pd.DataFrame:
        volumes, misfit = _solve_volumes(
            readings.to_numpy() / uncertainties, endmembers
        )
        return pd.DataFrame(np.column_stack([volumes, misfit]), columns=columns)

    solutions = rows.select("well_id", "depth", solve(struct(*FEATURES)).alias("mix"))
    return solutions.select("well_id", "depth", "mix.*")


def _solve_volumes(
    readings: np.ndarray, endmembers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal volumes and their misfit by solving every subset of endmembers.

    This is exact because the non-negative optimum is the unconstrained optimum of some subset.
    """
    best_volumes = np.zeros((len(readings), len(endmembers)))
    best_volumes[:, 0] = 1
    best_misfit = np.full(len(readings), np.inf)
    for subset_size in range(1, len(endmembers) + 1):
        for first, *others in combinations(range(len(endmembers)), subset_size):
            directions = endmembers[others] - endmembers[first]
            fractions = (readings - endmembers[first]) @ np.linalg.pinv(directions)
            volumes = np.zeros_like(best_volumes)
            volumes[:, others] = fractions
            volumes[:, first] = 1 - fractions.sum(axis=1)
            misfit = np.square(volumes @ endmembers - readings).sum(axis=1)
            is_better = (volumes[:, [first, *others]] > _VOLUME_TOLERANCE).all(
                axis=1
            ) & (misfit < best_misfit)
            best_volumes[is_better], best_misfit[is_better] = (
                volumes[is_better],
                misfit[is_better],
            )
    return best_volumes, best_misfit
