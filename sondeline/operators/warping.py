"""Correlate wells by dynamic time warping (DTW) of their gamma logs.

Spark aggregates each well into depth bins and pairs it with one type well, so the work scales with
the number of wells and their length rather than the number of samples or possible pairs.
"""

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sondeline.operators.groups import skew_safe_join
from sondeline.operators.view import bin_gamma, collect_gamma_bins
from sondeline.session import parallelism
from sondeline.workspace import materialize

# Maximum number of cost matrix cells that a task holds in memory at once (32 MB).
MAX_CELLS = 4_000_000

_PATH_SCHEMA = (
    "well_id string, tops array<double>, type_well_id string, type_tops array<double>, "
    "path_cost double"
)


def align_wells(log: DataFrame, wells: DataFrame, bin_metres: int = 5) -> DataFrame:
    """Align each well's gamma log to a subsequence of its field's type log, the one with most bins."""
    well_fields = wells.where("field_name IS NOT NULL").select("well_id", "field_name")
    gamma_logs = collect_gamma_bins(bin_gamma(log, bin_metres), ["well_id"])
    gamma_logs = materialize(gamma_logs.join(well_fields, "well_id"))
    longest_log_sql = """
        min_by(struct(well_id AS type_well_id, tops AS type_tops, gammas AS type_gammas),
               struct(-size(tops), well_id)) AS longest
    """
    type_logs = (
        gamma_logs.groupBy("field_name")
        .agg(expr(longest_log_sql))
        .select("field_name", "longest.*")
    )
    # The pairs are small but slow to align, so Spark must not coalesce them into a few partitions.
    num_partitions = parallelism(log.sparkSession)
    return (
        skew_safe_join(gamma_logs, type_logs, ["field_name"])
        .where("well_id <> type_well_id")
        .repartition(num_partitions, "well_id")
        .mapInPandas(_align_batches, _PATH_SCHEMA)
        .selectExpr(
            "*", "inline(arrays_zip(tops, type_tops)) AS (bin_top, type_bin_top)"
        )
        .select("well_id", "bin_top", "type_well_id", "type_bin_top", "path_cost")
    )


def _align_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        costs, alignments = zip(
            *map(cheapest_path, batch["gammas"], batch["type_gammas"])
        )
        type_tops = [
            tops[indices] for tops, indices in zip(batch["type_tops"], alignments)
        ]
        wells = batch[["well_id", "tops", "type_well_id"]]
        yield wells.assign(type_tops=type_tops, path_cost=costs)


def cheapest_path(
    series: np.ndarray, type_series: np.ndarray, max_cells: int = MAX_CELLS
) -> tuple[float, list[int]]:
    """Return the cost of an optimal warping path and the first type bin it matches to each bin.

    A path covers all of ``series``, and each step advances one or both series by a bin.
    """
    last_costs, alignment, start_idx = _backtrack_path(
        np.square(series[0] - type_series), series[1:], type_series, None, max_cells
    )
    return float(last_costs.min()), [start_idx, *alignment]


def _iter_cost_rows(
    prev_row: np.ndarray, series: np.ndarray, type_series: np.ndarray
) -> Iterator[np.ndarray]:
    """For each bin of ``series``, yield the minimum cumulative cost of reaching every type bin."""
    for value in series:
        step_costs = np.square(value - type_series)
        row = step_costs + prev_row
        np.minimum(row[1:], step_costs[1:] + prev_row[:-1], out=row[1:])
        # Apply horizontal steps (along the type log only) as a prefix scan with doubling strides.
        stride = 1
        while (
            (horizontal_costs := row[:-stride] + step_costs[stride:]) < row[stride:]
        ).any():
            np.minimum(row[stride:], horizontal_costs, out=row[stride:])
            step_costs[stride:] = step_costs[stride:] + step_costs[:-stride]
            stride *= 2
        yield (prev_row := row)


def _backtrack_path(
    prev_row: np.ndarray,
    series: np.ndarray,
    type_series: np.ndarray,
    end_idx: int | None,
    max_cells: int,
) -> tuple[np.ndarray, list[int], int]:
    """Backtrack an optimal path to ``prev_row`` from type bin ``end_idx``, or the lowest-cost one.

    Returns the last cost row, each bin's first matched type bin, and the path's column in
    ``prev_row``. If the cost matrix exceeds ``max_cells``, the lower half is backtracked first and
    the upper half is recomputed.
    """
    if len(series) > 1 and len(series) * len(type_series) > max_cells:
        upper, lower = np.array_split(series, 2)
        [middle_row] = deque(_iter_cost_rows(prev_row, upper, type_series), maxlen=1)
        last_costs, lower_alignment, end_idx = _backtrack_path(
            middle_row, lower, type_series, end_idx, max_cells
        )
        _, upper_alignment, end_idx = _backtrack_path(
            prev_row, upper, type_series, end_idx, max_cells
        )
        return last_costs, upper_alignment + lower_alignment, end_idx

    costs = [prev_row, *_iter_cost_rows(prev_row, series, type_series)]
    alignment = [0] * len(series)
    row = len(series)
    column = int(costs[-1].argmin()) if end_idx is None else end_idx
    while row > 0:
        alignment[row - 1] = column
        predecessors = [(row - 1, column - 1), (row - 1, column), (row, column - 1)]
        _, row, column = min((costs[i][j], i, j) for i, j in predecessors if j >= 0)
    return costs[-1], alignment, column
