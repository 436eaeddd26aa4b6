"""Condition cleaned logs for interpretation: resampling, gap filling, smoothing and rescaling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sondeline.functions.readings import is_positive, sql_double, floor_as_double
from sondeline.operators.groups import skew_safe_join, lookup_join, unpivot_curves
from sondeline.operators.quantiles import summarize_curves
from sondeline.operators.series import (
    BLOCK_COLUMN,
    BLOCK_WINDOW_SPEC,
    add_halo_rows,
    drop_halo_rows,
)
from sondeline.schema import PLOTTED_CURVES
from sondeline.workspace import materialize

NOISY_CURVES = ("dgrc", "alcdlc", "tnps")


def resample(log: DataFrame, step: float = 0.5, max_jump: float = 2.0) -> DataFrame:
    """Resample the plotted curves at every multiple of ``step`` using linear interpolation.

    Values are never extrapolated, and grid depths inside gaps wider than ``max_jump`` are skipped.
    """
    step_sql = sql_double(step)
    row_struct = f"struct(depth, {', '.join(PLOTTED_CURVES)})"
    with_halo = add_halo_rows(
        log.selectExpr("well_id", "depth", *PLOTTED_CURVES), max_jump
    )
    prev_row = expr(f"lag({row_struct}) OVER ({BLOCK_WINDOW_SPEC})")
    pairs = drop_halo_rows(with_halo.withColumn("above", prev_row))
    interpolation_exprs = [f"""IF(grid_depth = depth, {c},
               above.{c} + try_divide(({c} - above.{c}) * (grid_depth - top), depth - top))
               AS {c}""" for c in PLOTTED_CURVES]
    top = f"IF(depth - above.depth <= {sql_double(max_jump)}, above.depth, depth)"
    return (
        pairs.withColumn("top", expr(top))
        .withColumn(
            "up", expr(f"explode(sequence(0, floor((depth - top) / {step_sql})))")
        )
        .withColumn(
            "grid_depth", (floor_as_double(f"depth / {step_sql}") - col("up")) * step
        )
        .filter("grid_depth = depth OR (grid_depth > top AND grid_depth < depth)")
        .selectExpr("well_id", "grid_depth", *interpolation_exprs)
    )


def fill_short_gaps(log: DataFrame, max_gap: float = 5.0) -> DataFrame:
    """Interpolate each missing value whose surrounding readings are at most ``max_gap`` apart.

    The per-curve windows run over missing values only. The first and last rows of a gap carry the
    adjacent readings, which are forward- and backward-filled across the rest of the gap.
    """
    row_struct = f"struct(depth, {', '.join(PLOTTED_CURVES)})"
    with_neighbours = add_halo_rows(
        log.selectExpr("well_id", "depth", *PLOTTED_CURVES), max_gap
    ).selectExpr(
        "*",
        f"lag({row_struct}) OVER ({BLOCK_WINDOW_SPEC}) AS above",
        f"lead({row_struct}) OVER ({BLOCK_WINDOW_SPEC}) AS below",
    )
    rows_with_nulls = with_neighbours.filter(
        " OR ".join(f"{c} IS NULL" for c in PLOTTED_CURVES)
    )
    id_cols = [
        BLOCK_COLUMN,
        "well_id",
        "depth",
        "above.depth AS top",
        "below.depth AS base",
    ]
    value_templates = {"value": "{c}", "upper": "above.{c}", "lower": "below.{c}"}
    curve_window = f"PARTITION BY {BLOCK_COLUMN}, well_id, curve ORDER BY depth"
    prev_reading = "IF(upper IS NULL, NULL, struct(top, upper))"
    next_reading = "IF(lower IS NULL, NULL, struct(base, lower))"
    gaps = (
        unpivot_curves(rows_with_nulls, id_cols, PLOTTED_CURVES, value_templates)
        .filter("value IS NULL")
        .selectExpr(
            "*",
            f"coalesce({prev_reading}, lag({prev_reading}) IGNORE NULLS OVER ({curve_window})) AS a",
            f"coalesce({next_reading}, lead({next_reading}) IGNORE NULLS OVER ({curve_window})) AS b",
        )
    )
    return (
        drop_halo_rows(gaps)
        .filter(f"b.base - a.top <= {sql_double(max_gap)}")
        .selectExpr(
            "well_id",
            "curve",
            "depth",
            "a.top AS depth_above",
            "b.base AS depth_below",
            "a.upper + (b.lower - a.upper) * (depth - a.top) / (b.base - a.top) AS reading",
        )
    )


def smooth(
    log: DataFrame, curves: Sequence[str] = NOISY_CURVES, width: float = 5.0
) -> DataFrame:
    """Compute moving averages over a centred depth window of ``width`` metres, preserving nulls.

    A sliding frame would recompute every window, which is quadratic in the sampling density.
    Instead, each window is split at a pivot (the multiple of ``width`` it contains), and both parts
    are running sums from that pivot. Nothing is subtracted, so a spike affects only its own windows.
    """
    width_sql = sql_double(width)
    half_width_sql = sql_double(width / 2)
    window_frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {half_width_sql} FOLLOWING"

    def build_window_agg(agg_func: str, col_name: str) -> str:
        return " + ".join(
            f"coalesce({agg_func}(IF(depth {comparison} pivot, {col_name}, NULL)) "
            f"OVER (PARTITION BY pivot, well_id ORDER BY depth {direction} {window_frame}), 0)"
            for comparison, direction in ((">=", "ASC"), ("<", "DESC"))
        )

    # Replicate each row to the pivots within ``width`` of it: two, or three if it lies on a pivot.
    nearest_pivot_index = f"rint(depth / {width_sql})"
    pivots = ", ".join(
        f"({nearest_pivot_index} + {k}) * {width_sql}" for k in (-1, 0, 1)
    )
    return (
        log.selectExpr("well_id", "depth", *curves)
        .withColumn("pivot", expr(f"explode(array_distinct(array({pivots})))"))
        .filter(f"abs(depth - pivot) <= {sql_double(width * 1.0001)}")
        .selectExpr(
            "*",
            f"{build_window_agg('count', 'depth')} AS window_rows",
            *(
                f"{build_window_agg(f, c)} AS {f}_{c}"
                for c in curves
                for f in ("sum", "count")
            ),
        )
        .filter(f"pivot = {nearest_pivot_index} * {width_sql}")
        .selectExpr(
            "well_id",
            "depth",
            "window_rows",
            *(
                f"IF({c} IS NULL, NULL, sum_{c} / count_{c}) AS {c}_smooth"
                for c in curves
            ),
        )
    )


def compute_gamma_ranges(gamma: DataFrame) -> DataFrame:
    """Compute each well's clean-rock and shale baselines (5th and 95th percentiles of ``dgrc``)."""
    summary = summarize_curves(gamma, ["well_id"], ["dgrc"], {"p5": 0.05, "p95": 0.95})
    return summary.select("well_id", "p5", "p95")


def normalize_gamma(log: DataFrame, wells: DataFrame) -> DataFrame:
    """Rescale each well's gamma range to the median range of the wells in its field."""
    gamma = materialize(
        log.filter(is_positive("dgrc")).select("well_id", "depth", "dgrc")
    )
    fields = wells.filter("field_name IS NOT NULL").select("well_id", "field_name")
    well_ranges = materialize(compute_gamma_ranges(gamma).join(fields, "well_id"))
    field_ranges = (
        summarize_curves(well_ranges, ["field_name"], ["p5", "p95"], {"median": 0.5})
        .groupBy("field_name")
        .agg(
            *(
                expr(f"max(IF(curve = '{p}', median, NULL)) AS field_{p}")
                for p in ("p5", "p95")
            )
        )
    )
    return lookup_join(
        gamma, skew_safe_join(well_ranges, field_ranges, ["field_name"]), ["well_id"]
    ).selectExpr(
        "well_id",
        "depth",
        "dgrc",
        "field_p5 + try_divide((dgrc - p5) * (field_p95 - field_p5), p95 - p5) AS dgrc_normalized",
    )
