"""Exact statistics of clean logs, per well and per field."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    posexplode,
    regr_count,
    struct,
    transform,
    try_divide,
)

from sondeline.functions.aggregates import PARTIAL_MOMENTS, correlation, pooled_moments
from sondeline.functions.readings import two_decimals
from sondeline.operators.groups import (
    skew_safe_join,
    aggregate_per_curve,
    unpivot_curves,
    with_group_aggregates,
    with_well_attributes,
)
from sondeline.operators.quantiles import summarize_curves
from sondeline.operators.series import repartition_by_depth_block
from sondeline.operators.view import clean_log, filter_valid_depths
from sondeline.schema import (
    CURVES,
    ENRICHED_COLUMNS,
    PLOTTED_CURVES,
    VIEW_WINDOW,
    DepthWindow,
)
from sondeline.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Maps each row label of the statistics panel to its source column, in display order.
PANEL_ROWS = {
    "count": "n",
    "mean": "mean",
    "std": "std",
    "min": "min_value",
    "25%": "p25",
    "50%": "p50",
    "75%": "p75",
    "max": "max_value",
}

# Curve pairs per aggregation. More would exceed Spark's whole-stage codegen limits.
_PAIRS_PER_ROW = 6


def compute_curve_statistics(
    samples: DataFrame, window: DepthWindow | None = VIEW_WINDOW
) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of each well's clean log.

    Returns one row per well for each of the 16 columns, even those with no values in ``window``.
    """
    valid_samples = filter_valid_depths(samples, window)
    summary = summarize_curves(
        valid_samples, ["well_id"], ENRICHED_COLUMNS, QUARTILES, clean=clean_log
    )
    return summary.select("well_id", "curve", *PANEL_ROWS.values())


def format_statistics_panel(statistics: DataFrame) -> DataFrame:
    """Pivot ``compute_curve_statistics`` output to text: a row per statistic, a column per curve."""
    curve_entry = struct("curve", array(*PANEL_ROWS.values()))
    row_values = expr(
        f"transform(array{ENRICHED_COLUMNS}, curve -> figures[curve][line])"
    )
    return (
        statistics.groupBy("well_id")
        .agg(map_from_entries(collect_list(curve_entry)).alias("figures"))
        .select("*", posexplode(lit(list(PANEL_ROWS))).alias("line", "statistic"))
        .withColumn("cells", transform(row_values, two_decimals))
        .selectExpr(
            "well_id",
            "statistic",
            *(f"cells[{i}] AS {c}" for i, c in enumerate(ENRICHED_COLUMNS)),
        )
    )


def compute_field_rollup(log: DataFrame, wells: DataFrame) -> DataFrame:
    """Compute statistics for each curve per field, per operator and across all wells.

    Samples are aggregated once into per-well partial moments, which are pooled at each level.
    """
    moments = {name: f"{function}({{c}})" for name, function in PARTIAL_MOMENTS.items()}
    per_well = aggregate_per_curve(
        repartition_by_depth_block(log), ["well_id"], CURVES, moments
    ).filter("points > 0")
    with_attributes = with_well_attributes(
        per_well, wells, "operator_name", "field_name"
    )
    partials = materialize(with_attributes).selectExpr(
        "curve",
        *moments,
        """stack(3, 'field', operator_name, field_name, 'operator', operator_name, '*',
                    'all', '*', '*') AS (level_name, operator_name, field_name)""",
    )
    group_keys = ["level_name", "operator_name", "field_name", "curve"]
    means = partials.groupBy(*group_keys).agg(expr("sum(total) / sum(points) AS mean"))
    grouped = skew_safe_join(partials, means, group_keys).groupBy(*group_keys)
    return grouped.agg(count("*").alias("wells"), *pooled_moments())


def compute_curve_histograms(log: DataFrame, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram per well and plotted curve, spanning its own min to max."""
    min_max_aggs = (
        expr(f"{f}({c}) AS {f}_{c}") for c in PLOTTED_CURVES for f in ("min", "max")
    )
    with_bounds = with_group_aggregates(
        repartition_by_depth_block(log), ["well_id"], *min_max_aggs
    )
    column_templates = {"value": "{c}", "lo": "min_{c}", "hi": "max_{c}"}
    bin_no = f"int(least({bins - 1}, floor(nvl(try_divide(value - lo, hi - lo), 0) * {bins})))"
    curve_window = Window.partitionBy("well_id", "curve")
    share = F.sum("points").over(curve_window.orderBy("bin_no")) / F.sum("points").over(
        curve_window
    )
    return (
        unpivot_curves(with_bounds, ["well_id"], PLOTTED_CURVES, column_templates)
        .filter("value IS NOT NULL")
        .groupBy("well_id", "curve", expr(bin_no).alias("bin_no"))
        .agg(
            F.min("lo").alias("lo"), F.min("hi").alias("hi"), count("*").alias("points")
        )
        .withColumn("cumulative_share", share)
    )


def compute_density_neutron_crossplot(log: DataFrame, wells: DataFrame) -> DataFrame:
    """Bin each field's samples by 1 porosity unit and 0.02 g/cm3, with the mean gamma ray per bin."""
    per_well = (
        log.filter("tnps BETWEEN 0 AND 50 AND alcdlc BETWEEN 0 AND 3.5D")
        .groupBy(
            "well_id",
            expr("int(floor(tnps))").alias("neutron_bin"),
            expr("int(floor(alcdlc * 50))").alias("density_bin"),
        )
        .agg(
            count("*").alias("points"),
            F.sum("dgrc").alias("gamma_total"),
            count("dgrc").alias("gamma_points"),
        )
    )
    return (
        with_well_attributes(per_well, wells, "field_name")
        .groupBy("field_name", "neutron_bin", "density_bin")
        .agg(
            F.sum("points").alias("points"),
            count("*").alias("wells"),
            try_divide(F.sum("gamma_total"), F.sum("gamma_points")).alias("mean_dgrc"),
        )
    )


def compute_curve_correlations(log: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per well and pair of plotted curves, where both are non-null."""
    pairs = list(combinations(sorted(PLOTTED_CURVES), 2))
    slots = range(_PAIRS_PER_ROW)
    pair_batches_sql = ", ".join(
        "struct({})".format(
            ", ".join(
                f"{a} AS x{slot}, {b} AS y{slot}"
                for slot, (a, b) in zip(slots, pairs[i:])
            )
        )
        for i in range(0, len(pairs), _PAIRS_PER_ROW)
    )
    pair_aggs = [
        struct(
            regr_count(f"x{slot}", f"y{slot}").alias("n"),
            correlation(f"x{slot}", f"y{slot}").alias("correlation"),
        )
        for slot in slots
    ]
    curves_a, curves_b = zip(*pairs)
    return (
        repartition_by_depth_block(log)
        .select(
            "well_id",
            posexplode(expr(f"array({pair_batches_sql})")).alias("bundle", "values"),
        )
        .select("well_id", "bundle", "values.*")
        .groupBy("well_id", "bundle")
        .agg(array(*pair_aggs).alias("results"))
        .select("well_id", "bundle", posexplode("results").alias("slot", "result"))
        .selectExpr(
            "well_id",
            f"array{curves_a}[bundle * {_PAIRS_PER_ROW} + slot] AS curve_a",
            f"array{curves_b}[bundle * {_PAIRS_PER_ROW} + slot] AS curve_b",
            "result.*",
        )
    )
