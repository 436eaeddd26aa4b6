"""Data quality checks for missing, duplicate, late-arriving and stuck sensor readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    lag,
    lead,
    when,
)

from sondeline.functions.petrophysics import porosity, water_saturation
from sondeline.functions.readings import (
    is_plausible_reading,
    reading,
    non_null_bitmask,
    sql_double,
)
from sondeline.operators.groups import (
    skew_safe_join,
    lookup_join,
    aggregate_per_curve,
    unpivot_curves,
)
from sondeline.operators.quantiles import summarize_curves
from sondeline.operators.series import (
    Series,
    max_before,
    previous_non_null,
    running_sum,
)
from sondeline.operators.view import filter_by_ingest_date, filter_valid_depths
from sondeline.schema import CURVES, MEASUREMENT_COLUMNS, NULL_SENTINEL, SENSOR_CURVES
from sondeline.workspace import materialize

# Mutually exclusive SQL predicates, one for each category of missing or special value.
_MISSING_VALUE_PREDICATES = {
    "null": "{c} IS NULL",
    "sentinel": f"{{c}} = {sql_double(NULL_SENTINEL)}",
    "nan": "isnan({c})",
    "infinite": "abs({c}) = double('inf')",
    "zero": "{c} = 0",
}

# Invalid inputs that make a formula return null, in order of precedence.
_INVALID_INPUT_PREDICATES = {
    "null_input": _MISSING_VALUE_PREDICATES["null"],
    "sentinel_input": _MISSING_VALUE_PREDICATES["sentinel"],
    "zero_input": _MISSING_VALUE_PREDICATES["zero"],
    "non_finite_input": f"{_MISSING_VALUE_PREDICATES['nan']} OR {_MISSING_VALUE_PREDICATES['infinite']}",
}


def profile_missing_values(samples: DataFrame) -> DataFrame:
    """Count the rows in each missing-value category, per well and measurement column."""
    count_exprs = {"row_count": "count(*)"}
    count_exprs |= {
        f"{kind}_count": f"count_if({predicate})"
        for kind, predicate in _MISSING_VALUE_PREDICATES.items()
    }
    return (
        aggregate_per_curve(samples, ["well_id"], MEASUREMENT_COLUMNS, count_exprs)
        .withColumn("other_count", expr(" - ".join(count_exprs)))
        .withColumn("is_present", expr("zero_count + other_count > 0"))
    )


def _classify_outcome(result: Column, input_cols: Sequence[str]) -> Column:
    when_clauses = " ".join(
        f"WHEN {' OR '.join(predicate.format(c=name) for name in input_cols)} THEN '{reason}'"
        for reason, predicate in _INVALID_INPUT_PREDICATES.items()
    )
    result_category = (
        when(result.isNull(), "zero_divisor")
        .when(result < 0, "below_zero")
        .when(result > 1, "above_one")
        .otherwise("in_range")
    )
    return coalesce(expr(f"CASE {when_clauses} END"), result_category)


def audit_formula_inputs(samples: DataFrame) -> DataFrame:
    """Report per well why porosity and water saturation are null or fall outside [0, 1]."""
    formula_window = Window.partitionBy("well_id", "formula")
    return (
        samples.groupBy(
            "well_id",
            _classify_outcome(porosity(), ["r15p"]).alias("phi"),
            _classify_outcome(water_saturation(), ["r09p", "r39p"]).alias("sw"),
        )
        .count()
        .repartition("well_id")
        .unpivot(["well_id", "count"], ["phi", "sw"], "formula", "outcome")
        .groupBy("well_id", "formula", "outcome")
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "row_share", col("row_count") / F.sum("row_count").over(formula_window)
        )
    )


def find_depth_conflicts(samples: DataFrame) -> DataFrame:
    """Find duplicate depths and count the readings lost by keeping only the latest row."""
    versions = (
        filter_valid_depths(samples)
        .groupBy("well_id", *MEASUREMENT_COLUMNS)
        .agg(count_distinct("seq").alias("arrivals"), F.max("seq").alias("seq"))
    )
    return (
        versions.withColumns({curve: reading(curve) for curve in CURVES})
        .withColumn("held", non_null_bitmask(CURVES))
        .groupBy("well_id", "depth")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            count("*").alias("versions"),
            F.max("seq").alias("winning_seq"),
            expr("bit_count(bit_or(held) & ~max_by(held, seq))").alias("lost_curves"),
        )
        .filter("arrivals > 1")
    )


def compute_repeatability(samples: DataFrame) -> DataFrame:
    """Compute the bias and RMS difference at relogged depths, per well and sensor.

    Compares the latest row at each depth with the earliest. Identical rows are excluded as resends.
    Pairs with an implausible reading are also excluded, and are counted as ``impossible``.
    """
    curve_array = f"array({', '.join(SENSOR_CURVES)})"
    relogged = (
        filter_valid_depths(samples)
        .groupBy("depth", "well_id")
        .agg(
            *(
                expr(f"{agg}_by({curve_array}, seq) AS {agg}_row")
                for agg in ("min", "max")
            )
        )
        .filter("min_row <> max_row")
    )
    value_exprs = {"earlier": "min_row[{i}]", "later": "max_row[{i}]"}
    is_signed = col("curve") == "aldclc"
    is_plausible = is_plausible_reading(
        col("earlier"), is_signed
    ) & is_plausible_reading(col("later"), is_signed)
    return (
        unpivot_curves(relogged, ["well_id"], SENSOR_CURVES, value_exprs)
        .filter(reading("earlier").isNotNull() & reading("later").isNotNull())
        .withColumn("change", when(is_plausible, expr("later - earlier")))
        .groupBy("well_id", "curve")
        .agg(
            count("change").alias("depths"),
            expr("count_if(change IS NULL)").alias("impossible"),
            avg("change").alias("bias"),
            expr("sqrt(avg(change * change))").alias("rms_difference"),
        )
    )


def with_depth_watermark(df: DataFrame) -> DataFrame:
    """Add ``mark_depth``: the well's maximum depth among rows ingested strictly earlier."""
    batch_depths = df.groupBy("well_id", "ingested_at").agg(
        F.max("depth").alias("deepest")
    )
    watermarks = Series.by_time(batch_depths, "ingested_at").scan(
        mark_depth=max_before("deepest")
    )
    join_keys = ["well_id", "ingested_at"]
    return skew_safe_join(
        df, watermarks.rows.select(*join_keys, "mark_depth"), join_keys
    )


def audit_late_samples(samples: DataFrame) -> DataFrame:
    """Count each well's late samples, whose depth does not exceed the watermark on arrival."""
    arrivals = (
        filter_valid_depths(samples)
        .groupBy("well_id", "ingested_at", "depth")
        .agg(count_distinct("seq").alias("arrivals"))
    )
    return (
        with_depth_watermark(arrivals)
        .groupBy("well_id", "depth")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            expr("sum(IF(depth <= mark_depth, arrivals, 0)) AS late_rows"),
            expr("max(mark_depth - depth) FILTER (WHERE depth <= mark_depth) AS lag"),
        )
        .groupBy("well_id")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("late_rows").alias("late_rows"),
            expr("count_if(late_rows = arrivals) AS hidden_depths"),
            F.max("lag").alias("max_lag"),
        )
    )


def find_depth_gaps(samples: DataFrame, step_factor: float = 2.5) -> DataFrame:
    """Find gaps between samples that exceed ``step_factor`` times the well's median depth step."""
    depths = filter_valid_depths(samples).select("well_id", "depth").distinct()
    steps = materialize(
        Series.by_depth(depths)
        .scan(gap_top=previous_non_null("depth"))
        .rows.filter("gap_top IS NOT NULL")
        .selectExpr(
            "well_id", "gap_top", "depth AS gap_base", "depth - gap_top AS gap_length"
        )
    )
    median_steps = summarize_curves(
        steps, ["well_id"], ["gap_length"], {"usual_step": 0.5}
    )
    is_gap = col("gap_length") > step_factor * col("usual_step")
    return lookup_join(
        steps, median_steps.select("well_id", "usual_step"), ["well_id"]
    ).filter(is_gap)


def find_stuck_sensor_runs(log: DataFrame, min_points: int = 10) -> DataFrame:
    """Find runs in which a sensor repeats exactly the same reading as depth increases.

    Applies gaps-and-islands grouping to only the readings that equal the previous one. Within a
    run, the row number minus the running count of repeats is constant.
    """
    if min_points < 2:
        raise ValueError("A stuck run has at least two points.")
    row_struct = f"struct(depth, {', '.join(SENSOR_CURVES)})"
    candidates = (
        Series.by_depth(log.selectExpr("well_id", "depth", *SENSOR_CURVES))
        .scan(place=running_sum("1"), above=previous_non_null(row_struct))
        .rows.filter(" OR ".join(f"{c} = above.{c}" for c in SENSOR_CURVES))
    )
    id_cols = ["well_id", "depth", "place", "above.depth AS depth_above"]
    repeats = unpivot_curves(
        candidates,
        id_cols,
        SENSOR_CURVES,
        {"reading": "IF({c} = above.{c}, {c}, NULL)"},
    )
    return (
        Series.by_depth(materialize(repeats.dropna()), keys=["well_id", "curve"])
        .scan(repeats=running_sum("1"))
        .rows.groupBy("well_id", "curve", expr("place - repeats AS run"))
        .agg(
            F.min("depth_above").alias("top_depth"),
            F.max("depth").alias("base_depth"),
            expr("count(*) + 1").alias("points"),
            F.max("reading").alias("reading"),
        )
        .filter(col("points") >= min_points)
        .drop("run")
    )


def compute_daily_progress(samples: DataFrame) -> DataFrame:
    """Compute each well's end-of-day depth cursor from its first day to its last, including idle days."""
    # Each window partition holds at most one row per calendar day.
    daily_window = Window.partitionBy("well_id").orderBy("ingest_date")
    fill_end_date = coalesce(
        date_sub(lead("ingest_date").over(daily_window), 1), col("ingest_date")
    )
    return (
        filter_by_ingest_date(samples)
        .groupBy("well_id", "ingest_date")
        .agg(
            count_distinct("seq").alias("arrivals"),
            F.max(reading("depth")).alias("deepest"),
        )
        .withColumns(
            {
                "cursor_depth": F.max("deepest").over(daily_window),
                "until": fill_end_date,
            }
        )
        .withColumn("day", expr("explode(sequence(ingest_date, until))"))
        .selectExpr(
            "well_id",
            "day AS ingest_date",
            "IF(day = ingest_date, arrivals, 0) AS arrivals",
            "cursor_depth",
        )
        .withColumn(
            "advance", col("cursor_depth") - lag("cursor_depth").over(daily_window)
        )
    )
