"""Approximate statistics over the whole store, computed in one pass with fixed-size sketches."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_double,
    xxhash64,
)

from sondeline.functions.readings import reading
from sondeline.operators.groups import aggregate_per_curve
from sondeline.operators.statistics import QUARTILES
from sondeline.operators.view import filter_by_ingest_date, filter_valid_depths
from sondeline.schema import CURVES, PLOTTED_CURVES

# A KLL sketch of this size has a normalised rank error of about 0.14%.
_QUANTILE_SKETCH_SIZE = 2048

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def approx_quartiles(samples: DataFrame) -> DataFrame:
    """Estimate each curve's quartiles per day, and overall by merging the daily sketches."""
    agg_exprs = {
        "n": "count({c})",
        "low": "min({c})",
        "high": "max({c})",
        "sketch": f"kll_sketch_agg_double({{c}}, {_QUANTILE_SKETCH_SIZE})",
    }
    readings = filter_by_ingest_date(samples).withColumns(
        {curve: reading(curve) for curve in CURVES}
    )
    return (
        aggregate_per_curve(readings, ["ingest_date"], CURVES, agg_exprs)
        .filter("n > 0")
        .withColumn("period_name", expr("explode(array(string(ingest_date), 'all'))"))
        .groupBy("period_name", "curve")
        .agg(
            F.sum("n").alias("n"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .selectExpr(
            "period_name",
            "curve",
            "n",
            "min_value",
            *(
                f"kll_sketch_get_quantile_double(sketch, {p}D) AS {q}"
                for q, p in QUARTILES.items()
            ),
            "max_value",
        )
    )


def approx_distinct_depths(samples: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative counts of distinct (well, depth) pairs."""
    key_hash = xxhash64("well_id", "depth")
    daily_sketches = (
        filter_by_ingest_date(filter_valid_depths(samples))
        .groupBy("ingest_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(key_hash, _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    # This unpartitioned window holds only one sketch per calendar day.
    cumulative_window = Window.orderBy("ingest_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_sketches.select(
        "ingest_date",
        "row_count",
        _estimate_distinct_count(col("sketch")).alias("depths_today"),
        _estimate_distinct_count(hll_union_agg("sketch").over(cumulative_window)).alias(
            "depths_to_date"
        ),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    # Union the sketch with itself, because an unmerged sketch's estimate depends on row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def find_frequent_readings(samples: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find finite values with a relative frequency of at least ``min_support`` in a plotted curve.

    Uses a frequent-items sketch that tracks 15 / ``min_support`` values. It never undercounts, and
    overcounts by less than ``min_support * n / 5``. Every value that meets ``min_support`` is
    therefore found, and none below 80% of it is reported.
    """
    # Adding zero normalises -0.0 to 0.0, so that the sketch does not count them separately.
    finite_exprs = (
        f"IF(abs({c}) < double('inf'), {c} + 0D, NULL) AS {c}" for c in PLOTTED_CURVES
    )
    sketch_sql = f"approx_top_k({{c}}, {math.ceil(2 / min_support)}, {math.ceil(15 / min_support)})"
    agg_exprs = {
        "n": "count({c})",
        "commonest": f"{sketch_sql} FILTER (WHERE {{c}} IS NOT NULL)",
    }
    return (
        aggregate_per_curve(
            samples.selectExpr(*finite_exprs), [], PLOTTED_CURVES, agg_exprs
        )
        .selectExpr("curve", "n", "inline(commonest) AS (reading, occurrences)")
        .filter(col("occurrences") >= min_support * col("n"))
        .select("curve", "reading", "n", "occurrences")
    )
