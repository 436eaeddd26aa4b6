"""Exact summary statistics and linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds a whole group in one task's memory. This module does so only for groups
with a small row count. Larger groups use two-pass selection: a histogram locates the bucket that
contains each target rank, and only those buckets are sorted.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, size

from sondeline.functions.aggregates import PARTIAL_MOMENTS, pooled_moments
from sondeline.functions.readings import sql_double
from sondeline.operators.groups import (
    MAX_GROUP_ROWS,
    skew_safe_join,
    lookup_join,
    aggregate_per_curve,
    split_by_group_size,
)
from sondeline.workspace import materialize

# Monotonic in the value. A bucket spans 1/128 of a power of two, or at most 91,000 distinct 32-bit
# floats. No double has a logarithm below -745, so the offset keeps the two signs from overlapping.
_LOG_BUCKET_SQL = f"""
    IF(value = 0, 0,
       bigint(signum(value)) * floor((ln(abs(value)) + 750) * {sql_double(128 / math.log(2))}))
"""


def summarize_curves(
    df: DataFrame,
    keys: Sequence[str],
    curves: Sequence[str],
    quantiles: Mapping[str, float],
    clean: Callable[[DataFrame], DataFrame] = lambda df: df,
    group_limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute summary statistics per group and ``curve``. Values must be finite or null.

    Returns ``n``, ``mean``, the sample ``std``, ``min_value``, ``max_value`` and the ``quantiles``,
    which map names to probabilities. Quantile p lies at position p * (n - 1) of the sorted values.

    ``clean`` is applied first and may merge rows within a group. Passing it here lets the small
    groups be cleaned and summarised in a single shuffle.
    """
    small_groups, large_groups = split_by_group_size(df, keys, group_limit)
    summary = _summarize_by_sorting(
        clean(small_groups.repartition(*keys)), keys, curves, quantiles
    )
    if large_groups is None:
        return summary
    return summary.unionByName(
        _summarize_by_selection(clean(large_groups), keys, curves, quantiles)
    )


def _quantile_ranks_sql(probability: float) -> tuple[str, str, str]:
    """Return SQL for a quantile's lower rank, upper rank and interpolation weight."""
    position = f"{sql_double(probability)} * (n - 1)"
    return (
        f"floor({position})",
        f"ceil({position})",
        f"({position} - floor({position}))",
    )


def _summarize_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    curves: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    quantile_exprs = []
    for name, probability in {"min_value": 0, "max_value": 1, **quantiles}.items():
        lower_rank, upper_rank, weight = _quantile_ranks_sql(probability)
        low = f"get(ascending, int({lower_rank}))"
        high = f"get(ascending, int({upper_rank}))"
        quantile_exprs.append(f"{low} + ({high} - {low}) * {weight} AS {name}")
    sum_sql = "aggregate(ascending, 0D, (sum, x) -> sum + x)"
    sum_squares_sql = (
        "aggregate(ascending, 0D, (sum, x) -> sum + (x - mean) * (x - mean))"
    )
    std_sql = f"IF(n > 1, sqrt({sum_squares_sql} / (n - 1)), NULL) AS std"
    return (
        aggregate_per_curve(
            df, keys, curves, {"ascending": "sort_array(collect_list({c}))"}
        )
        .withColumn("n", size("ascending").cast("bigint"))
        .withColumn("mean", expr(f"try_divide({sum_sql}, n)"))
        .selectExpr(*keys, "curve", "n", "mean", std_sql, *quantile_exprs)
    )


def _summarize_by_selection(
    df: DataFrame,
    keys: Sequence[str],
    curves: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    group_keys = [*keys, "curve"]
    partition_by = f"PARTITION BY {', '.join(group_keys)}"
    values = (
        materialize(df.selectExpr(*keys, *curves))
        .unpivot(list(keys), list(curves), "curve", "value")
        .withColumn("band", expr(_LOG_BUCKET_SQL))
    )
    histogram = materialize(
        values.groupBy(*group_keys, "band")
        .agg(
            *(expr(f"{agg}(value) AS {name}") for name, agg in PARTIAL_MOMENTS.items())
        )
        .selectExpr(
            "*",
            f"sum(points) OVER ({partition_by}) AS n",
            f"sum(points) OVER ({partition_by} ORDER BY band) - points AS below",
            f"try_divide(sum(total) OVER ({partition_by}), sum(points) OVER ({partition_by})) AS mean",
        )
    )

    ranks = {
        name: _quantile_ranks_sql(probability)
        for name, probability in quantiles.items()
    }
    contains_rank = "({} BETWEEN below AND below + points - 1)".format
    has_target_rank = " OR ".join(
        contains_rank(rank) for *bounds, _ in ranks.values() for rank in bounds
    )
    target_buckets = histogram.filter(has_target_rank).select(
        *group_keys, "band", "below", "n"
    )
    offset_in_bucket = (
        f"sum(points) OVER ({partition_by}, band ORDER BY value) - points"
    )
    candidates = (
        lookup_join(values, target_buckets, [*group_keys, "band"], "inner")
        .groupBy(*target_buckets.columns, "value")
        .agg(count("*").alias("points"))
        .withColumn("below", expr(f"below + {offset_in_bucket}"))
    )
    quantile_exprs = []
    for name, (lower_rank, upper_rank, weight) in ranks.items():
        low, high = (
            f"max(value) FILTER (WHERE {contains_rank(rank)})"
            for rank in (lower_rank, upper_rank)
        )
        quantile_exprs.append(expr(f"{low} + ({high} - {low}) * {weight} AS {name}"))
    quantile_values = (
        candidates.groupBy(*group_keys, "n").agg(*quantile_exprs).drop("n")
    )
    return skew_safe_join(
        histogram.groupBy(*group_keys).agg(*pooled_moments()),
        quantile_values,
        group_keys,
    )
