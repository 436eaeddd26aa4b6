"""Numerically stable aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Maps each partial aggregate column to the aggregate function that computes it.
PARTIAL_MOMENTS = {
    "points": "count",
    "total": "sum",
    "variance": "var_pop",
    "low": "min",
    "high": "max",
}


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant.

    Constant columns are detected by comparing min and max, because floating-point error can make
    the merged variance of equal values slightly positive.
    """
    both_vary_sql = " AND ".join(
        f"min({a}) FILTER (WHERE {b} IS NOT NULL) < max({a}) FILTER (WHERE {b} IS NOT NULL)"
        for a, b in ((x, y), (y, x))
    )
    denominator_sql = f"sqrt(regr_sxx({y}, {x})) * sqrt(regr_syy({y}, {x}))"
    return expr(
        f"IF({both_vary_sql}, try_divide(regr_sxy({y}, {x}), {denominator_sql}), NULL)"
    )


def pooled_moments() -> list[Column]:
    """Return aggregate expressions that merge ``PARTIAL_MOMENTS`` into group-level statistics.

    Each input row must also have the group's overall ``mean``. Pooling around the mean avoids the
    catastrophic cancellation of a naive sum of squares.
    """
    sum_sq_dev_sql = (
        "sum(points * (variance + pow(try_divide(total, points) - mean, 2)))"
    )
    return [
        F.sum("points").alias("n"),
        F.max("mean").alias("mean"),
        expr(f"sqrt(try_divide({sum_sq_dev_sql}, sum(points) - 1))").alias("std"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    ]
