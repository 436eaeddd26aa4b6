"""Means and covariances: the sufficient statistics of a Gaussian model, aggregated in Spark."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sondeline.functions.readings import sql_double


class Moments(NamedTuple):
    """Row count, mean vector and sample covariance matrix of a set of columns."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> "Moments":
        num_features = len(row["mean"])
        mean = np.array([value or 0.0 for value in row["mean"]])
        return cls(
            row["rows"],
            mean,
            np.array(row["covariance"]).reshape(num_features, num_features),
        )

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))


def moment_aggregates(exprs: Sequence[str]) -> list[Column]:
    """Build the ``rows``, ``mean`` and flattened ``covariance`` aggregates for SQL expressions.

    A constant expression gets covariances of exactly zero.
    """

    def covariance_sql(a: str, b: str) -> str:
        return (
            f"IF(min({a}) < max({a}) AND min({b}) < max({b}), covar_samp({a}, {b}), 0D)"
        )

    matrix_sql = ", ".join(
        covariance_sql(*sorted((a, b))) for a in exprs for b in exprs
    )
    return [
        count("*").alias("rows"),
        F.expr(f"array({', '.join(f'avg({expr})' for expr in exprs)})").alias("mean"),
        F.expr(f"array({matrix_sql})").alias("covariance"),
    ]


def compute_moments(df: DataFrame, exprs: Sequence[str]) -> Moments:
    """Compute the moments of the SQL expressions over all rows in one pass."""
    return Moments.from_row(df.agg(*moment_aggregates(exprs)).first())


def z_scores_sql(exprs: Sequence[str], moments: Moments) -> list[str]:
    """Build SQL for each expression's z-score. Constant expressions map to zero."""
    return [
        f"({expr} - {sql_double(mean)}) / {sql_double(stddev)}" if stddev > 0 else "0D"
        for expr, mean, stddev in zip(exprs, moments.mean, moments.deviation)
    ]


def weighted_sum_sql(
    exprs: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> str:
    """Build SQL for a weighted sum of expressions plus an intercept."""
    terms = (f"{sql_double(weight)} * ({expr})" for expr, weight in zip(exprs, weights))
    return f"({' + '.join([sql_double(intercept), *terms])})"
