"""Principal component analysis and multivariate outlier detection on the four rock-typing curves."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, inline, pandas_udf

from sondeline.learning.moments import moment_aggregates
from sondeline.operators.groups import (
    BROADCAST_ROWS,
    skew_safe_join,
    with_well_attributes,
)
from sondeline.schema import FEATURES

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_THRESHOLD = 18.47

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
_SINGULARITY_TOLERANCE = 1e-12


def compute_principal_components(df: DataFrame) -> DataFrame:
    """Return the eigenvectors of the feature correlation matrix, by descending eigenvalue.

    Each is signed so that its largest loading is positive. Returns no rows if a feature is constant.
    """
    num_features = len(FEATURES)

    @pandas_udf(
        "array<struct<component_no int, curve string, loading double, share double>>"
    )
    def decompose(covariances: pd.Series) -> pd.Series:
        return covariances.map(
            lambda flat: _decompose_covariance(flat.reshape(num_features, num_features))
        )

    return (
        df.agg(*moment_aggregates(FEATURES))
        .select(inline(decompose("covariance")))
        .withColumnRenamed("share", "explained_share")
    )


def _decompose_covariance(covariance: np.ndarray) -> list[dict]:
    stddev = np.sqrt(np.diag(covariance))
    if not stddev.all():
        return []
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    return [
        {
            "component_no": component_no,
            "curve": curve,
            "loading": loading,
            "share": eigenvalue / len(vector),
        }
        for component_no, (eigenvalue, vector) in enumerate(
            zip(eigenvalues[::-1], eigenvectors.T[::-1]), 1
        )
        for curve, loading in zip(
            FEATURES, vector * np.sign(vector[np.abs(vector).argmax()])
        )
    ]


def find_multivariate_outliers(
    df: DataFrame,
    wells: DataFrame,
    min_score: float = OUTLIER_THRESHOLD,
    min_rows: int = 30,
) -> DataFrame:
    """Return rows whose squared Mahalanobis distance from their field's mean exceeds ``min_score``.

    Fields with fewer than ``min_rows`` rows or a singular covariance matrix are skipped.
    """
    num_features = len(FEATURES)

    @pandas_udf("array<double>")
    def compute_whitening(covariances: pd.Series) -> pd.Series:
        return covariances.map(
            lambda flat: _whitening_matrix(flat.reshape(num_features, num_features))
        )

    samples = with_well_attributes(
        df.select("well_id", "depth", *FEATURES), wells, "field_name"
    )
    field_stats = (
        samples.groupBy("field_name")
        .agg(*moment_aggregates(FEATURES))
        .where(col("rows") >= min_rows)
        .select("field_name", "mean", compute_whitening("covariance").alias("whitener"))
    )
    # The wells table bounds the number of fields, so fitting and scoring can run as one query.
    can_broadcast = wells.select("field_name").distinct().count() < BROADCAST_ROWS
    whitened = [
        " + ".join(
            f"whitener[{i * num_features + j}] * ({FEATURES[j]} - mean[{j}])"
            for j in range(i + 1)
        )
        for i in range(num_features)
    ]
    score_sql = " + ".join(f"pow({coordinate}, 2)" for coordinate in whitened)
    return (
        skew_safe_join(
            samples,
            broadcast(field_stats) if can_broadcast else field_stats,
            ["field_name"],
        )
        .selectExpr("well_id", "depth", "field_name", f"{score_sql} AS score")
        .where(col("score") > min_score)
    )


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return the flattened inverse Cholesky factor, or ``None`` if the matrix is singular."""
    stddev = np.sqrt(np.diag(covariance))
    if not stddev.all():
        return None
    correlation = covariance / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE:
        return None
    return (np.linalg.inv(np.linalg.cholesky(correlation)) / stddev).ravel()
