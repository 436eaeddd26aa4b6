"""Supervised models of shear slowness, porosity and lithology from the four rock-typing curves.

Entire wells are held out of training, so their error measures generalisation to new wells.
Features are log-transformed, standardised and clipped so that a spike can neither dominate the fit
nor produce an extreme prediction. Each fitted model is returned as a ``Column`` expression.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, exp, expr, lit, lower, trim

from sondeline.functions.readings import clamp, positive_or_null, sql_double
from sondeline.learning.moments import (
    Moments,
    weighted_sum_sql,
    moment_aggregates,
    compute_moments,
    z_scores_sql,
)
from sondeline.operators.geology import with_nearest_row
from sondeline.schema import FEATURES
from sondeline.workspace import materialize

# Selects the holdout wells, about one in five.
HOLDOUT_CONDITION = "right(well_id, 1) IN ('0', '5')"

_SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)
_CLIP_DEVIATIONS = 3.5

# Shrinkage of regression weights towards zero, in pseudo-observations. Stabilises small samples.
_RIDGE_PRIOR_WEIGHT = 1

# Shrinkage of each class covariance towards the pooled covariance, in pseudo-observations.
_POOLED_PRIOR_WEIGHT = 10


def predict_shear_slowness(
    df: DataFrame, holdout_condition: str = HOLDOUT_CONDITION
) -> DataFrame:
    """Predict ``btcss``, which many tools do not record, for all ``feature_rows``."""
    df = _with_scaled_features(
        df.withColumn("btcss", positive_or_null("btcss")), holdout_condition, "btcss"
    )
    log_prediction = _fit_regression(
        df.filter("NOT held_out AND btcss IS NOT NULL"), "ln(btcss)"
    )
    return df.select(
        "well_id",
        "depth",
        "held_out",
        "btcss",
        exp(log_prediction).alias("btcss_predicted"),
    )


def calibrate_porosity(
    df: DataFrame, plugs: DataFrame, holdout_condition: str = HOLDOUT_CONDITION
) -> DataFrame:
    """Predict laboratory-measured core porosity for all ``feature_rows``.

    Plugs with porosity outside [0, 1], such as percentages, are excluded from training.
    """
    df = _with_scaled_features(df, holdout_condition)
    training_df = _build_training_set(plugs.filter("core_porosity BETWEEN 0 AND 1"), df)
    porosity = clamp(
        _fit_regression(materialize(training_df), "core_porosity"), 0.0, 1.0
    )
    return df.select(
        "well_id", "depth", "held_out", porosity.alias("porosity_predicted")
    )


def classify_lithology(
    df: DataFrame, plugs: DataFrame, holdout_condition: str = HOLDOUT_CONDITION
) -> DataFrame:
    """Predict lithology for all ``feature_rows`` with a classifier trained on core descriptions."""
    df = _with_scaled_features(df, holdout_condition)
    labelled_plugs = plugs.withColumn("label", lower(trim("lithology"))).filter(
        "label <> ''"
    )
    lithology = _fit_classifier(_build_training_set(labelled_plugs, df))
    return df.select(
        "well_id", "depth", "held_out", lithology.alias("lithology_predicted")
    )


def _with_scaled_features(
    df: DataFrame, holdout_condition: str, *extra_columns: str
) -> DataFrame:
    df = materialize(
        df.selectExpr(
            "well_id",
            "depth",
            f"{holdout_condition} AS held_out",
            *extra_columns,
            *FEATURES,
        )
    )
    log_features = [f"ln({name})" for name in FEATURES]
    z_scores = z_scores_sql(
        log_features, compute_moments(df.filter("NOT held_out"), log_features)
    )
    limit = sql_double(_CLIP_DEVIATIONS)
    return df.selectExpr(
        "*",
        *(
            f"greatest(-{limit}, least({limit}, {z})) AS {name}"
            for z, name in zip(z_scores, _SCALED_FEATURES)
        ),
    )


def _build_training_set(plugs: DataFrame, df: DataFrame) -> DataFrame:
    """Join each plug from a training well to the scaled features of its nearest log sample."""
    matched_df = with_nearest_row(plugs, df.filter("NOT held_out"), _SCALED_FEATURES)
    return matched_df.filter("log_depth IS NOT NULL")


def _fit_regression(training_df: DataFrame, target: str) -> Column:
    """Fit a degree-2 polynomial ridge regression. Predicts null if the training set is empty."""
    stat_exprs = (f"{stat}({target})" for stat in ("count", "min", "max", "stddev"))
    row_count, target_min, target_max, stddev = training_df.selectExpr(
        *stat_exprs
    ).first()
    if target_min == target_max:
        return lit(target_min).cast("double")
    terms = [
        *_SCALED_FEATURES,
        *(f"{a} * {b}" for a, b in combinations_with_replacement(_SCALED_FEATURES, 2)),
    ]
    vector = array_to_vector(expr(f"array({', '.join(terms)})"))
    assembled_df = training_df.select(
        vector.alias("features"), expr(target).alias("label")
    )
    # Spark divides the penalty by the standard deviation of the label.
    penalty = _RIDGE_PRIOR_WEIGHT * stddev / row_count
    model = LinearRegression(solver="normal", regParam=penalty).fit(assembled_df)
    return expr(weighted_sum_sql(terms, model.coefficients.toArray(), model.intercept))


def _fit_classifier(training_df: DataFrame) -> Column:
    """Fit regularised quadratic discriminant analysis. Predicts null if the training set is empty."""
    class_stats = training_df.groupBy("label").agg(*moment_aggregates(_SCALED_FEATURES))
    class_moments = {
        row["label"]: Moments.from_row(row) for row in sorted(class_stats.collect())
    }
    if not class_moments:
        return lit(None).cast("string")
    class_sizes = [moments.rows for moments in class_moments.values()]
    covariances = [moments.covariance for moments in class_moments.values()]
    pooled_cov = np.average(covariances, axis=0, weights=class_sizes) + 0.01 * np.eye(
        len(_SCALED_FEATURES)
    )
    labels = list(class_moments)
    gaussians = [
        _fit_class_gaussian(moments, pooled_cov) for moments in class_moments.values()
    ]

    @arrow_udf("string")
    def predict_label(features: pa.Array) -> pa.Array:
        points = features.flatten().to_numpy().reshape(len(features), -1)
        best_score = np.full(len(points), -np.inf)
        best_class = np.zeros(len(points), int)
        for class_index, (mean, whitening, log_peak) in enumerate(gaussians):
            score = log_peak - np.square((points - mean) @ whitening).sum(axis=1) / 2
            best_class[score > best_score] = class_index
            np.maximum(best_score, score, out=best_score)
        return pa.array(labels).take(best_class)

    return predict_label(array(*_SCALED_FEATURES))


def _fit_class_gaussian(
    moments: Moments, pooled_cov: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return a class's mean, whitening matrix and ``log(peak density * class size)``."""
    weights = [moments.rows - 1, _POOLED_PRIOR_WEIGHT]
    factor = np.linalg.cholesky(
        np.average([moments.covariance, pooled_cov], axis=0, weights=weights)
    )
    log_peak = np.log(moments.rows) - np.log(np.diag(factor)).sum()
    return moments.mean, np.linalg.inv(factor).T, log_peak
