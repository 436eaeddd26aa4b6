"""Tests comparing models with NumPy references and checking accuracy on held-out wells."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from sondeline.learning import facies, structure, supervised
from sondeline.operators.view import feature_rows
from sondeline.plans import inputs, models
from sondeline.plans.shared_sql import WITH_LOG
from sondeline.schema import FEATURES
from tests.builders import samples, table, values
from tests.comparison import run_sql

TYPICAL_FEATURES = dict(zip(FEATURES, (60, 80, 2.4, 20)))


def _load_rows(data_dir: str) -> pd.DataFrame:
    query = f"{WITH_LOG} FROM field_log SEMI JOIN feature_rows USING (well_id, depth)"
    return run_sql(query, data_dir).to_pandas()


def _join_plugs(predictions: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    query = f"""
        {WITH_LOG}
        SELECT well_id, depth, lower(trim(lithology)) AS label, core_porosity
        FROM core_plugs JOIN feature_rows USING (well_id) WHERE abs(depth - plug_depth) <= 0.5
        QUALIFY row_number() OVER (PARTITION BY plug_id ORDER BY abs(depth - plug_depth), depth) = 1
    """
    return run_sql(query, data_dir).to_pandas().merge(predictions)


def _relative_absolute_error(
    pdf: pd.DataFrame, label_col: str, prediction_col: str
) -> float:
    holdout = pdf[pdf.held_out]
    training_mean = pdf[label_col][~pdf.held_out].mean()
    assert len(holdout) >= 100
    mae = (holdout[prediction_col] - holdout[label_col]).abs().mean()
    return mae / (training_mean - holdout[label_col]).abs().mean()


def test_facies_clusters_are_compact_converged_and_ordered_by_gamma(spark, data_dir):
    expected_pdf = _load_rows(data_dir)
    pdf = models.electrofacies_clusters(spark, data_dir).toPandas().merge(expected_pdf)
    features = pdf[list(FEATURES)]
    standardized = (features - features.mean()) / features.std()
    centroids = standardized.groupby(pdf.facies).mean()
    sq_distances = np.square(standardized.values[:, None] - centroids.values).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.facies - 1]

    assert len(pdf) == len(expected_pdf)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.dgrc.is_monotonic_increasing
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.99
    assert assigned_sq_distances.sum() <= 0.4 * np.square(standardized.values).sum()


@pytest.mark.parametrize(
    ("gammas", "expected"),
    [
        ([7, 7, 7], [1, 1, 1]),
        ([9, 7, 9], [2, 1, 2]),
        ([50, 50.001, 50.002, 50.003, 9000, 50], [1, 2, 3, 4, 5, 1]),
    ],
)
def test_facies_count_is_capped_by_distinct_points(spark, gammas, expected):
    df = samples(
        spark, (TYPICAL_FEATURES | dict(depth=i, dgrc=g) for i, g in enumerate(gammas))
    )
    assert values(facies.assign_electrofacies(df), "facies", by="depth") == expected


def test_facies_clustering_raises_if_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        facies.assign_electrofacies(samples(spark, [TYPICAL_FEATURES]), max_passes=0)


def test_principal_components_are_correlation_matrix_eigenvectors(spark, data_dir):
    correlations = _load_rows(data_dir)[list(FEATURES)].corr().values
    actual = models.curve_principal_components(spark, data_dir).toPandas()
    vectors = actual.pivot(index="component_no", columns="curve", values="loading")[
        list(FEATURES)
    ]
    eigenvalues = 4 * actual.groupby("component_no").explained_share.first().values

    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(correlations)[::-1])
    assert np.allclose(vectors.values @ vectors.values.T, np.eye(4))
    assert np.allclose(
        vectors.values @ correlations, vectors.values * eigenvalues[:, None]
    )
    assert (vectors.max(axis=1) == vectors.abs().max(axis=1)).all()


def test_constant_feature_yields_no_principal_components(spark):
    df = samples(
        spark, (dict(dgrc=i, btcs=i * i, tnps=9 - i, alcdlc=2.4) for i in range(1, 8))
    )
    assert structure.compute_principal_components(df).count() == 0


def test_outliers_are_scored_by_mahalanobis_distance(spark, data_dir):
    expected = []
    for field_name, field_pdf in _load_rows(data_dir).groupby("field_name"):
        if len(field_pdf) >= 30:
            features = field_pdf[list(FEATURES)]
            centered = (features - features.mean()).values
            scores = (centered @ np.linalg.inv(features.cov()) * centered).sum(axis=1)
            expected += [
                (well_id, depth, field_name, pytest.approx(score))
                for well_id, depth, score in zip(
                    field_pdf.well_id, field_pdf.depth, scores
                )
                if score > 18.47
            ]
    actual = models.multivariate_outliers(spark, data_dir)
    assert values(actual, *actual.columns) == sorted(expected) != []


@pytest.mark.parametrize(
    ("size", "is_singular", "found"), [(30, 0, 1), (29, 0, 0), (30, 1, 0)]
)
def test_outliers_skip_fields_with_few_rows_or_singular_covariance(
    spark, size, is_singular, found
):
    readings = np.random.default_rng(5).uniform(1, 2, (size, 4))
    readings[0, 0] = 500
    if is_singular:
        readings[:, 3] = readings[:, 1] + 0.1 * readings[:, 2]
    df = samples(
        spark, (dict(zip(FEATURES, row), depth=i) for i, row in enumerate(readings))
    )
    assert (
        structure.find_multivariate_outliers(df, table(spark, "wells", [])).count()
        == found
    )


def test_shear_slowness_accuracy_on_held_out_wells(spark, medium_dir):
    predictions = models.shear_slowness_prediction(spark, medium_dir).toPandas()
    assert (predictions.held_out == predictions.well_id.str.endswith(("0", "5"))).all()
    assert (
        _relative_absolute_error(predictions.dropna(), "btcss", "btcss_predicted")
        <= 0.3
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir):
    features_df = feature_rows(inputs.log(spark, small_dir))
    altered_df = features_df.withColumn(
        "btcss", expr(f"IF({supervised.HOLDOUT_CONDITION}, 9999, btcss)")
    )
    before, after = (
        values(
            supervised.predict_shear_slowness(df),
            "btcss_predicted",
            by=["well_id", "depth"],
        )
        for df in (features_df, altered_df)
    )
    assert after == pytest.approx(before, rel=1e-9)


def test_porosity_accuracy_on_held_out_wells(spark, medium_dir):
    plugs = _join_plugs(
        models.porosity_calibration(spark, medium_dir).toPandas(), medium_dir
    )
    plugs = plugs[plugs.core_porosity.between(0, 1)]
    assert _relative_absolute_error(plugs, "core_porosity", "porosity_predicted") <= 0.4


def test_lithology_accuracy_on_held_out_wells(spark, medium_dir):
    plugs = _join_plugs(
        models.lithology_classifier(spark, medium_dir).toPandas(), medium_dir
    )
    holdout = plugs[plugs.held_out & (plugs.label > "")]
    assert (
        len(holdout) >= 100
        and (holdout.label == holdout.lithology_predicted).mean() >= 0.85
    )


def test_lithology_classifier_learns_high_cardinality_labels(spark):
    classes = [
        (f"rock {n}", dict(dgrc=10 * 2 ** (n % 8), tnps=2 ** (n // 8)))
        for n in range(40)
    ]
    df = samples(
        spark,
        (
            TYPICAL_FEATURES | features | dict(depth=n)
            for n, (_, features) in enumerate(classes)
        ),
    )
    plugs = (
        dict(well_id="w", plug_depth=n, lithology=label)
        for n, (label, _) in enumerate(classes)
    )
    actual = supervised.classify_lithology(df, table(spark, "core_plugs", plugs))
    assert values(actual, "lithology_predicted", by="depth") == [
        label for label, _ in classes
    ]


def test_porosity_model_fits_nonlinear_relation_from_few_examples(spark):
    porosities = {n: 0.1 + (n / 50) ** 2 for n in range(-20, 21)}
    df = samples(
        spark, (TYPICAL_FEATURES | dict(depth=n, dgrc=60 * 1.02**n) for n in porosities)
    )
    plugs = (
        dict(well_id="w", plug_depth=n, core_porosity=p) for n, p in porosities.items()
    )
    actual = supervised.calibrate_porosity(df, table(spark, "core_plugs", plugs))
    expected = pytest.approx(list(porosities.values()), abs=0.01)
    assert values(actual, "porosity_predicted", by="depth") == expected


def test_predictions_are_valid_on_edge_case_data(spark, awkward_dir):
    shear = models.shear_slowness_prediction(spark, awkward_dir).toPandas()
    porosity = models.porosity_calibration(spark, awkward_dir).toPandas()
    lithology = models.lithology_classifier(spark, awkward_dir).toPandas()
    assert len(shear) == len(porosity) == len(lithology) == len(_load_rows(awkward_dir))
    assert np.isfinite(shear.btcss_predicted).all()
    assert porosity.porosity_predicted.between(0, 1).all()
    assert set(lithology.lithology_predicted) <= {"shale", "sand'stone"}


@pytest.mark.parametrize(
    ("well_id", "expected"), [("w1", [140, 0.2, "chalk"]), ("w5", [None] * 3)]
)
def test_predicts_single_training_label_or_null_without_training_data(
    spark, well_id, expected
):
    df = samples(spark, [TYPICAL_FEATURES | dict(well_id=well_id, depth=1, btcss=140)])
    plug = dict(
        plug_id=1,
        well_id=well_id,
        plug_depth=1.5,
        lithology="Chalk ",
        core_porosity=0.2,
    )
    plugs = table(spark, "core_plugs", [plug])
    results = [
        supervised.predict_shear_slowness(df),
        supervised.calibrate_porosity(df, plugs),
        supervised.classify_lithology(df, plugs),
    ]
    assert [result.first()[-1] for result in results] == pytest.approx(expected)
