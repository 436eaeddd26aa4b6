"""Queries that fit a model to the logs and apply it."""

from pyspark.sql import DataFrame, SparkSession

from sondeline.learning import facies, structure, supervised
from sondeline.operators.view import feature_rows
from sondeline.plans import inputs
from sondeline.sources.tables import read_table


def _load_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(inputs.log(spark, data_dir))


def electrofacies_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster samples from all wells into five electrofacies by log response."""
    return facies.assign_electrofacies(_load_feature_rows(spark, data_dir))


def curve_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the gamma ray, sonic, density and neutron curves."""
    return structure.compute_principal_components(_load_feature_rows(spark, data_dir))


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples that are multivariate outliers within their field."""
    features = _load_feature_rows(spark, data_dir)
    return structure.find_multivariate_outliers(features, inputs.wells(spark, data_dir))


def shear_slowness_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict shear slowness, which is often missing, with a model trained on the other sensor curves."""
    return supervised.predict_shear_slowness(_load_feature_rows(spark, data_dir))


def lithology_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each log sample's lithology with a model trained on core descriptions."""
    core_plugs = read_table(spark, data_dir, "core_plugs")
    return supervised.classify_lithology(
        _load_feature_rows(spark, data_dir), core_plugs
    )


def porosity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict porosity along each log with a model calibrated against core measurements."""
    core_plugs = read_table(spark, data_dir, "core_plugs")
    return supervised.calibrate_porosity(
        _load_feature_rows(spark, data_dir), core_plugs
    )
