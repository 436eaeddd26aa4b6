"""Electrofacies: k-means over the standardised features of all wells.

Spark ML fits the initial centroids on all rows. Further Lloyd iterations then reseed empty clusters
and refine the centroids until almost no rows would be reassigned.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    avg,
    expr,
    lit,
    xxhash64,
)

from sondeline.functions.readings import sql_double
from sondeline.learning.moments import compute_moments, z_scores_sql
from sondeline.schema import FEATURES
from sondeline.workspace import materialize

# K-means can hit a poor local optimum, so restart while the unexplained variance ratio exceeds this.
_GOOD_FIT_THRESHOLD = 0.35
_NUM_INITS = 4

# The centroids have converged when another pass would reassign less than this fraction of rows.
_CONVERGENCE_TOLERANCE = 0.01


def assign_electrofacies(
    df: DataFrame, num_clusters: int = 5, seed: int = 0, max_passes: int = 50
) -> DataFrame:
    """Cluster the ``feature_rows`` into ``num_clusters`` facies, numbered by ascending mean gamma.

    Raises ``RuntimeError`` if the clusters have not converged after ``max_passes``.
    """
    df = materialize(df.select("well_id", "depth", *FEATURES))
    moments = compute_moments(df, FEATURES)
    if moments.rows == 0:
        return df.selectExpr("well_id", "depth", "int(NULL) AS facies")
    z_scores = z_scores_sql(FEATURES, moments)
    scaled_df = df.withColumns(
        {name: expr(z_score) for name, z_score in zip(FEATURES, z_scores)}
    )

    total_sum_squares = np.count_nonzero(moments.deviation) * (moments.rows - 1)
    centroids = _fit_centroids(
        scaled_df, num_clusters, seed, _GOOD_FIT_THRESHOLD * total_sum_squares
    )
    means, _ = _compute_cluster_means(scaled_df, centroids, centroids)
    for _ in range(max_passes):
        next_centroids = _reseed_empty_clusters(scaled_df, means, num_clusters)
        next_means, num_reassigned = _compute_cluster_means(
            scaled_df, next_centroids, centroids
        )
        if (
            len(next_means) <= len(means) == len(centroids)
            and num_reassigned < _CONVERGENCE_TOLERANCE * moments.rows
        ):
            break
        centroids, means = next_centroids, next_means
    else:
        raise RuntimeError(f"The facies had not settled after {max_passes} passes.")

    clusters_by_gamma = sorted(means, key=lambda cluster: tuple(means[cluster]))
    facies = array_position(lit(clusters_by_gamma), _nearest_centroid(centroids)).cast(
        "int"
    )
    return scaled_df.select("well_id", "depth", facies.alias("facies"))


def _squared_distances_sql(centroids: np.ndarray) -> str:
    """Build SQL for the array of squared distances to the centroids."""
    offsets = (
        [f"({name} - {sql_double(value)})" for name, value in zip(FEATURES, centroid)]
        for centroid in centroids
    )
    return f"array({', '.join(' + '.join(f'{d} * {d}' for d in offset) for offset in offsets)})"


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances_sql(centroids)
    return expr(f"int(array_position({distances}, array_min({distances})))")


def _compute_cluster_means(
    scaled_df: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[dict[int, list[float]], int]:
    """Return non-empty cluster means and the count of rows reassigned from ``previous_centroids``."""
    cluster_stats = (
        scaled_df.withColumns(
            {
                "cluster": _nearest_centroid(centroids),
                "former": _nearest_centroid(previous_centroids),
            }
        )
        .groupBy("cluster")
        .agg(array(*map(avg, FEATURES)), expr("count_if(cluster <> former)"))
        .collect()
    )
    means = {cluster: mean for cluster, mean, _ in sorted(cluster_stats)}
    return means, sum(num_reassigned for _, _, num_reassigned in cluster_stats)


def _reseed_empty_clusters(
    scaled_df: DataFrame, means: dict[int, list[float]], num_clusters: int
) -> np.ndarray:
    """Return the means as centroids, reseeding each empty cluster with the farthest point."""
    centroids = np.array(list(means.values()))
    while len(centroids) < num_clusters:
        candidate = f"struct(array_min({_squared_distances_sql(centroids)}), {', '.join(FEATURES)})"
        distance, *farthest_point = scaled_df.agg(F.max(expr(candidate))).first()[0]
        if distance < 1e-24:
            break
        centroids = np.vstack([centroids, farthest_point])
    return centroids


def _fit_centroids(
    scaled_df: DataFrame, num_clusters: int, seed: int, target_cost: float
) -> np.ndarray:
    # Spark ML fails unless it finds k distinct initial centroids.
    k = min(
        num_clusters,
        scaled_df.agg(approx_count_distinct(xxhash64(*FEATURES))).first()[0],
    )
    if k < 2:
        return np.zeros((1, len(FEATURES)))
    vectors = scaled_df.select(array_to_vector(array(*FEATURES)).alias("features"))
    centroids_by_cost = {}
    for attempt in range(_NUM_INITS):
        model = KMeans(k=k, initSteps=k, seed=seed + attempt, tol=0.01, maxIter=30).fit(
            vectors
        )
        centroids_by_cost[model.summary.trainingCost] = np.array(model.clusterCenters())
        if min(centroids_by_cost) <= target_cost:
            break
    return centroids_by_cost[min(centroids_by_cost)]
