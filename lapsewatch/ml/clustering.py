"""Behavioural segmentation with k-means clustering."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.hashing import SEED, random_bits
from lapsewatch.functions.numbers import number
from lapsewatch.ml.fitting import repartition_deterministically
from lapsewatch.operators.joins import dimension_join
from lapsewatch.operators.panel import churn_counts, with_churn_pct
from lapsewatch.runtime import materialize

BEHAVIOUR_FEATURES = ("recency_days", "n_reviews", "avg_overall", "n_cities")
N_CLUSTERS = 5
_CONVERGENCE_TOLERANCE = 1e-3


def with_standardised_point(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``point`` array of feature z-scores, using 0 for missing values and constant features."""
    values = [number(name) for name in features]
    stats = df.agg(
        *[
            F.struct(F.avg(v), F.when(F.min(v) < F.max(v), F.stddev_pop(v)))
            for v in values
        ]
    ).first()
    z_scores = [
        (value - F.lit(mean)) / F.lit(stddev)
        for value, (mean, stddev) in zip(values, stats)
    ]
    return df.withColumn(
        "point", F.array(*[F.coalesce(value, F.lit(0.0)) for value in z_scores])
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the ``squared`` distance and ``cluster_no`` of the centroid nearest to ``point``."""
    sq_distances = [
        sum((F.col("point")[axis] - coord) ** 2 for axis, coord in enumerate(centroid))
        for centroid in centroids
    ]
    candidates = [
        F.struct(sq_dist.alias("squared"), F.lit(i).alias("cluster_no"))
        for i, sq_dist in enumerate(sq_distances)
    ]
    return F.array_min(F.array(*candidates))


def refine_centroids(
    points: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Run Lloyd's algorithm until all ``k`` clusters are non-empty and their centroids converge.

    ``points`` must contain at least ``k`` distinct points, weighted by ``count``. A missing or empty
    cluster is reinitialised at the point farthest from its nearest centroid.
    """
    weighted_mean = F.array(
        *[
            F.expr(f"sum(count * point[{axis}]) / sum(count)")
            for axis in range(len(centroids[0]))
        ]
    )
    while True:
        assigned = points.select("*", _nearest_centroid(centroids).alias("nearest"))
        means = [
            centroid
            for _, centroid in sorted(
                assigned.groupBy("nearest.cluster_no").agg(weighted_mean).collect()
            )
        ]
        if len(means) < k:
            means.append(
                points.orderBy(_nearest_centroid(means).squared.desc(), "point")
                .first()
                .point
            )
        elif max(map(math.dist, means, centroids)) <= _CONVERGENCE_TOLERANCE:
            return centroids
        centroids = means


def _fit_centroids(
    points: DataFrame, n_points: int, k: int, seed: int
) -> list[list[float]]:
    """Fit k-means on weighted distinct points, then refine the centroids, as MLlib can leave a cluster empty."""
    repartitioned = repartition_deterministically(
        points, random_bits(seed, "order", "point"), n_points
    )
    estimator = KMeans(
        k=k, seed=seed, maxIter=300, tol=_CONVERGENCE_TOLERANCE, weightCol="count"
    )
    model = estimator.fit(
        repartitioned.select("count", array_to_vector(F.col("point")).alias("features"))
    )
    return refine_centroids(
        points,
        [centroid.tolist() for centroid in model.clusterCenters()],
        min(k, n_points),
    )


def segment(
    df: DataFrame,
    features: Sequence[str] = BEHAVIOUR_FEATURES,
    k: int = N_CLUSTERS,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the input rows with their ``cluster_no`` and centroid ``distance``, and a per-cluster summary.

    The summary contains each cluster's size, churn rate, standardised centroid (``centre``) and
    feature means in original units.
    """
    points = with_standardised_point(df, features)
    point_counts = materialize(points.groupBy("point").count())
    n_points = point_counts.count()
    cluster_no = (
        _nearest_centroid(_fit_centroids(point_counts, n_points, k, seed)).cluster_no
        if n_points
        else F.lit(0)
    )
    assigned = points.withColumn("cluster_no", cluster_no)

    centroid = F.array(
        *[F.avg(F.col("point")[axis]) for axis in range(len(features))]
    ).alias("centre")
    means = [F.avg(number(name)).alias(name) for name in features]
    clusters = materialize(
        with_churn_pct(
            assigned.groupBy("cluster_no").agg(centroid, *means, *churn_counts())
        )
    )
    sq_diffs = [
        F.pow(F.col("point")[axis] - F.col("centre")[axis], 2)
        for axis in range(len(features))
    ]
    members = dimension_join(
        assigned, clusters.select("cluster_no", "centre"), ["cluster_no"]
    )
    return (
        members.select(
            *df.columns, "cluster_no", F.sqrt(sum(sq_diffs)).alias("distance")
        ),
        clusters,
    )
