"""Cluster users by views, cart additions, purchases and active days."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_event_type
from shoptrail.schema import ADD_TO_CART, PURCHASE, VIEW
from shoptrail.workspace import run_concurrently, materialize

COUNTED_TYPES = {"views": VIEW, "cart_adds": ADD_TO_CART, "purchases": PURCHASE}
ACTIVITY_FEATURES = [*COUNTED_TYPES, "active_days"]

POINTS_PER_TASK = 200_000
# Round fitted values to this many decimals so that results do not depend on task completion order.
DECIMALS = 8


def user_segments(
    events: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each user's activity features and ``segment``, numbered from 0 for the least active.

    K-means is fitted on the log-transformed, standardized features, using each distinct point once, weighted
    by its user count. The lowest-cost model out of ``num_runs`` initializations is used.
    """
    users = materialize(
        events.groupBy("user_id").agg(
            *[
                F.count_if(is_event_type(event_type)).alias(name)
                for name, event_type in COUNTED_TYPES.items()
            ],
            F.count_distinct("event_date").alias("active_days"),
        )
    )
    features = _standardize_features(users)
    centroids = _fit_centroids(
        users.groupBy(*ACTIVITY_FEATURES).count(), features, num_segments, num_runs
    )
    distances = F.array(
        *[
            sum(F.pow(x - c, 2) for x, c in zip(features, centroid))
            for centroid in centroids
        ]
    )
    return users.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _standardize_features(users: DataFrame) -> list[Column]:
    logs = [F.log1p(name) for name in ACTIVITY_FEATURES]
    moments = users.agg(
        *[
            F.array(F.round(F.avg(log), DECIMALS), F.round(F.stddev_pop(log), DECIMALS))
            for log in logs
        ]
    )
    return [
        (log - mean) / stddev if stddev else F.lit(0.0)
        for log, (mean, stddev) in zip(logs, moments.first())
    ]


def _fit_centroids(
    points: DataFrame, features: list[Column], num_segments: int, num_runs: int
) -> list[list[float]]:
    point_count = points.count()
    if point_count < 2:
        return [[0.0] * len(features)]
    # Seeded initialization depends on partitioning and row order, so both must be determined by the data alone.
    training = (
        points.repartition(math.ceil(point_count / POINTS_PER_TASK), *ACTIVITY_FEATURES)
        .sortWithinPartitions(*ACTIVITY_FEATURES)
        .select(array_to_vector(F.array(*features)).alias("features"), "count")
        .persist()
    )
    num_clusters = min(num_segments, point_count)
    estimators = [
        KMeans(k=num_clusters, seed=seed, weightCol="count", maxIter=50, tol=0.01)
        for seed in range(num_runs)
    ]
    try:
        models = run_concurrently(
            points.sparkSession,
            *[partial(estimator.fit, training) for estimator in estimators],
        )
    finally:
        training.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.round(DECIMALS).tolist() for centroid in best_model.clusterCenters()),
        key=sum,
    )
