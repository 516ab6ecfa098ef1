"""User segmentation by k-means clustering on view, cart, favorite and purchase counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import materialize
from eventlens.operators.rows import filter_not_null
from eventlens.sources.clicks import BEHAVIOR_COUNT_COLUMNS, count_behaviors

_MAX_FIT_ATTEMPTS = 5


def segment_users(clicks: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's four behavior counts and ``segment_no``, clustering on the log-transformed counts.

    Most users share their profile with others, so the model is fitted on distinct profiles weighted by user count.
    """
    users = materialize(
        count_behaviors(filter_not_null(clicks, "user_id"), ["user_id"])
    )
    profiles = materialize(users.groupBy(*BEHAVIOR_COUNT_COLUMNS).count())
    num_segments = min(num_segments, profiles.count())
    if num_segments < 2:
        return users.withColumn("segment_no", F.lit(0))
    return (
        _fit_kmeans(_with_features(profiles), num_segments, seed)
        .transform(_with_features(users))
        .drop("features")
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, BEHAVIOR_COUNT_COLUMNS)))
    )


def _fit_kmeans(profiles: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment_no",
        maxIter=100,
        tol=1e-3,
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(profiles)
        if all(model.summary.clusterSizes):
            return model
    raise ArithmeticError(
        f"one of {num_segments} segments stayed empty in {_MAX_FIT_ATTEMPTS} attempts; ask for fewer"
    )
