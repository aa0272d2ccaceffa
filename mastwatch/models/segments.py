"""Cluster towers by their average signal, latency, load and drop rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, lit

from mastwatch.analytics.readings import deduplicate_readings, filter_valid_readings
from mastwatch.functions.rules import RULES, Rules, has_plausible_drop_rate
from mastwatch.functions.values import map_values
from mastwatch.operators.moments import NUMERICAL_TOLERANCE, Moments
from mastwatch.sources.storage import materialize

PROFILE_MEASURES = {
    "avg_signal": "signal_strength",
    "avg_latency_ms": "latency_ms",
    "avg_users": "connected_users",
    "avg_drop_rate": "call_drop_rate",
}

# Maximum number of k-means runs, and the fraction of unexplained variance above which k-means is restarted.
_MAX_STARTS, _GOOD_FIT = 5, 0.35


def build_tower_profiles(readings: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compute the mean of each of the four measures per tower."""
    valid_readings = filter_valid_readings(
        readings.filter(has_plausible_drop_rate()), "tower_id", rules=rules
    )
    means = (avg(measure).alias(name) for name, measure in PROFILE_MEASURES.items())
    return (
        deduplicate_readings(valid_readings, "tower_id", *PROFILE_MEASURES.values())
        .groupBy("tower_id")
        .agg(*means)
    )


def segment_towers(
    readings: DataFrame, k: int = 4, seed: int = 0, rules: Rules = RULES
) -> DataFrame:
    """Cluster tower profiles into up to ``k`` groups, numbering each ``segment`` from 1 by its lowest tower ID."""
    profiles = materialize(build_tower_profiles(readings, rules))
    moments = Moments.from_row(
        profiles.agg(*Moments.aggregates(list(PROFILE_MEASURES))).first()
    )
    if moments.count == 0:
        return profiles.withColumn("segment", lit(1))
    features = _standardise_features(moments)
    distinct_points = [
        values for (values,) in profiles.select(features).distinct().take(k + 1)
    ]
    if len(distinct_points) <= k:
        # K-means needs more points than clusters.
        clustered = profiles.withColumn(
            "prediction", array_position(lit(distinct_points), features)
        )
    else:
        points = profiles.withColumn("features", array_to_vector(features))
        clustered = _fit_best_kmeans(
            points, k, seed, moments.count * len(PROFILE_MEASURES)
        ).transform(points)
    min_tower_ids = sorted(
        clustered.groupBy("prediction").agg(F.min("tower_id")).collect(),
        key=lambda row: row[1],
    )
    segment_by_cluster = {
        cluster: segment for segment, (cluster, _) in enumerate(min_tower_ids, 1)
    }
    return clustered.select(
        *profiles.columns, map_values("prediction", segment_by_cluster).alias("segment")
    )


def _standardise_features(moments: Moments) -> Column:
    scaled = []
    for name, mean, variance in zip(
        PROFILE_MEASURES, moments.mean.tolist(), moments.covariance.diagonal().tolist()
    ):
        stddev = variance**0.5
        scaled.append(
            (col(name) - mean) / stddev
            if stddev > NUMERICAL_TOLERANCE * abs(mean)
            else lit(0.0)
        )
    return array(*scaled)


def _fit_best_kmeans(
    points: DataFrame, k: int, seed: int, total_variance: float
) -> KMeansModel:
    candidates = []
    for attempt in range(_MAX_STARTS):
        model = KMeans(k=k, seed=seed + attempt, initSteps=k, tol=1e-2).fit(points)
        num_empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        candidates.append(
            (num_empty_clusters, model.summary.trainingCost, attempt, model)
        )
        if (
            num_empty_clusters == 0
            and model.summary.trainingCost <= _GOOD_FIT * total_variance
        ):
            break
    return min(candidates)[-1]
