"""Detect multivariate outliers in unlabelled readings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from mastwatch.analytics.readings import deduplicate_readings, filter_valid_readings
from mastwatch.functions.rules import RULES, Rules, has_plausible_drop_rate
from mastwatch.operators.moments import Moments
from mastwatch.schemas import MEASURES

# Chi-squared critical value with 4 degrees of freedom; 0.1% of normally distributed readings exceed it.
OUTLIER_THRESHOLD = 18.47


def find_outlier_readings(
    readings: DataFrame, min_score: float = OUTLIER_THRESHOLD, rules: Rules = RULES
) -> DataFrame:
    """Return readings whose squared Mahalanobis distance from their peak or off-peak mean exceeds ``min_score``."""
    valid_readings = filter_valid_readings(
        readings.filter(has_plausible_drop_rate()), "is_peak_hour", rules=rules
    )
    groups = deduplicate_readings(
        valid_readings, "is_peak_hour", *MEASURES.names
    ).groupBy("is_peak_hour")
    score = lit(None).cast("double")
    for group in groups.agg(*Moments.aggregates(MEASURES.names)).collect():
        moments = Moments.from_row(group)
        if not moments.is_singular():
            score = when(
                col("is_peak_hour") == group.is_peak_hour,
                _squared_mahalanobis_distance(moments),
            ).otherwise(score)
    outliers = valid_readings.withColumn("score", score).filter(
        col("score") > min_score
    )
    return deduplicate_readings(outliers, "tower_id", "is_peak_hour", "score")


def _squared_mahalanobis_distance(moments: Moments) -> Column:
    offsets = [
        col(name) - mean for name, mean in zip(MEASURES.names, moments.mean.tolist())
    ]
    whitening = np.linalg.inv(np.linalg.cholesky(moments.covariance)).tolist()
    return sum(
        F.pow(sum(weight * offset for weight, offset in zip(row, offsets)), 2)
        for row in whitening
    )
