"""Train logistic regression models on column expressions and evaluate them on held-out towers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
)

from mastwatch.operators.columns import create_literal_df, union_by_name

_HOLDOUT_MODULUS = 5
# Clipping bound and bin width for ranking scores by their log odds.
_MAX_LOG_ODDS, _LOG_ODDS_STEP = 20.0, 0.005


def is_held_out() -> Column:
    """Flag a fifth of the towers as the holdout set. Splitting by tower lets models be evaluated on unseen towers."""
    return (pmod("tower_id", lit(_HOLDOUT_MODULUS)) == 0).alias("held_out")


def build_ramp_features(value: Column, knots: Sequence[float]) -> list[Column]:
    """Build piecewise-linear features, each rising from 0 to 1 between a pair of adjacent knots.

    Clipping to that range limits the influence of outliers. Nulls map to 0.
    """
    return [
        least(greatest((value - low) / (high - low), lit(0.0)), lit(1.0))
        for low, high in zip(knots, knots[1:])
    ]


def fit_logistic(
    examples: DataFrame,
    features: Sequence[Column],
    label: str,
    weight: Column | None = None,
) -> LogisticRegressionModel:
    """Fit a logistic regression to the boolean ``label`` column, ignoring unlabelled examples."""
    labelled = examples.filter(col(label).isNotNull()).select(
        array(*features).cast("array<double>").alias("features"),
        col(label).cast("double").alias("label"),
        lit(1.0 if weight is None else weight).cast("double").alias("weight"),
    )
    # A half-weight pseudo-example per class keeps the fit defined when a class is missing or the input is empty.
    prior = (
        {"features": [0.0] * len(features), "label": label, "weight": 0.5}
        for label in (0.0, 1.0)
    )
    training_df = union_by_name(
        labelled, create_literal_df(examples.sparkSession, prior)
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=30, tol=1e-4
    )
    return estimator.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )


def predict_probability(
    model: LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the predicted probability as a native column expression that Spark compiles with the rest of the query."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


@dataclass(frozen=True)
class ClassificationMetrics:
    """Binary classification metrics. Precision and recall use a 0.5 threshold; None means undefined."""

    examples: int
    positives: int
    roc_auc: float | None
    precision: float | None
    recall: float | None


def evaluate_scores(
    predictions: DataFrame, score: Column, label: str
) -> ClassificationMetrics:
    """Compute classification metrics on labelled rows from a score histogram of at most a few thousand bins."""
    epsilon = 1 / (1 + np.exp(_MAX_LOG_ODDS))
    clipped = least(greatest(score, lit(float(epsilon))), lit(float(1 - epsilon)))
    score_bin = floor(log(clipped / (1 - clipped)) / _LOG_ODDS_STEP)
    histogram = (
        predictions.groupBy(score_bin)
        .agg(count_if(label), count_if(~col(label)))
        .collect()
    )
    bins, positives, negatives = (
        np.array(sorted(histogram), dtype=float).reshape(-1, 3).T
    )
    true_positives = positives[bins >= 0].sum()
    return ClassificationMetrics(
        examples=int(positives.sum() + negatives.sum()),
        positives=int(positives.sum()),
        roc_auc=_share(
            positives @ (negatives.cumsum() - negatives / 2),
            positives.sum() * negatives.sum(),
        ),
        precision=_share(true_positives, true_positives + negatives[bins >= 0].sum()),
        recall=_share(true_positives, positives.sum()),
    )


def _share(numerator: float, denominator: float) -> float | None:
    return float(numerator / denominator) if denominator else None
