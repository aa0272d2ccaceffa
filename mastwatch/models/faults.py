"""Classify faults from a single reading, reducing the false positives and false negatives of fixed thresholds."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log2, rint, when

from mastwatch.analytics.readings import deduplicate_readings, filter_valid_readings
from mastwatch.functions.rules import RULES, Rules, has_plausible_drop_rate
from mastwatch.functions.towers import radio_score
from mastwatch.models.logistic import (
    ClassificationMetrics,
    fit_logistic,
    predict_probability,
    evaluate_scores,
    build_ramp_features,
)
from mastwatch.schemas import MEASURES
from mastwatch.sources.storage import materialize


def build_fault_examples(
    readings: DataFrame, *required_columns: str, rules: Rules = RULES
) -> DataFrame:
    """Return valid, deduplicated readings with the model inputs and the ``is_anomaly`` label."""
    valid_readings = filter_valid_readings(readings, *required_columns, rules=rules)
    return deduplicate_readings(
        valid_readings,
        "tower_id",
        "radio",
        *MEASURES.names,
        "is_peak_hour",
        "is_anomaly",
    )


def train_fault_model(examples: DataFrame) -> LogisticRegressionModel:
    """Train the fault classifier on all labelled examples.

    Inputs are binned so that examples can be pre-aggregated into counts per combination. The solver then
    iterates over that bounded-size table instead of the raw readings.
    """
    inputs = _build_binned_inputs()
    bin_counts = examples.withColumns(inputs).groupBy(*inputs, "is_anomaly").count()
    return fit_logistic(
        materialize(bin_counts), _build_features(), "is_anomaly", col("count")
    )


def with_fault_score(readings: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the fault probability as ``score`` to a batch or streaming DataFrame of valid readings."""
    inputs = _build_binned_inputs()
    return (
        readings.withColumns(inputs)
        .withColumn("score", predict_probability(model, _build_features()))
        .drop(*inputs)
    )


def compare_with_limits(
    predictions: DataFrame, rules: Rules = RULES
) -> dict[str, ClassificationMetrics]:
    """Return classification metrics for the model and for the fixed alert thresholds."""
    return {
        "model": evaluate_scores(predictions, col("score"), "is_anomaly"),
        "limits": evaluate_scores(
            predictions,
            rules.is_alerting().eqNullSafe(True).cast("double"),
            "is_anomaly",
        ),
    }


def _build_binned_inputs() -> dict[str, Column]:
    def quantise(value: Column, bin_width: float) -> Column:
        return rint(value / bin_width) * bin_width

    drop_pct = when(has_plausible_drop_rate(), col("call_drop_rate") * 100)
    return {
        "signal_db": quantise(col("signal_strength"), 2),
        "log_latency": quantise(log2(col("latency_ms") + 1), 0.25),
        "log_users": quantise(log2(col("connected_users") + 1.0), 0.5),
        "log_drop_pct": quantise(log2(drop_pct + 1), 0.25),
        "peak": coalesce(col("is_peak_hour").cast("double"), lit(0.5)),
        "radio_score": radio_score(),
    }


def _build_features() -> list[Column]:
    return [
        *build_ramp_features(col("signal_db"), (-110, -100, -94, -88, -82, -74, -60)),
        *build_ramp_features(col("log_latency"), (4, 5.5, 6.25, 7, 7.5, 8, 9)),
        *build_ramp_features(col("log_users"), (4, 7, 8.5, 9.5, 11)),
        *build_ramp_features(col("log_drop_pct"), (1, 1.75, 2.25, 2.75, 3.25, 5)),
        *build_ramp_features(col("radio_score"), (1, 2, 3, 4)),
        col("log_drop_pct").isNull().cast("double"),
        col("peak"),
    ]
