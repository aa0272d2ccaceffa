"""Predict which alert-free towers will alert in the next window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lead, try_divide, when

from mastwatch.analytics.readings import filter_valid_readings
from mastwatch.functions.rules import NETWORK_TIMEZONE, PEAK_HOURS, RULES, Rules
from mastwatch.functions.times import hour_of_day, period_number, add_interval
from mastwatch.models.logistic import (
    fit_logistic,
    is_held_out,
    predict_probability,
    build_ramp_features,
)
from mastwatch.sources.storage import stage


def build_alert_free_windows(readings: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return each tower's alert-free windows with historical features and the ``alerts_next`` label.

    Readings are aggregated to one row per tower and window before sorting. Apart from the label,
    every column uses only data available at the end of the window.
    """
    windows = (
        filter_valid_readings(readings, "tower_id", "event_time", rules=rules)
        .groupBy("tower_id", rules.window_start())
        .agg(
            (count_if(rules.is_alerting()) > 0).alias("alerted"),
            F.min("signal_strength").alias("signal"),
            F.max("latency_ms").alias("latency"),
            F.max("call_drop_rate").alias("drop_rate"),
        )
        .withColumn("number", period_number("window_start", rules.window))
    )
    period = col("number")
    tower_window = Window.partitionBy("tower_id").orderBy(period)
    cumulative_window = tower_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    derived_columns = {
        "alerts_next": when(
            lead(period).over(tower_window) == period + 1,
            lead("alerted").over(tower_window),
        ),
        "alert_share": avg(col("alerted").cast("int")).over(cumulative_window),
        "calm_for": period
        - F.max(when(col("alerted"), period)).over(cumulative_window),
        "usual_latency": avg(when(~col("alerted"), col("latency"))).over(
            cumulative_window
        ),
    }
    return (
        windows.withColumns(derived_columns)
        .filter(~col("alerted"))
        .select("*", is_held_out())
    )


def predict_early_warnings(readings: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Score each alert-free window with the probability of an alert in the next. Training excludes held-out towers."""
    alert_free_windows = stage(build_alert_free_windows(readings, rules))
    features = _build_features(rules)
    model = fit_logistic(
        alert_free_windows.filter(~col("held_out")), features, "alerts_next"
    )
    score = predict_probability(model, features).alias("score")
    return alert_free_windows.select(
        "tower_id", "window_start", "held_out", "alerts_next", score
    )


def _build_features(rules: Rules) -> list[Column]:
    def is_peak(timestamp: Column) -> Column:
        return hour_of_day(timestamp, NETWORK_TIMEZONE).isin(*PEAK_HOURS).cast("double")

    return [
        *build_ramp_features(col("signal") - rules.weak_signal, (0, 3, 7, 15)),
        *build_ramp_features(col("latency") / rules.high_latency_ms, (0.2, 0.6, 1)),
        *build_ramp_features(
            col("drop_rate") / rules.high_drop_rate, (0.4, 0.7, 0.85, 1)
        ),
        *build_ramp_features(try_divide("latency", "usual_latency"), (0.8, 1.2, 2)),
        *build_ramp_features(col("alert_share"), (0, 0.1, 0.5)),
        *build_ramp_features(-col("calm_for"), (-12, -3, -1)),
        is_peak(col("window_start")),
        is_peak(add_interval("window_start", rules.window)),
    ]
