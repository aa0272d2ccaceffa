"""Attribute alerts to weather, congestion, a regional failure or a local fault.

Most alerts are never diagnosed, so the causes are modelled as competing risks. Every reading has an
exposure level for each cause, each level has a hazard, and a reading alerts with probability
``1 - exp(-sum of its hazards)``. Hazards are fitted to the alert rate across all readings, including healthy
ones. An alert is then attributed to the causes in proportion to their hazards, so even severe weather gets
no attribution unless it coincides with a higher alert rate. Each combination of breached thresholds is a
symptom with its own hazards, since rain, for example, weakens the signal but does not increase latency.

Storms and peak traffic also degrade whole areas. Exposure to a regional failure therefore counts only the
degradation of a tower's neighbours in excess of what their own weather and load explain.

When the operations team's fault tickets are available, ``diagnoses`` uses them to calibrate the attribution.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    greatest,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from mastwatch.analytics.inventory import get_current_towers
from mastwatch.analytics.readings import (
    build_hot_tower_filter,
    deduplicate_readings,
    filter_valid_readings,
)
from mastwatch.analytics.weather import WEATHER_MAX_AGE, with_observed_weather
from mastwatch.functions.rules import NETWORK_TIMEZONE, PEAK_HOURS, RULES, Rules
from mastwatch.functions.times import hour_of_day
from mastwatch.functions.towers import radio_score
from mastwatch.models.diagnoses import calibrate_cause_weights, with_diagnoses
from mastwatch.models.logistic import is_held_out
from mastwatch.operators.columns import filter_not_null
from mastwatch.operators.keyed import lookup_join
from mastwatch.sources.storage import stage

CAUSES = ("local", "weather", "congestion", "regional")

Hazards = dict[str, list[list[float]]]

# Lower bounds of exposure levels 1 and up. Level 0 means no exposure and has zero hazard.
_RAIN_LEVELS = (0.5, 2, 5, 10)
_WIND_LEVELS = (20, 30, 40, 60)
_USER_LEVELS = (300, 500, 800, 1200)
_DEGRADED_NEIGHBOUR_LEVELS = (0.2, 0.4, 0.6, 0.8)
_NUM_LEVELS = 5
# Categorical features used for calibration, mapped to their number of values.
_FEATURE_CARDINALITIES = dict.fromkeys(CAUSES, _NUM_LEVELS) | {"symptom": 8, "peak": 2}
# In standard deviations.
_SIGNIFICANCE_THRESHOLD = 3

_MAX_STEPS, _TOLERANCE = 2_000, 1e-7


def compute_exposures(
    readings: DataFrame,
    observations: DataFrame,
    inventory: DataFrame,
    rules: Rules = RULES,
) -> DataFrame:
    """Return valid, deduplicated readings with their ``alert_type`` and an exposure level for each cause.

    Tower attributes come from the inventory, falling back to the values in the reading. The local level is the
    radio technology score, so every reading has some hazard even if its tower ID or event time is missing.
    """
    tower_columns = ("operator", "area", "radio")
    towers = get_current_towers(inventory, *tower_columns).select(
        "tower_id", struct(*tower_columns).alias("entry")
    )
    deduplicated = deduplicate_readings(
        filter_valid_readings(readings, rules=rules),
        "tower_id",
        *tower_columns,
        "event_time",
        rules.alert_type().alias("alert_type"),
        _symptom_bitmask(rules).alias("symptom"),
        rules.is_degraded().eqNullSafe(True).cast("int").alias("degraded"),
        _bucketize(col("connected_users"), _USER_LEVELS).alias("congestion"),
    )
    enriched = deduplicated.join(stage(towers), "tower_id", "left").withColumns(
        {name: coalesce(f"entry.{name}", name) for name in tower_columns}
    )
    enriched = enriched.withColumn("local", radio_score()).drop("entry", "radio")
    is_hot = build_hot_tower_filter(readings, observations)
    weather_level = greatest(
        _bucketize(col("weather.rain"), _RAIN_LEVELS),
        _bucketize(col("weather.wind_speed"), _WIND_LEVELS),
    )
    with_weather = with_observed_weather(
        enriched, observations, "event_time", is_hot, WEATHER_MAX_AGE
    )
    exposures = stage(
        with_weather.withColumns(
            {"weather": weather_level, "window_start": rules.window_start()}
        )
    )
    baseline_hazards = _hazard_columns(
        fit_hazards(exposures.withColumn("regional", lit(0)), "degraded"), 1
    )
    expected = exposures.withColumn("regional", lit(0)).withColumn(
        "expected", -expm1(-sum(baseline_hazards.values()))
    )
    region_keys = ["area", "operator", "window_start"]
    return (
        exposures.join(
            stage(
                _compute_regional_levels(
                    filter_not_null(expected, *region_keys, "tower_id"), region_keys
                )
            ),
            [*region_keys, "tower_id"],
            "left",
        )
        .fillna({"regional": 0})
        .select(
            "reading_id", "tower_id", "event_time", "alert_type", "symptom", *CAUSES
        )
    )


def fit_hazards(exposures: DataFrame, symptom_column: str) -> Hazards:
    """Fit hazards indexed by cause, ``symptom_column`` value (0 means no symptom) and exposure level."""
    rows = exposures.groupBy(*CAUSES, symptom_column).count().collect()
    *levels, symptoms, counts = (
        np.array(rows, dtype=np.int64).reshape(-1, len(CAUSES) + 2).T
    )
    symptom_codes = range(symptoms.max(initial=1) + 1)
    hazards = np.array(
        [
            _fit_competing_hazards(levels, counts, counts * (symptoms == k) * (k > 0))
            for k in symptom_codes
        ]
    )
    return dict(zip(CAUSES, hazards.swapaxes(0, 1).tolist()))


def _fit_competing_hazards(
    levels: list[np.ndarray], reading_counts: np.ndarray, event_counts: np.ndarray
) -> np.ndarray:
    """Fit hazards by expectation-maximisation on the counts per combination of exposure levels."""
    at_risk = np.array(
        [np.bincount(level, reading_counts, _NUM_LEVELS) for level in levels]
    )
    hazards = np.where(at_risk > 0, 0.05, 0.0)
    hazards[:, 0] = 0.0
    for _ in range(_MAX_STEPS):
        probability = -np.expm1(
            -sum(cause_hazards[level] for cause_hazards, level in zip(hazards, levels))
        )
        weights = np.divide(
            event_counts,
            probability,
            out=np.zeros(len(event_counts)),
            where=event_counts > 0,
        )
        multiplier = np.array(
            [np.bincount(level, weights, _NUM_LEVELS) for level in levels]
        ) / np.maximum(at_risk, 1)
        previous, hazards = hazards, hazards * multiplier
        if np.abs(hazards - previous).max() < _TOLERANCE:
            break
    return hazards


def attribute_alerts(
    exposures: DataFrame, hazards: Hazards, tickets: DataFrame | None = None
) -> DataFrame:
    """Return the alerting readings with each cause's attribution share and the most likely ``cause``.

    Fault ``tickets``, if given, calibrate the shares. Tickets for ``held_out`` towers are reserved for evaluation.
    """
    alerts, shares = filter_not_null(exposures, "alert_type"), _normalise_weights(
        _hazard_columns(hazards, col("symptom"))
    )
    if tickets is not None:
        is_peak = (
            hour_of_day("event_time", NETWORK_TIMEZONE)
            .isin(*PEAK_HOURS)
            .eqNullSafe(True)
        )
        alerts = stage(alerts.withColumn("peak", is_peak.cast("int")))
        shares = _normalise_weights(
            calibrate_cause_weights(
                with_diagnoses(alerts, tickets.filter(~is_held_out())),
                shares,
                _FEATURE_CARDINALITIES,
            )
        )
    attributed = alerts.withColumns(
        {f"{cause}_share": share for cause, share in shares.items()}
    )
    top_cause = greatest(
        *(
            struct(col(f"{c}_share").alias("share"), lit(c).alias("cause"))
            for c in CAUSES
        )
    )
    return attributed.select(
        "reading_id",
        "tower_id",
        "event_time",
        "alert_type",
        top_cause["cause"].alias("cause"),
        *(f"{cause}_share" for cause in CAUSES),
        is_held_out(),
    )


def infer_root_causes(
    readings: DataFrame,
    observations: DataFrame,
    inventory: DataFrame,
    tickets: DataFrame | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Fit hazards on all readings and attribute every alert, calibrating against fault tickets if given."""
    exposures = compute_exposures(readings, observations, inventory, rules)
    return attribute_alerts(exposures, fit_hazards(exposures, "symptom"), tickets)


def _normalise_weights(weights: dict[str, Column]) -> dict[str, Column]:
    return {
        cause: try_divide(weight, sum(weights.values()))
        for cause, weight in weights.items()
    }


def _hazard_columns(hazards: Hazards, symptom: Column | int) -> dict[str, Column]:
    return {cause: lit(hazards[cause])[symptom][col(cause)] for cause in CAUSES}


def _symptom_bitmask(rules: Rules) -> Column:
    """Encode the alert thresholds that a reading breaches as a bitmask."""
    return sum(
        when(is_breached, 2**bit).otherwise(0)
        for bit, is_breached in enumerate(rules.broken_limits())
    )


def _compute_regional_levels(
    readings: DataFrame, region_keys: Sequence[str]
) -> DataFrame:
    """Compute regional exposure per tower and window from the excess degradation rate of the region's other towers."""
    probability = avg("expected")
    stats = {
        "excess": avg("degraded") - probability,
        "spared": 1 - probability,
        "variance": probability * (1 - probability),
    }
    tower_stats = readings.groupBy(*region_keys, "tower_id").agg(
        *(value.alias(name) for name, value in stats.items())
    )
    region_stats = tower_stats.groupBy(*region_keys).agg(
        *(F.sum(name).alias(f"all_{name}") for name in stats)
    )
    excess, expected_healthy, variance = (
        col(f"all_{name}") - col(name) for name in stats
    )
    # One degraded neighbour can be noise even in a small region, as can a few in a large one, so the excess
    # must be both greater than one tower and statistically significant.
    excess_rate = when(
        (excess > 1) & (excess**2 > _SIGNIFICANCE_THRESHOLD**2 * variance),
        try_divide(excess, expected_healthy),
    )
    level = _bucketize(excess_rate, _DEGRADED_NEIGHBOUR_LEVELS).alias("regional")
    return (
        lookup_join(tower_stats, region_stats, region_keys, "inner")
        .select(*region_keys, "tower_id", level)
        .filter("regional > 0")
    )


def _bucketize(value: Column, thresholds: Sequence[float]) -> Column:
    return zeroifnull(sum((value >= threshold).cast("int") for threshold in thresholds))
