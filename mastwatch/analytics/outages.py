"""Batch analysis of regional outages: several towers of one operator and area degraded in the same window.

Readings are pre-aggregated to one row per tower and window, so a hot tower's rows are combined before the
shuffle and no stage has to collect a set of towers.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    try_divide,
    unix_micros,
    when,
)

from mastwatch.analytics.readings import (
    filter_degraded_readings,
    build_hot_tower_filter,
    filter_valid_readings,
)
from mastwatch.analytics.weather import WEATHER_MAX_AGE, with_observed_weather
from mastwatch.functions.geo import has_valid_coordinates
from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import DAY, period_number, period_start, add_interval
from mastwatch.functions.values import explode_records
from mastwatch.functions.weather import weather_impact
from mastwatch.operators.keyed import lookup_join
from mastwatch.operators.ordered import minimum, with_running_aggregates

# How long streaming detection waits for late data before closing a window.
LIVE_WATERMARK_DELAY = timedelta(seconds=10)

_OUTAGE_KEY = ("area", "operator", "window_start")


def tower_window_aggs() -> list[Column]:
    """Return the first-stage outage aggregates: counts and sums per tower and window."""
    return [
        count("*").alias("readings"),
        F.sum("signal_strength").alias("signal_sum"),
        count("call_drop_rate").alias("drop_rates"),
        F.sum("call_drop_rate").alias("drop_rate_sum"),
    ]


def outage_aggs() -> list[Column]:
    """Return the second-stage aggregates over per-tower totals: distinct towers and means over all readings."""
    return [
        count("tower_id").alias("affected_towers"),
        try_divide(F.sum("signal_sum"), F.sum("readings")).alias("avg_signal"),
        try_divide(F.sum("drop_rate_sum"), F.sum("drop_rates")).alias("avg_drop_rate"),
    ]


def build_outage_history(
    readings: DataFrame,
    lateness: timedelta = LIVE_WATERMARK_DELAY,
    rules: Rules = RULES,
) -> DataFrame:
    """Find all outages, including late data, and flag those missed by streaming with watermark delay ``lateness``."""
    tower_totals = (
        filter_degraded_readings(readings, rules=rules)
        .groupBy(*_OUTAGE_KEY, "tower_id")
        .agg(*tower_window_aggs(), F.min("received_at").alias("first_received"))
    )
    is_on_time = coalesce(col("first_received") <= col("closed_at"), lit(True))
    return (
        lookup_join(
            tower_totals,
            _compute_window_close_times(readings, lateness, rules),
            ["window_start"],
        )
        .groupBy(
            *_OUTAGE_KEY, add_interval("window_start", rules.window).alias("window_end")
        )
        .agg(
            *outage_aggs(),
            count(when(is_on_time, col("tower_id"))).alias("towers_live"),
        )
        .filter(col("affected_towers") >= rules.outage_towers)
        .withColumn("missed_live", col("towers_live") < rules.outage_towers)
    )


def _compute_window_close_times(
    readings: DataFrame, lateness: timedelta, rules: Rules
) -> DataFrame:
    """Compute ``closed_at`` per window: the first arrival with an event time at least ``lateness`` past its end."""
    last_closed = period_start(
        add_interval("event_time", -lateness - rules.window), rules.window
    )
    arrivals = (
        filter_valid_readings(readings, "event_time", rules=rules)
        .groupBy(rules.window_start(), last_closed.alias("last_closed"))
        .agg(F.min("received_at").alias("arrival"))
    )
    window_records = [
        {
            "window_start": col("window_start"),
            "arrival": lit(None).cast("timestamp_ltz"),
        },
        {"window_start": col("last_closed"), "arrival": col("arrival")},
    ]
    windows = (
        arrivals.select(explode_records(window_records))
        .groupBy("window_start")
        .agg(F.min("arrival").alias("closed_at"))
    )
    descending_order = [
        -period_number("window_start", DAY),
        -unix_micros("window_start"),
    ]
    return with_running_aggregates(
        windows, [], descending_order, {"closed_at": minimum("closed_at")}
    )


def merge_outages_into_incidents(
    readings: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Merge outages in consecutive windows into a single incident per area and operator."""
    affected = _get_affected_towers(readings, rules)
    # Gaps and islands: with one row per outage window, this difference is constant across consecutive windows.
    window_spec = Window.partitionBy("area", "operator").orderBy("window_start")
    incident_id = period_number("window_start", rules.window) - row_number().over(
        window_spec
    )
    outages = (
        affected.groupBy(*_OUTAGE_KEY)
        .agg(count("*").alias("affected_towers"))
        .filter(col("affected_towers") >= rules.outage_towers)
        .withColumn("incident", incident_id)
    )
    first_window = F.min("window_start")
    last_window = F.max("window_start")
    return (
        lookup_join(affected, outages, _OUTAGE_KEY, "inner")
        .groupBy("area", "operator", "incident")
        .agg(
            first_window.alias("started_at"),
            add_interval(last_window, rules.window).alias("ended_at"),
            (
                period_number(last_window, rules.window)
                - period_number(first_window, rules.window)
                + 1
            ).alias("outage_windows"),
            F.max("affected_towers").alias("peak_towers"),
            count_distinct("tower_id").alias("towers"),
        )
        .drop("incident")
    )


def compute_outage_user_impact(
    readings: DataFrame, inventory: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Compute affected users and towers per outage, alongside the reporting and inventory tower counts."""
    outages = (
        filter_valid_readings(
            readings, "area", "operator", "tower_id", "event_time", rules=rules
        )
        .groupBy("area", "operator", rules.window_start(), "tower_id")
        .agg(
            F.max(when(rules.is_degraded(), col("connected_users"))).alias(
                "users_while_degraded"
            )
        )
        .groupBy(*_OUTAGE_KEY)
        .agg(
            count("users_while_degraded").alias("affected_towers"),
            F.sum("users_while_degraded").alias("affected_users"),
            count("*").alias("reporting_towers"),
        )
        .filter(col("affected_towers") >= rules.outage_towers)
        .withColumn("affected_share", col("affected_towers") / col("reporting_towers"))
    )
    inventory_counts = inventory.groupBy("area", "operator").agg(
        count_distinct("tower_id").alias("listed_towers")
    )
    return outages.join(inventory_counts, ["area", "operator"], "left").fillna(
        {"listed_towers": 0}
    )


def classify_cross_operator_outages(
    readings: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Classify area outages by how many operators are down: ``shared`` (2+), ``single`` (1) or ``scattered`` (0)."""
    key = ["area", "window_start"]
    affected = filter_degraded_readings(readings, "area", "tower_id", rules=rules)
    affected = affected.select(*key, "operator", "tower_id").distinct()
    area_outages = (
        affected.groupBy(*key)
        .agg(count_distinct("tower_id").alias("affected_towers"))
        .filter(col("affected_towers") >= rules.outage_towers)
    )
    has_outage = col("operator").isNotNull() & (col("towers") >= rules.outage_towers)
    operator_counts = (
        affected.groupBy(*key, "operator")
        .agg(count("*").alias("towers"))
        .groupBy(*key)
        .agg(
            count("operator").alias("operators_hit"),
            count_if(has_outage).alias("operators_out"),
        )
    )
    operators_out = col("operators_out")
    outage_kind = (
        when(operators_out >= 2, "shared")
        .when(operators_out == 1, "single")
        .otherwise("scattered")
    )
    return area_outages.join(operator_counts, key).withColumn(
        "outage_kind", outage_kind
    )


def detect_mast_faults(
    readings: DataFrame, min_towers: int = 2, rules: Rules = RULES
) -> DataFrame:
    """Find windows in which several cells on one mast are degraded, suggesting a power or backhaul fault.

    A mast often has too few cells, or cells split across too many operators, to trigger a regional outage.
    """
    return (
        filter_valid_readings(
            readings.filter(has_valid_coordinates()),
            "tower_id",
            "event_time",
            rules=rules,
        )
        .groupBy("lat", "lon", rules.window_start(), "tower_id")
        .agg(bool_or(rules.is_degraded()).alias("degraded"))
        .groupBy("lat", "lon", "window_start")
        .agg(
            count("*").alias("reporting_towers"),
            count_if("degraded").alias("affected_towers"),
        )
        .filter(col("affected_towers") >= min_towers)
        .withColumn("whole_mast", col("affected_towers") == col("reporting_towers"))
    )


def classify_outage_cause(
    readings: DataFrame,
    observations: DataFrame,
    max_age: timedelta = WEATHER_MAX_AGE,
    rules: Rules = RULES,
) -> DataFrame:
    """Classify each outage's cause: WEATHER if most towers with an observation had bad weather at window end."""
    one_microsecond = timedelta(microseconds=1)
    as_of_time = add_interval("window_start", rules.window - one_microsecond)
    affected = _get_affected_towers(readings, rules)
    is_hot = build_hot_tower_filter(observations)
    towers = with_observed_weather(
        affected, observations, as_of_time, is_hot, max_age - one_microsecond
    )
    observed_count = col("observed_towers")
    bad_weather_count = col("weather_towers")
    cause = (
        when(observed_count == 0, "UNKNOWN")
        .when(2 * bad_weather_count > observed_count, "WEATHER")
        .otherwise("TECHNICAL")
    )
    return (
        towers.groupBy(*_OUTAGE_KEY)
        .agg(
            count("*").alias("affected_towers"),
            count("weather").alias("observed_towers"),
            count_if(weather_impact("weather") != "LOW").alias("weather_towers"),
        )
        .filter(col("affected_towers") >= rules.outage_towers)
        .withColumn("cause", cause)
    )


def _get_affected_towers(readings: DataFrame, rules: Rules) -> DataFrame:
    degraded = filter_degraded_readings(
        readings, "area", "operator", "tower_id", rules=rules
    )
    return degraded.select(*_OUTAGE_KEY, "tower_id").distinct()
