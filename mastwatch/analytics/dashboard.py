"""Queries for the dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, row_number, when

from mastwatch import schemas
from mastwatch.analytics.readings import (
    filter_alerting_readings,
    build_hot_tower_filter,
    deduplicate_readings,
)
from mastwatch.analytics.weather import get_latest_observations, with_observed_weather
from mastwatch.functions.geo import has_coordinates
from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import SECOND, period_start
from mastwatch.functions.towers import health_score
from mastwatch.functions.values import map_values
from mastwatch.functions.weather import weather_impact
from mastwatch.operators.columns import filter_not_null
from mastwatch.operators.keyed import latest_per_key
from mastwatch.sources.storage import stage

# Map legend colour for each alert category.
MAP_COLOURS = {
    "WEAK_SIGNAL": "yellow",
    "HIGH_DROP_RATE": "red",
    "HIGH_LATENCY": "orange",
    "OVERLOADED": "blue",
    "WEATHER_RELATED": "purple",
}


def build_alert_map(
    readings: DataFrame, observations: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return each tower's latest geolocated alert, coloured by type unless weather at event time explains it."""
    alerts = (
        filter_alerting_readings(readings, "tower_id", "event_time", rules=rules)
        .filter(has_coordinates())
        .select(
            "tower_id",
            "operator",
            "lat",
            "lon",
            "event_time",
            "alert_type",
            "reading_id",
        )
    )
    latest_alerts = latest_per_key(
        alerts, ["tower_id"], ["event_time", "reading_id"]
    ).drop("reading_id")
    with_weather = with_observed_weather(
        latest_alerts, observations, "event_time", build_hot_tower_filter(observations)
    )
    return _with_map_colour(
        with_weather.withColumn("weather_impact", weather_impact("weather")).drop(
            "weather"
        )
    )


def build_alert_map_from_serving(realtime: DataFrame, enriched: DataFrame) -> DataFrame:
    """Build the alert map from the serving tables, joining each tower's last received alert to its weather impact.

    Alerts whose enriched row has not arrived yet appear immediately, coloured by alert type.
    """
    output_cols = ("tower_id", "operator", "lat", "lon", "received_at", "alert_type")
    geolocated = (
        filter_not_null(realtime, "tower_id")
        .filter(has_coordinates())
        .select("message_id", *output_cols)
    )
    latest_alerts = stage(
        latest_per_key(geolocated, ["tower_id"], ["received_at", "message_id"])
    )
    # Semi-join to one alert per tower first. With few towers, this avoids shuffling the enriched table.
    matched = enriched.select("message_id", "weather_impact").join(
        latest_alerts, "message_id", "left_semi"
    )
    # The database may contain duplicate rows after a restart.
    impacts = matched.dropDuplicates(["message_id"])
    return _with_map_colour(
        latest_alerts.join(impacts, "message_id", "left").select(
            *output_cols, "weather_impact"
        )
    )


def get_recent_alerts(
    readings: DataFrame, limit: int = 500, rules: Rules = RULES
) -> DataFrame:
    """Return the ``limit`` most recently received tower alerts, ranked newest first.

    These fall within the last ``limit`` distinct seconds that contain an alert, so only that range is deduplicated.
    """
    alerts = filter_alerting_readings(readings, rules=rules)
    alert_seconds = alerts.select(
        period_start("received_at", SECOND).alias("second")
    ).distinct()
    cutoff = (
        alert_seconds.orderBy(desc("second")).limit(limit).agg(F.min("second")).scalar()
    )
    output_cols = (
        "received_at",
        "tower_id",
        "operator",
        "area",
        "alert_type",
        *schemas.MEASURES.names,
    )
    newest_first = [desc("received_at"), desc("reading_id")]
    recent = (
        deduplicate_readings(alerts.filter(col("received_at") >= cutoff), *output_cols)
        .orderBy(*newest_first)
        .limit(limit)
    )
    return recent.select(
        row_number().over(Window.orderBy(*newest_first)).alias("list_position"), "*"
    )


def count_alerts_by_weather(
    readings: DataFrame, observations: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Count alerts by operator, alert type and the weather impact of each tower's latest observation."""
    tower_counts = (
        filter_alerting_readings(readings, rules=rules)
        .groupBy("operator", "alert_type", "tower_id")
        .count()
    )
    weather = get_latest_observations(
        observations.drop("operator", "lat", "lon", "temperature")
    )
    impact = col("weather_impact")
    return (
        tower_counts.join(weather, "tower_id", "left")
        .groupBy(
            "operator",
            "alert_type",
            coalesce(impact, lit("LOW")).alias("weather_impact"),
        )
        .agg(
            F.sum("count").alias("alerts"),
            count("tower_id").alias("towers"),
            F.sum(when(impact.isNull(), col("count")).otherwise(0)).alias(
                "without_weather"
            ),
        )
    )


def operator_scores(towers: DataFrame) -> DataFrame:
    """Compute the mean tower health score per operator."""
    return towers.groupBy("operator").agg(
        count("*").alias("towers"), avg(health_score()).alias("avg_health_score")
    )


def _with_map_colour(alerts: DataFrame) -> DataFrame:
    category = when(col("weather_impact") != "LOW", "WEATHER_RELATED").otherwise(
        col("alert_type")
    )
    return alerts.withColumns(
        {"category": category, "colour": map_values(category, MAP_COLOURS)}
    )
