"""Dashboard panels computed from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.analytics import dashboard, kpis
from mastwatch.sources.archive import read_table


def dashboard_alert_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's latest alert, coloured by alert type or weather."""
    readings = read_table(spark, data_dir, "tower_readings")
    return dashboard.build_alert_map(
        readings, read_table(spark, data_dir, "weather_observations")
    )


def dashboard_recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recently received tower alerts."""
    return dashboard.get_recent_alerts(read_table(spark, data_dir, "tower_readings"))


def dashboard_weather_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by operator, alert type and the latest weather at each tower."""
    readings = read_table(spark, data_dir, "tower_readings")
    return dashboard.count_alerts_by_weather(
        readings, read_table(spark, data_dir, "weather_observations")
    )


def dashboard_operator_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean health score per operator."""
    return dashboard.operator_scores(read_table(spark, data_dir, "tower_inventory"))


def alert_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert density for the map at three zoom levels."""
    return kpis.build_alert_heatmap(read_table(spark, data_dir, "tower_readings"))
