"""Reports on regional outages in the archived readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.analytics import coverage, outages
from mastwatch.jobs.history import backfill_outages
from mastwatch.plans.replay import Replay
from mastwatch.sources.archive import read_table
from mastwatch.sources.tables import EVENT_DATE


def regional_outages_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the outage history, including late readings, to show what live detection missed."""
    history = Replay(spark, data_dir).dated_table("outages")
    backfill_outages(_load_readings(spark, data_dir), history)
    return history.read().drop(EVENT_DATE)


def outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive outage windows into incidents."""
    return outages.merge_outages_into_incidents(_load_readings(spark, data_dir))


def outage_user_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of users and the share of the local network affected by each outage."""
    return outages.compute_outage_user_impact(
        _load_readings(spark, data_dir), read_table(spark, data_dir, "tower_inventory")
    )


def cross_operator_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each area's outages across operators as shared, single-operator or scattered."""
    return outages.classify_cross_operator_outages(_load_readings(spark, data_dir))


def mast_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find masts with multiple degraded cells in the same window."""
    return outages.detect_mast_faults(_load_readings(spark, data_dir))


def outage_weather_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the cause of each outage as weather or technical."""
    observations = read_table(spark, data_dir, "weather_observations")
    return outages.classify_outage_cause(_load_readings(spark, data_dir), observations)


def outage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geographic clusters of degraded towers in each window."""
    return coverage.find_outage_clusters(
        _load_readings(spark, data_dir), read_table(spark, data_dir, "tower_inventory")
    )


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tower_readings")
