"""Reports on network quality and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.analytics import kpis, sketches, timelines
from mastwatch.functions.rules import NETWORK_TIMEZONE
from mastwatch.jobs.history import store_tower_sketches, update_daily_kpis
from mastwatch.plans.replay import Replay
from mastwatch.sources.archive import read_table


def peak_hour_profile(
    spark: SparkSession, data_dir: str, zone: str = NETWORK_TIMEZONE
) -> DataFrame:
    """Aggregate load and quality by local hour and validate the reported peak-hour flags."""
    return kpis.peak_hour_profile(_load_readings(spark, data_dir), zone)


def tower_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily KPI table of quality metrics and time in alert per tower."""
    table = Replay(spark, data_dir).dated_table("daily_kpis")
    update_daily_kpis(_load_readings(spark, data_dir), table)
    return table.read()


def busy_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's busiest hour of the day and its headroom below the overload threshold."""
    return kpis.find_busy_hours(_load_readings(spark, data_dir))


def network_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly alert metrics by operator and radio, with subtotals and totals."""
    return kpis.compute_network_totals(_load_readings(spark, data_dir))


def worst_towers_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequently alerting towers in each area."""
    return kpis.rank_worst_towers(_load_readings(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate current and candidate alert thresholds against the fault label."""
    return kpis.sweep_alert_thresholds(_load_readings(spark, data_dir))


def tower_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each tower enters an alert state and its time to recovery."""
    return timelines.compute_recovery_times(_load_readings(spark, data_dir))


def alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize state transitions, showing which alert types clear and which change to another type."""
    return timelines.compute_status_transitions(_load_readings(spark, data_dir))


def signal_baseline_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose signal is far below the tower's trailing one-hour baseline."""
    return timelines.detect_baseline_drops(_load_readings(spark, data_dir))


def signal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towers with steadily declining signal and project when it will reach the alert threshold."""
    return timelines.detect_declining_signal(_load_readings(spark, data_dir))


def affected_towers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct alerting towers per hour and day from stored hourly sketches."""
    sketch_table = Replay(spark, data_dir).table("sketches")
    store_tower_sketches(_load_readings(spark, data_dir), sketch_table)
    return sketches.estimate_affected_towers(sketch_table.read())


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per operator, radio and hour."""
    return sketches.estimate_latency_quantiles(_load_readings(spark, data_dir))


def noisy_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the towers and areas that are heavy hitters in the alert feed."""
    return sketches.find_alert_heavy_hitters(_load_readings(spark, data_dir))


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tower_readings")
