"""Data quality reports for the feed: rejected messages, schema drift, ingest lag, clock faults and stuck sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.analytics import delivery, messages, timelines
from mastwatch.sources.archive import read_table


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by validation rule, operator and hour."""
    return messages.count_dead_letter_reasons(
        read_table(spark, data_dir, "tower_messages")
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the raw feed, with their JSON types and first-seen times."""
    return messages.profile_payload_fields(
        read_table(spark, data_dir, "tower_messages")
    )


def late_readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that would be dropped under each allowed-lateness setting."""
    return delivery.audit_late_readings(read_table(spark, data_dir, "tower_readings"))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ingest lag percentiles per operator and hour."""
    return delivery.compute_lag_percentiles(
        read_table(spark, data_dir, "tower_readings")
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect towers that repeatedly report identical measurements."""
    return timelines.stuck_sensors(read_table(spark, data_dir, "tower_readings"))


def tower_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect towers whose clock was reset, or runs ahead or behind."""
    return delivery.detect_clock_faults(read_table(spark, data_dir, "tower_readings"))


def firmware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rejected messages, alerts and latency per firmware version in the raw feed."""
    return messages.compute_firmware_quality(
        read_table(spark, data_dir, "tower_messages")
    )
