"""Filtering and deduplication of readings, shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from mastwatch.functions.rules import RULES, Rules
from mastwatch.operators.columns import nullify_non_finite, filter_not_null
from mastwatch.operators.skew import hot_key_condition


def filter_valid_readings(
    readings: DataFrame, *required_columns: str, rules: Rules = RULES
) -> DataFrame:
    """Return valid readings with non-null ``required_columns``, replacing non-finite values with null."""
    return nullify_non_finite(
        filter_not_null(readings, *required_columns).filter(rules.is_valid())
    )


def filter_alerting_readings(
    readings: DataFrame, *required_columns: str, rules: Rules = RULES
) -> DataFrame:
    """Return valid readings that trigger a tower alert, with ``alert_type`` added."""
    alerting = filter_valid_readings(
        readings.filter(rules.is_alerting()), *required_columns, rules=rules
    )
    return alerting.withColumn("alert_type", rules.alert_type(otherwise="DEGRADED"))


def filter_degraded_readings(
    readings: DataFrame, *required_columns: str, rules: Rules = RULES
) -> DataFrame:
    """Return valid readings that count towards a regional outage, with ``window_start`` added."""
    degraded = filter_valid_readings(
        readings.filter(rules.is_degraded()),
        "event_time",
        *required_columns,
        rules=rules,
    )
    return degraded.withColumn("window_start", rules.window_start())


def deduplicate_readings(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``reading_id`` and the given columns, dropping duplicates caused by redelivery.

    Duplicates are identical in every column, so a hash aggregate over just the selected columns is enough.
    """
    return readings.select("reading_id", *columns).distinct()


def build_hot_tower_filter(*tables: DataFrame) -> Column:
    """Build a predicate matching hot towers: those with too many rows in ``tables`` for a single task."""
    return hot_key_condition(["tower_id"], *tables)
