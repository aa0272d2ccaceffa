"""Jobs that build history tables from readings. A rerun overwrites only the data it recomputes."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mastwatch.analytics.kpis import compute_tower_daily_kpis
from mastwatch.analytics.outages import build_outage_history
from mastwatch.analytics.readings import filter_valid_readings
from mastwatch.analytics.sketches import build_hourly_tower_sketches
from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import DAY, utc_date
from mastwatch.operators.columns import union_by_name
from mastwatch.sources.storage import materialize
from mastwatch.sources.tables import EVENT_DATE, Table


def backfill_outages(
    readings_df: DataFrame, history_table: Table, rules: Rules = RULES
) -> None:
    """Recompute outages for every window with valid rows in ``readings_df``, leaving other windows unchanged."""
    outages_df = build_outage_history(readings_df, rules=rules).withColumn(
        EVENT_DATE, utc_date("window_start")
    )
    if not history_table.exists():
        history_table.replace(outages_df.hint("rebalance", EVENT_DATE))
        return
    valid_df = filter_valid_readings(readings_df, "event_time", rules=rules)
    affected_windows_df = materialize(valid_df.select(rules.window_start()).distinct())
    affected_dates = [
        day
        for (day,) in affected_windows_df.select(utc_date("window_start"))
        .distinct()
        .collect()
    ]
    unchanged_df = history_table.read(partitions=affected_dates).join(
        affected_windows_df, "window_start", "left_anti"
    )
    history_table.replace_partitions(
        union_by_name(outages_df, unchanged_df).hint("rebalance", EVENT_DATE),
        affected_dates,
    )


def update_daily_kpis(
    readings_df: DataFrame,
    kpi_table: Table,
    dates: Collection[date] = (),
    rules: Rules = RULES,
) -> None:
    """Overwrite the daily tower KPI partitions for ``dates``, defaulting to every date that has readings."""
    if dates:
        first_day_start, last_day_start = (
            datetime.combine(day, time(), timezone.utc)
            for day in (min(dates), max(dates))
        )
        in_range = (col("event_time") >= first_day_start) & (
            col("event_time") < last_day_start + DAY
        )
        readings_df = readings_df.filter(
            in_range & utc_date("event_time").isin(list(dates))
        )
    kpi_table.replace_partitions(
        compute_tower_daily_kpis(readings_df, rules).hint("rebalance", EVENT_DATE),
        dates,
    )


def store_tower_sketches(
    readings_df: DataFrame, sketch_table: Table, rules: Rules = RULES
) -> None:
    """Append hourly sketches of the alerting towers. Reprocessing the same readings does not change the estimates."""
    sketch_table.append(build_hourly_tower_sketches(readings_df, rules))
