"""Sessionize each tower's repeated alerts into episodes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, session_window, when
from pyspark.sql.streaming import StreamingQuery

from mastwatch.analytics.readings import filter_valid_readings
from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import add_interval
from mastwatch.sources.progress import StreamOptions
from mastwatch.sources.tables import Table
from mastwatch.streaming.clock import (
    WATERMARK_COLUMN,
    build_watermark_arrivals,
    format_interval,
    start_with_late_counts,
    with_watermark_column,
)


def start_alert_episodes(
    readings: DataFrame,
    output: Table,
    options: StreamOptions,
    lateness: timedelta | None = None,
    gap: timedelta = timedelta(minutes=15),
    rules: Rules = RULES,
) -> StreamingQuery:
    """Append an episode once more than ``gap`` plus ``lateness`` has passed since its last alert.

    Until then, a delayed alert can still extend the episode or merge it with the next one. Alerts arriving after
    that are counted as late, per tower. If ``lateness`` is None, episodes stay open until ``clock.start_final_run``.
    """
    valid_readings = filter_valid_readings(readings, "tower_id", rules=rules)
    episodes = (
        with_watermark_column(
            valid_readings, rules.is_alerting(), lateness, options, rules
        )
        .groupBy("tower_id", session_window(WATERMARK_COLUMN, format_interval(gap)))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("alerts"),
            F.min("signal_strength").alias("min_signal"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
        .drop("session_window")
    )
    output.create(episodes.schema)
    arrivals = build_watermark_arrivals(
        valid_readings,
        ["tower_id"],
        when(rules.is_alerting(), add_interval("event_time", gap)),
        rules,
    )
    return start_with_late_counts(episodes, arrivals, lateness, options, output.append)
