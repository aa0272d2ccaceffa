"""Correlate the weather and reading streams to find alerts that follow severe weather.

Both streams are filtered to the few relevant rows and stored in a single table, so either can run
arbitrarily far ahead of the other. A stream-stream join would pair every storm of a tower with every one
of its alerts; instead, the two are unioned, sorted by time and aggregated over a trailing window.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, when
from pyspark.sql.streaming import StreamingQuery

from mastwatch.analytics.readings import (
    filter_alerting_readings,
    build_hot_tower_filter,
)
from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import HOUR, period_number, add_interval
from mastwatch.functions.weather import weather_impact
from mastwatch.operators.columns import (
    filter_not_null,
    union_by_name,
    collect_distinct_values,
)
from mastwatch.operators.ordered import minimum, total, with_trailing_aggregates
from mastwatch.schemas import BIGINT, DOUBLE, TIMESTAMP, build_schema
from mastwatch.sources.progress import MicroBatchId, StreamOptions
from mastwatch.sources.tables import KeyedTable, Table
from mastwatch.streaming.runner import kept, start

STORM_ROW_SCHEMA = build_schema(
    observation_id=BIGINT,
    tower_id=BIGINT,
    fetched_at=TIMESTAMP,
    alerts=BIGINT,
    first_alert_at=TIMESTAMP,
    min_signal=DOUBLE,
)


def storm_board(spark: SparkSession, path: str) -> KeyedTable:
    """Return the storms table, which has one row per severe weather observation."""
    return KeyedTable(spark, path, ["observation_id"])


def start_storm_alerts(
    observations: DataFrame,
    readings: DataFrame,
    storm_table: KeyedTable,
    options: StreamOptions,
    alert_window: timedelta = HOUR,
    rules: Rules = RULES,
) -> StreamingQuery:
    """Upsert aggregates of the tower's alerts in the ``alert_window`` following each high-impact observation."""
    storms = filter_not_null(observations, "tower_id").filter(
        weather_impact() == "HIGH"
    )
    alerts = filter_alerting_readings(readings, "tower_id", "event_time", rules=rules)
    stream = union_by_name(
        storms.select("tower_id", col("fetched_at").alias("time"), "observation_id"),
        alerts.select(
            "tower_id", col("event_time").alias("time"), "reading_id", "signal_strength"
        ),
    ).withColumn("period", period_number("time", alert_window))
    event_log = Table(
        readings.sparkSession, f"{options.checkpoint}/evidence", partition_by="period"
    )

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        with kept(batch_df):
            event_log.append(event_log.rebalanced(batch_df), batch_id)
            # A new row affects storms in its own period and the previous one; their alerts can extend into the next.
            periods = {
                period + offset
                for period in collect_distinct_values(batch_df, "period")
                for offset in (-1, 0, 1)
            }
            with kept(
                _filter_to_affected_periods(
                    event_log.read(partitions=periods), batch_df, -1, 1
                )
            ) as candidates:
                affected_storms = _filter_to_affected_periods(
                    filter_not_null(candidates, "observation_id"), batch_df, -1, 0
                )
                storm_stats = _count_post_storm_alerts(
                    affected_storms,
                    filter_not_null(candidates, "reading_id"),
                    alert_window,
                    build_hot_tower_filter(candidates),
                )
                storm_table.upsert(storm_stats, batch_id)

    event_log.create(stream.schema)
    storm_table.create(STORM_ROW_SCHEMA)
    return start(stream, options, process_batch)


def _filter_to_affected_periods(
    df: DataFrame, batch_df: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    periods = explode(
        sequence(col("period") + start_offset, col("period") + end_offset)
    ).alias("period")
    return df.join(
        batch_df.select("tower_id", periods).distinct(),
        ["tower_id", "period"],
        "left_semi",
    )


def _count_post_storm_alerts(
    storms: DataFrame, alerts: DataFrame, alert_window: timedelta, hot: Column
) -> DataFrame:
    window_ends = storms.select(
        "observation_id",
        "tower_id",
        col("time").alias("fetched_at"),
        add_interval("time", alert_window).alias("time"),
    )
    distinct_alerts = alerts.select(
        "reading_id", "tower_id", "time", "signal_strength"
    ).distinct()
    is_alert = col("reading_id").isNotNull()
    aggregates = {
        "alerts": total(is_alert.cast("bigint")),
        "first_alert_at": minimum(when(is_alert, col("time"))),
        "min_signal": minimum("signal_strength"),
    }
    aggregated = with_trailing_aggregates(
        union_by_name(window_ends, distinct_alerts),
        ["tower_id"],
        "time",
        alert_window,
        aggregates,
        hot,
    )
    return (
        filter_not_null(aggregated, "observation_id")
        .select(*STORM_ROW_SCHEMA.names)
        .fillna({"alerts": 0})
    )
