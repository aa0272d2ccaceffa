"""The second streaming stage: detects tower alerts and regional outages and publishes both to one alert feed."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from mastwatch import schemas
from mastwatch.analytics.messages import with_event_time
from mastwatch.analytics.outages import (
    LIVE_WATERMARK_DELAY,
    outage_aggs,
    tower_window_aggs,
)
from mastwatch.analytics.readings import filter_alerting_readings, filter_valid_readings
from mastwatch.functions.rules import OUTAGE_ALERT_TYPE, RULES, Rules
from mastwatch.functions.times import add_interval
from mastwatch.operators.columns import (
    conform_to_schema,
    share_via_shuffle,
    union_by_name,
)
from mastwatch.sources.progress import MicroBatchId, StreamOptions
from mastwatch.sources.tables import Table
from mastwatch.streaming.clock import (
    WATERMARK_COLUMN,
    build_watermark_arrivals,
    format_interval,
    start_with_late_counts,
    with_watermark_column,
)
from mastwatch.streaming.runner import start

TOWER, REGIONAL = ALERT_LEVELS = ("TOWER", "REGIONAL")

_WINDOW_KEYS = ("area", "operator", "window_start")
_TIMING_COLUMNS = ("message_id", "received_at", "event_time")


def tower_alerts(events: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return one alert record per valid event that breaches an alert threshold. This transform is stateless."""
    alerts = filter_alerting_readings(events, rules=rules).withColumn(
        "alert_level", lit(TOWER)
    )
    return conform_to_schema(alerts, schemas.ALERT)


def regional_outages(
    windowed: DataFrame,
    lateness: timedelta | None,
    options: StreamOptions,
    rules: Rules = RULES,
) -> DataFrame:
    """Return one alert record per area, operator and closed window in which enough towers were degraded.

    Expects valid events with ``event_time`` and ``window_start``. Streaming does not support distinct counts, so
    this uses two chained aggregations: the first keeps one state row per tower and open window, and the second
    counts those rows when the window closes.
    """
    outages = (
        with_watermark_column(windowed, rules.is_degraded(), lateness, options, rules)
        .groupBy(
            window(WATERMARK_COLUMN, format_interval(rules.window)),
            *_WINDOW_KEYS,
            "tower_id",
        )
        .agg(*tower_window_aggs())
        .groupBy("window", *_WINDOW_KEYS)
        .agg(*outage_aggs())
        .filter(col("affected_towers") >= rules.outage_towers)
        .withColumn("window_end", add_interval("window_start", rules.window))
        .withColumns(
            {"alert_level": lit(REGIONAL), "alert_type": lit(OUTAGE_ALERT_TYPE)}
        )
    )
    return conform_to_schema(outages, schemas.ALERT)


def start_detection(
    events: DataFrame,
    publish: Callable[[DataFrame, MicroBatchId], None],
    options: StreamOptions,
    levels: Collection[str] = ALERT_LEVELS,
    lateness: timedelta | None = LIVE_WATERMARK_DELAY,
    late_counts: Table | None = None,
    rules: Rules = RULES,
) -> StreamingQuery:
    """Publish tower alerts immediately, and each outage ``lateness`` after its window ends.

    Degraded events whose window has already closed are dropped from outage detection and counted per window in
    ``late_counts``. If ``lateness`` is None, no event is dropped and windows stay open until
    ``clock.start_final_run``.
    """
    if not levels or not set(levels) <= set(ALERT_LEVELS):
        raise ValueError(f"levels must be taken from {ALERT_LEVELS}, not {levels!r}")
    if REGIONAL not in levels:
        return start(tower_alerts(events, rules), options, publish)
    windowed = _assign_windows(events, rules)
    if lateness is not None:
        windowed = share_via_shuffle(_project_for_detection(windowed, rules))
    elif TOWER in levels:
        windowed = share_via_shuffle(
            _project_for_detection(windowed.filter(rules.is_alerting()), rules)
        )
    alerts = regional_outages(windowed, lateness, options, rules)
    if TOWER in levels:
        alerts = union_by_name(
            alerts, tower_alerts(windowed.drop("window_start"), rules)
        )
    window_end = when(rules.is_degraded(), add_interval("window_start", rules.window))
    arrivals = build_watermark_arrivals(windowed, _WINDOW_KEYS, window_end, rules)
    return start_with_late_counts(
        alerts, arrivals, lateness, options, publish, late_counts=late_counts
    )


def _assign_windows(events: DataFrame, rules: Rules) -> DataFrame:
    return filter_valid_readings(with_event_time(events), rules=rules).withColumn(
        "window_start", rules.window_start()
    )


def _project_for_detection(windowed: DataFrame, rules: Rules) -> DataFrame:
    """Select the columns detection needs. Healthy events only advance the watermark, so their details are nulled."""
    detail_columns = [
        name
        for name in windowed.columns
        if name in schemas.ALERT.names and name not in _TIMING_COLUMNS
    ]
    alert_details = when(rules.is_alerting(), struct(*detail_columns))
    return windowed.select(*_TIMING_COLUMNS, alert_details.alias("details")).select(
        *_TIMING_COLUMNS, "details.*"
    )
