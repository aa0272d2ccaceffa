"""Stateful monitors replayed over the archive. Each returns its output table once all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.plans.replay import Replay
from mastwatch.streaming import boards
from mastwatch.streaming.clock import start_final_run
from mastwatch.streaming.dedup import (
    EVENT_HOUR,
    start_resend_dedup,
    unique_readings_table,
)
from mastwatch.streaming.episodes import start_alert_episodes
from mastwatch.streaming.silences import RESUMED_DAY, silence_board, start_silence_watch
from mastwatch.streaming.storms import start_storm_alerts, storm_board
from mastwatch.streaming.throttle import start_throttle


def feed_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed's volume, sender count and valid message count per minute."""
    run = Replay(spark, data_dir)
    sink = boards.minute_board(spark, run.path("minutes"))
    boards.start_feed_throughput(
        run.stream("tower_messages"), sink, run.options()
    ).awaitTermination()
    return sink.read()


def tower_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's latest reading and the time of its last alert."""
    run = Replay(spark, data_dir)
    sink = boards.tower_board(spark, run.path("status"))
    boards.start_tower_status(
        run.stream("tower_readings"), sink, run.options()
    ).awaitTermination()
    return sink.read()


def weather_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's latest weather observation and its impact level."""
    run = Replay(spark, data_dir)
    sink = boards.tower_board(spark, run.path("weather"))
    boards.start_latest_weather(
        run.stream("weather_observations"), sink, run.options()
    ).awaitTermination()
    return sink.read()


def sliding_alert_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's alert rate over 30-minute windows that slide every 10 minutes."""
    run = Replay(spark, data_dir)
    sink = boards.area_window_board(spark, run.path("rates"))
    boards.start_alert_rates(
        run.stream("tower_readings"), sink, run.options()
    ).awaitTermination()
    return sink.read()


def regional_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional risk index after applying all registry updates."""
    run = Replay(spark, data_dir)
    sink = boards.area_board(spark, run.path("risk"))
    boards.start_regional_risk(
        run.stream("cell_registry"), sink, run.options()
    ).awaitTermination()
    return sink.read()


def resend_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, removing both redeliveries and resends."""
    run = Replay(spark, data_dir)
    sink = unique_readings_table(spark, run.path("readings"))
    start_resend_dedup(
        run.stream("tower_readings"), sink, run.options(), backfill=True
    ).awaitTermination()
    return sink.read().drop(EVENT_HOUR)


def alert_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each tower's alerts into episodes."""
    run = Replay(spark, data_dir)
    sink = run.table("episodes")
    readings = run.stream("tower_readings")
    options = run.options()
    start_final_run(
        spark, options, lambda: start_alert_episodes(readings, sink, options, None)
    ).awaitTermination()
    return sink.read()


def alert_throttle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts to at most one notification every 30 minutes per tower and alert type."""
    run = Replay(spark, data_dir)
    sink = run.table("notifications")
    start_throttle(run.stream("tower_readings"), sink, run.options()).awaitTermination()
    return sink.read()


def silent_towers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's reporting gaps longer than 15 minutes."""
    run = Replay(spark, data_dir)
    sink = silence_board(spark, run.path("silences"))
    start_silence_watch(
        run.stream("tower_readings"), sink, run.options()
    ).awaitTermination()
    return sink.read().drop(RESUMED_DAY)


def storm_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each severe weather observation to the tower's alerts in the following hour."""
    run = Replay(spark, data_dir)
    sink = storm_board(spark, run.path("storms"))
    observations = run.stream("weather_observations")
    readings = run.stream("tower_readings")
    start_storm_alerts(observations, readings, sink, run.options()).awaitTermination()
    return sink.read()
