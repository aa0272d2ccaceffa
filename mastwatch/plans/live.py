"""Streaming stages replayed over the archived raw feed. All windows close and, unless noted, no rows are late."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, unix_micros

from mastwatch import schemas
from mastwatch.analytics.messages import decode_messages, valid_events
from mastwatch.analytics.outages import LIVE_WATERMARK_DELAY
from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import HOUR, period_number, add_interval
from mastwatch.functions.values import sum_or_zero
from mastwatch.jobs.dashboard import read_panel
from mastwatch.jobs.repair import (
    open_alert_archive,
    archive_alerts,
    repair_missing_weather,
)
from mastwatch.operators.columns import union_by_name
from mastwatch.plans.replay import Replay, files_per_batch
from mastwatch.sources.archive import read_table, table_path
from mastwatch.sources.external import (
    CREATED_ON,
    ENRICHED_TABLE,
    REALTIME_TABLE,
    serving_table,
)
from mastwatch.sources.feeds import FolderFeed, open_feed
from mastwatch.sources.progress import MicroBatchId
from mastwatch.sources.weather import RecordedWeather, WeatherSource
from mastwatch.streaming.chain import LivePipeline, LiveOutputs
from mastwatch.streaming.clock import start_final_run
from mastwatch.streaming.detection import REGIONAL, TOWER, start_detection
from mastwatch.streaming.direct import DirectServing
from mastwatch.streaming.enrichment import start_enrichment
from mastwatch.streaming.landing import start_landing
from mastwatch.streaming.runner import kept
from mastwatch.streaming.serving import start_enriched_table, start_realtime_table
from mastwatch.streaming.validation import start_validation

_METADATA_COLUMNS = ("alert_id", "received_at", "created_at", CREATED_ON)
_UNBOUNDED_CLOCK_SKEW = timedelta(days=10_000 * 366)


def quality_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its route and parsed fields, read from the valid-event and dead-letter feeds."""
    run = _create_batched_replay(spark, data_dir)
    valid_feed = run.feed("valid_events")
    dead_letter_feed = run.feed("dead_letters")
    start_validation(
        run.stream("tower_messages"), valid_feed, dead_letter_feed, run.options()
    ).awaitTermination()
    valid_df = valid_feed.read(spark, schemas.VALID_EVENT).withColumn(
        "route", lit("valid")
    )
    rejected_df = decode_messages(
        dead_letter_feed.read(spark, schemas.DEAD_LETTER), keep=["route"]
    )
    return union_by_name(valid_df, rejected_df).select(
        "message_id", "route", *schemas.EVENT.names
    )


def tower_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tower alerts published by the detection stage."""
    alerts = _detect(_create_batched_replay(spark, data_dir), TOWER).read(
        spark, schemas.ALERT
    )
    return alerts.select("message_id", *schemas.TOWER_ALERT.names)


def regional_outages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional outages published by the detection stage as their windows close."""
    return _detect(_create_batched_replay(spark, data_dir), REGIONAL).read(
        spark, schemas.OUTAGE_ALERT
    )


def regional_outages_live(
    spark: SparkSession,
    data_dir: str,
    lateness: timedelta = LIVE_WATERMARK_DELAY,
    batch_length: timedelta = RULES.window,
    batch_offset: timedelta = timedelta(seconds=15),
) -> DataFrame:
    """Replay the feed in micro-batches and return the published outages and counts of dropped late messages."""
    run = Replay(spark, data_dir)
    alert_feed = run.feed("alerts")
    non_outages = run.table("closed")
    late_counts = run.table("late")
    options = run.options()
    input_feed = FolderFeed(run.path("inbox"), "parquet")

    def route_closed_windows(windows: DataFrame, batch_id: MicroBatchId) -> None:
        with kept(windows):
            if windows.count():
                alert_feed.publish(
                    windows.filter(col("affected_towers") >= RULES.outage_towers),
                    batch_id,
                )
                non_outages.append(
                    windows.filter(col("affected_towers") < RULES.outage_towers),
                    batch_id,
                )

    # Emit every closed window so it can be reported with its dropped-row count, and disable the clock skew check.
    rules = Rules(outage_towers=0, clock_tolerance=_UNBOUNDED_CLOCK_SKEW)
    events = valid_events(input_feed.messages(spark, options))
    start_query = partial(
        start_detection,
        events,
        route_closed_windows,
        levels=[REGIONAL],
        lateness=lateness,
        late_counts=late_counts,
        rules=rules,
    )
    non_outages.create(schemas.ALERT)
    batch_key = period_number(add_interval("received_at", -batch_offset), batch_length)
    options = run.deliver_in_turn("tower_messages", batch_key, input_feed, start_query)
    start_final_run(spark, options, partial(start_query, options)).awaitTermination()

    affected_towers = sum_or_zero("affected_towers")
    return (
        union_by_name(
            alert_feed.read(spark, schemas.ALERT),
            non_outages.read(),
            late_counts.read(),
        )
        .groupBy(
            "area",
            "operator",
            "window_start",
            add_interval("window_start", RULES.window).alias("window_end"),
        )
        .agg(
            (affected_towers >= RULES.outage_towers).alias("published"),
            affected_towers.alias("affected_towers"),
            *(F.max(name).alias(name) for name in ("avg_signal", "avg_drop_rate")),
            sum_or_zero("dropped").alias("dropped"),
        )
        .filter("published OR dropped > 0")
    )


def alert_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full alert feed, with tower alerts and regional outages in a single schema."""
    alerts = _detect(_create_batched_replay(spark, data_dir), TOWER, REGIONAL).read(
        spark, schemas.ALERT
    )
    return alerts.drop(*schemas.ENVELOPE.names)


def weather_enrichment_stream(
    spark: SparkSession, data_dir: str, weather: WeatherSource | None = None
) -> DataFrame:
    """Enrich tower alerts that have coordinates with weather and a conclusion, using archived responses by default."""
    enriched = _enrich(_create_batched_replay(spark, data_dir), weather).read(
        spark, schemas.ENRICHED_ALERT
    )
    return enriched.select(
        "message_id", *schemas.TOWER_ALERT.names, "weather.*", "conclusion"
    )


def event_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid events to the event table and return its contents."""
    run = _create_batched_replay(spark, data_dir)
    table = run.dated_table("event_table")
    events = valid_events(run.stream("tower_messages"))
    start_landing(
        events, table, run.table("quarantine"), run.options()
    ).awaitTermination()
    return table.read().select(*schemas.EVENT.names)


def realtime_alerts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the real-time alerts serving table, populated from the combined alert feed."""
    run = _create_batched_replay(spark, data_dir)
    table = serving_table(spark, run.folder, REALTIME_TABLE)
    options = run.options("serving")
    alerts = _detect(run, TOWER, REGIONAL).stream(spark, schemas.ALERT, options)
    start_realtime_table(alerts, table, options).awaitTermination()
    return table.read().drop(
        *_METADATA_COLUMNS, "message_id", "window_start", "affected_towers"
    )


def direct_alert_serving_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the real-time alerts serving table, populated directly from the raw feed. Logs the latency."""
    run = _create_batched_replay(spark, data_dir)
    table = serving_table(spark, run.folder, REALTIME_TABLE)
    job = DirectServing(
        run.stream("tower_messages"),
        table,
        run.feed("dead_letters"),
        run.options(),
        lateness=None,
    )
    job.run(end_of_input=True)
    return table.read().drop(*_METADATA_COLUMNS)


def enriched_alerts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather-enriched alerts serving table, excluding quarantined rows."""
    run = _create_batched_replay(spark, data_dir)
    table = serving_table(spark, run.folder, ENRICHED_TABLE)
    options = run.options("serving")
    enriched = _enrich(run).stream(spark, schemas.ENRICHED_ALERT, options)
    start_enriched_table(
        enriched, table, run.table("quarantine"), options
    ).awaitTermination()
    return table.read().drop(*_METADATA_COLUMNS, "message_id")


def enriched_alerts_repair(
    spark: SparkSession, data_dir: str, within: timedelta = HOUR
) -> DataFrame:
    """Backfill missing weather in archived alerts from the nearest response, by default within one hour."""
    run = _create_batched_replay(spark, data_dir)
    archive = open_alert_archive(spark, run.path("alert_archive"))
    archive_alerts(_enrich(run).read(spark, schemas.ENRICHED_ALERT), archive)
    repair_missing_weather(
        archive, read_table(spark, data_dir, "weather_responses"), within
    )
    result_columns = ("weather_impact", "conclusion", "repair_status", "response_id")
    return archive.read().select(
        "message_id",
        "tower_id",
        "alert_type",
        *schemas.WEATHER_VALUES.names,
        *result_columns,
    )


def serving_alert_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate both serving tables from the feed and return the dashboard's map panel."""
    run = _create_batched_replay(spark, data_dir)
    outputs = replace(
        LiveOutputs.under(spark, run.path("outputs")), alerts=_detect(run, TOWER)
    )
    raw_feed = open_feed(table_path(data_dir, "tower_messages"))
    pipeline = LivePipeline(
        spark, raw_feed, _recorded_weather(run), outputs, run.options()
    )
    pipeline.run(["enrichment", "realtime_table", "enriched_table"])
    return read_panel(spark, run.path("outputs"), "map")


def live_chain_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop all stages halfway through the feed, restart them, and return the row count of each output."""
    run = _create_batched_replay(spark, data_dir)
    messages = read_table(spark, data_dir, "tower_messages")
    arrival_micros = unix_micros("received_at")
    is_before_restart = arrival_micros < lit(
        messages.agg(avg(arrival_micros)).first()[0]
    )
    input_feed = FolderFeed(run.path("inbox"), "parquet")
    outputs = LiveOutputs.under(spark, run.path("outputs"))
    pipeline = LivePipeline(
        spark, input_feed, _recorded_weather(run), outputs, run.options(), lateness=None
    )
    input_feed.publish(messages.filter(is_before_restart), MicroBatchId("archive", 0))
    pipeline.run()
    input_feed.publish(messages.filter(~is_before_restart), MicroBatchId("archive", 1))
    pipeline.run(end_of_input=True)
    return pipeline.row_counts()


def _create_batched_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(spark, data_dir, files_per_batch(spark, data_dir, "tower_messages"))


def _detect(run: Replay, *levels: str) -> FolderFeed:
    alert_feed = run.feed("alerts")
    options = run.options("detection")
    events = valid_events(run.stream("tower_messages"))
    start_query = partial(
        start_detection, events, alert_feed.publish, options, levels, None
    )
    start_final_run(run.spark, options, start_query).awaitTermination()
    return alert_feed


def _enrich(run: Replay, weather: WeatherSource | None = None) -> FolderFeed:
    enriched_feed = run.feed("enriched")
    options = run.options("enrichment")
    alerts = _detect(run, TOWER).stream(run.spark, schemas.ALERT, options)
    start_enrichment(
        alerts, weather or _recorded_weather(run), enriched_feed, options
    ).awaitTermination()
    return enriched_feed


def _recorded_weather(run: Replay) -> RecordedWeather:
    return RecordedWeather(table_path(run.data_dir, "weather_responses"))
