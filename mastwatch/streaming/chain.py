"""The full streaming pipeline, with stages connected through durable outputs.

    raw feed -> validation -> valid events -> detection -> alerts -> enrichment -> enriched -> table
                    |              |                          |
               dead letters   event table               realtime table

Each stage is a separate query with its own checkpoint, so it can lag, fail or be rerun independently.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from mastwatch import schemas
from mastwatch.analytics.messages import decode_messages, with_event_time
from mastwatch.analytics.outages import LIVE_WATERMARK_DELAY
from mastwatch.functions.rules import RULES, Rules
from mastwatch.operators.columns import union_by_name
from mastwatch.sources.external import (
    ENRICHED_TABLE,
    REALTIME_TABLE,
    EventStore,
    ServingStore,
    serving_table,
)
from mastwatch.sources.feeds import FILE_COLUMN, Feed, open_feed
from mastwatch.sources.progress import StreamOptions
from mastwatch.sources.tables import Table, dated_table
from mastwatch.sources.weather import WeatherSource
from mastwatch.streaming.clock import start_final_run
from mastwatch.streaming.detection import ALERT_LEVELS, REGIONAL, TOWER, start_detection
from mastwatch.streaming.enrichment import start_enrichment
from mastwatch.streaming.landing import start_landing
from mastwatch.streaming.runner import await_queries
from mastwatch.streaming.serving import start_enriched_table, start_realtime_table
from mastwatch.streaming.validation import start_validation

# Stages in the same tier depend only on earlier tiers and run concurrently.
STAGE_TIERS = (
    ("validation",),
    ("landing", "detection"),
    ("enrichment", "realtime_table"),
    ("enriched_table",),
)
STAGES = tuple(stage for tier in STAGE_TIERS for stage in tier)


@dataclass(frozen=True)
class LiveOutputs:
    """The feeds and tables written by the streaming stages."""

    valid_events: Feed
    dead_letters: Feed
    alerts: Feed
    enriched: Feed
    event_table: EventStore
    realtime_table: ServingStore
    enriched_table: ServingStore
    late_counts: Table
    quarantined_events: Table
    quarantined_alerts: Table

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        base_dir: str,
        feeds_uri: str | None = None,
        serving: str | None = None,
    ) -> LiveOutputs:
        """Build outputs under ``base_dir``. Feeds may instead use ``kafka://servers``, and serving tables ``jdbc:``."""
        return cls(
            valid_events=open_feed(f"{feeds_uri or base_dir}/valid_events"),
            dead_letters=open_feed(f"{feeds_uri or base_dir}/dead_letters"),
            alerts=open_feed(f"{feeds_uri or base_dir}/alerts"),
            enriched=open_feed(f"{feeds_uri or base_dir}/enriched"),
            event_table=dated_table(spark, f"{base_dir}/event_table"),
            realtime_table=serving_table(spark, serving or base_dir, REALTIME_TABLE),
            enriched_table=serving_table(spark, serving or base_dir, ENRICHED_TABLE),
            late_counts=Table(spark, f"{base_dir}/late_counts"),
            quarantined_events=Table(spark, f"{base_dir}/quarantined_events"),
            quarantined_alerts=Table(spark, f"{base_dir}/quarantined_alerts"),
        )


@dataclass(frozen=True)
class LivePipeline:
    """Runs the streaming stages from a raw feed to their outputs."""

    spark: SparkSession
    raw: Feed
    weather: WeatherSource
    outputs: LiveOutputs
    options: StreamOptions
    lateness: timedelta | None = LIVE_WATERMARK_DELAY
    rules: Rules = RULES

    def run(self, stages: Collection[str] = STAGES, end_of_input: bool = False) -> None:
        """Run the stages until stopped or, if no trigger interval is set, until all available input is processed.

        ``end_of_input`` signals that no more data will arrive, which closes any open outage windows.
        """
        unknown_stages = set(stages) - set(STAGES)
        if unknown_stages:
            raise ValueError(
                f"unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
            )
        tiers = [
            selected
            for tier in STAGE_TIERS
            if (selected := [stage for stage in tier if stage in stages])
        ]
        active_queries: list[StreamingQuery] = []
        try:
            for tier in tiers:
                # Only the first tier may skip existing data; downstream tiers must consume all of its output.
                options = (
                    self.options
                    if tier is tiers[0]
                    else replace(self.options, first_position="earliest")
                )
                for stage in tier:
                    start_stage = partial(self.start, stage, options.stage(stage))
                    is_final_run = end_of_input and stage == "detection"
                    active_queries.append(
                        start_final_run(self.spark, options.stage(stage), start_stage)
                        if is_final_run
                        else start_stage()
                    )
                if not self.options.interval:
                    await_queries(active_queries)
                    active_queries.clear()
            await_queries(active_queries)
        finally:
            for query in active_queries:
                query.stop()

    def start(self, stage: str, options: StreamOptions) -> StreamingQuery:
        """Start a single stage, reading from the durable output of its upstream stage."""
        spark, outputs = self.spark, self.outputs
        match stage:
            case "validation":
                messages = self.raw.messages(spark, options)
                return start_validation(
                    messages,
                    outputs.valid_events,
                    outputs.dead_letters,
                    options,
                    self.rules,
                )
            case "landing":
                events = outputs.valid_events.stream(
                    spark, schemas.VALID_EVENT, options
                )
                return start_landing(
                    events, outputs.event_table, outputs.quarantined_events, options
                )
            case "detection":
                events = outputs.valid_events.stream(
                    spark, schemas.VALID_EVENT, options
                )
                return start_detection(
                    events,
                    outputs.alerts.publish,
                    options,
                    ALERT_LEVELS,
                    self.lateness,
                    outputs.late_counts,
                    self.rules,
                )
            case "enrichment":
                alerts = outputs.alerts.stream(spark, schemas.ALERT, options)
                return start_enrichment(alerts, self.weather, outputs.enriched, options)
            case "realtime_table":
                alerts = outputs.alerts.stream(spark, schemas.ALERT, options)
                return start_realtime_table(alerts, outputs.realtime_table, options)
            case "enriched_table":
                enriched = outputs.enriched.stream(
                    spark, schemas.ENRICHED_ALERT, options
                )
                return start_enriched_table(
                    enriched,
                    outputs.enriched_table,
                    outputs.quarantined_alerts,
                    options,
                )
        raise ValueError(f"unknown stage {stage!r}; choose from {STAGES}")

    def row_counts(self) -> DataFrame:
        """Return the row count of each main output, for reconciliation across stages."""
        spark = self.spark
        outputs = self.outputs
        row_count = count("*")
        alert_level = col("alert_level")
        counts = [
            outputs.valid_events.read(spark, schemas.VALID_EVENT).agg(
                row_count.alias("valid_events")
            ),
            outputs.dead_letters.read(spark, schemas.DEAD_LETTER).agg(
                row_count.alias("dead_letter")
            ),
            outputs.event_table.read().agg(row_count.alias("event_table")),
            outputs.alerts.read(spark, schemas.ALERT).agg(
                count_if(alert_level == TOWER).alias("tower_alerts"),
                count_if(alert_level == REGIONAL).alias("regional_outages"),
            ),
            outputs.realtime_table.read().agg(row_count.alias("realtime_alerts")),
            outputs.enriched.read(spark, schemas.ENRICHED_ALERT).agg(
                row_count.alias("enriched_feed")
            ),
        ]
        return union_by_name(
            *(df.unpivot([], df.columns, "output_name", "row_count") for df in counts)
        )

    def line_accounts(self, delivery_key: Column | str = FILE_COLUMN) -> DataFrame:
        """Summarize the rows stored from a plain-text raw feed by route and ``delivery_key``, derived from ``file``."""
        spark = self.spark
        outputs = self.outputs
        file_field = {FILE_COLUMN: schemas.STRING}
        alerts = (
            outputs.alerts.read(spark, schemas.ALERT)
            .select("message_id", "alert_level")
            .distinct()
        )
        valid_events = outputs.valid_events.read(
            spark, schemas.build_schema(schemas.VALID_EVENT, **file_field)
        )
        dead_letters = outputs.dead_letters.read(
            spark, schemas.build_schema(schemas.DEAD_LETTER, **file_field)
        )
        valid_with_alerts = valid_events.join(alerts, "message_id", "left").withColumn(
            "route", lit("valid")
        )
        return (
            with_event_time(
                union_by_name(
                    valid_with_alerts,
                    decode_messages(dead_letters, keep=["route", FILE_COLUMN]),
                )
            )
            .groupBy(delivery_key, "route")
            .agg(
                count("*").alias("line_count"),
                count_distinct("tower_id").alias("towers"),
                count("alert_level").alias("alerts"),
                F.min("event_time").alias("first_event_time"),
                F.max("event_time").alias("last_event_time"),
            )
        )
