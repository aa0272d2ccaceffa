"""Low-latency path from the raw feed to the dashboard's realtime alert table, with no intermediate feeds.

Two queries read the raw feed and append to the same table. The first validates messages and raises tower alerts.
It is stateless, so tower alerts are never delayed by the second, which maintains the outage window state.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, percentile, unix_millis
from pyspark.sql.streaming import StreamingQuery

from mastwatch.analytics.messages import valid_events
from mastwatch.analytics.outages import LIVE_WATERMARK_DELAY
from mastwatch.functions.rules import RULES, Rules
from mastwatch.schemas import BIGINT, build_schema
from mastwatch.sources.external import ServingStore
from mastwatch.sources.feeds import Feed
from mastwatch.sources.progress import MicroBatchId, StreamOptions
from mastwatch.sources.tables import Table
from mastwatch.streaming.clock import start_final_run
from mastwatch.streaming.detection import REGIONAL, start_detection, tower_alerts
from mastwatch.streaming.runner import kept, start, await_queries
from mastwatch.streaming.serving import REALTIME_ROW_SCHEMA, to_realtime_rows
from mastwatch.streaming.validation import select_dead_letters, routed_events

log = logging.getLogger(__name__)

# Target latency from a message's arrival until its tower alert is readable.
TARGET_DELAY_MS = 700

_DELAY_SCHEMA = build_schema(delay_ms=BIGINT, alerts=BIGINT)


@dataclass(frozen=True)
class DirectServing:
    """Runs validation, detection and serving on a stream of raw messages. A fresh start truncates the table."""

    messages: DataFrame
    table: ServingStore
    dead_letters: Feed
    options: StreamOptions
    lateness: timedelta | None = LIVE_WATERMARK_DELAY
    rules: Rules = RULES

    def run(self, end_of_input: bool = False) -> None:
        """Run until stopped or, without a trigger interval, until caught up. ``end_of_input`` closes all windows."""
        await_queries(self.start(end_of_input))
        log.info(
            "Delay of tower alerts: median %s ms, greatest %s ms; the target is %d ms",
            *self.delays().first(),
        )

    def start(self, end_of_input: bool = False) -> list[StreamingQuery]:
        """Start the tower alert and regional outage queries."""
        spark = self.messages.sparkSession
        tower_options = self.options.stage("towers")
        outage_options = self.options.stage("outages")
        if tower_options.is_fresh(spark) and outage_options.is_fresh(spark):
            self.table.reset(REALTIME_ROW_SCHEMA)
        self.delay_counts.create(_DELAY_SCHEMA)

        def start_outage_query() -> StreamingQuery:
            events = valid_events(self.messages, self.rules)
            return start_detection(
                events,
                self._serve,
                outage_options,
                [REGIONAL],
                self.lateness,
                rules=self.rules,
            )

        tower_query = self._start_towers(tower_options)
        try:
            return [
                tower_query,
                (
                    start_final_run(spark, outage_options, start_outage_query)
                    if end_of_input
                    else start_outage_query()
                ),
            ]
        except BaseException:
            tower_query.stop()
            raise

    @property
    def delay_counts(self) -> Table:
        """Latency histogram table with the number of tower alerts per delay."""
        return Table(self.messages.sparkSession, f"{self.options.checkpoint}/delays")

    def delays(self) -> DataFrame:
        """Return the median, maximum and target latency of all tower alerts so far, in milliseconds.

        Latency is measured from message arrival, or job start if that is later, until the row is committed.
        """
        return self.delay_counts.read().agg(
            percentile("delay_ms", 0.5, col("alerts")).alias("median_ms"),
            F.max("delay_ms").alias("greatest_ms"),
            lit(TARGET_DELAY_MS).alias("target_ms"),
        )

    def _start_towers(self, options: StreamOptions) -> StreamingQuery:
        available_at_ms = greatest(unix_millis("received_at"), lit(_now_ms()))

        def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
            with kept(batch_df):
                alerts = tower_alerts(batch_df, self.rules)
                self._serve(alerts, batch_id)
                delays = (
                    alerts.groupBy(_now_ms() - available_at_ms)
                    .count()
                    .toDF(*_DELAY_SCHEMA.names)
                )
                self.dead_letters.publish(select_dead_letters(batch_df), batch_id)
                self.delay_counts.append(delays, batch_id, fold=_sum_alerts_by_delay)

        return start(routed_events(self.messages, self.rules), options, process_batch)

    def _serve(self, alerts: DataFrame, batch_id: MicroBatchId) -> None:
        self.table.append(to_realtime_rows(alerts), batch_id)


def _sum_alerts_by_delay(delays: DataFrame) -> DataFrame:
    return delays.groupBy("delay_ms").agg(F.sum("alerts").alias("alerts"))


def _now_ms() -> int:
    return time.time_ns() // 1_000_000
