"""Detect towers that stop reporting.

The job stores each tower's extent, from its first to its last heartbeat. Within that range the tower is
considered active except during its stored silences. Unlike a one-shot timeout, this allows corrections: a late
reading that falls within a silence splits or deletes it. Each micro-batch reads only the silences that ended on
or after its earliest event date, and writes only the towers present in the batch and those that are still silent.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from mastwatch.functions.rules import has_plausible_clock
from mastwatch.functions.times import (
    DAY,
    to_micros,
    micros_between,
    period_number,
    seconds_between,
)
from mastwatch.operators.columns import (
    conform_to_schema,
    filter_not_null,
    union_by_name,
)
from mastwatch.operators.keyed import latest_per_key
from mastwatch.schemas import BIGINT, DOUBLE, TIMESTAMP, build_schema
from mastwatch.sources.progress import MicroBatchId, StreamOptions
from mastwatch.sources.tables import KeyedTable
from mastwatch.streaming.clock import MaxTimeTracker
from mastwatch.streaming.runner import kept, start

RESUMED_DAY = "resumed_day"
SILENCE_SCHEMA = build_schema(
    tower_id=BIGINT,
    last_seen=TIMESTAMP,
    resumed_at=TIMESTAMP,
    silent_s=DOUBLE,
    resumed_day=BIGINT,
)

_SPAN_SCHEMA = build_schema(tower_id=BIGINT, first_seen=TIMESTAMP, last_seen=TIMESTAMP)


def silence_board(spark: SparkSession, path: str) -> KeyedTable:
    """Return the silences table, partitioned by the epoch day on which each silence ended (null while ongoing)."""
    return KeyedTable(spark, path, ["tower_id", "last_seen", RESUMED_DAY], RESUMED_DAY)


def start_silence_watch(
    readings: DataFrame,
    board: KeyedTable,
    options: StreamOptions,
    patience: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Maintain a ``silence_board`` table of silences longer than ``patience``, including ongoing ones."""
    tower_state = KeyedTable(
        readings.sparkSession, f"{options.checkpoint}/towers", ["tower_id"]
    )
    event_time_tracker = MaxTimeTracker(readings.sparkSession, options)

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        with kept(_bucket_activity_spans(batch_df, patience)) as new_spans, kept(
            tower_state.read()
        ) as previous_extents:
            bounds = F.min(period_number("first_seen", DAY)), F.max(
                unix_micros("last_seen")
            )
            first_day, batch_max_us = new_spans.agg(*bounds).first()
            previous_end_us = event_time_tracker.after(batch_id.number - 1)
            end_us = event_time_tracker.note(batch_id, batch_max_us)
            if batch_max_us is None:
                return
            current_extents = _aggregate_tower_extents(
                union_by_name(previous_extents, new_spans)
            )
            batch_towers = new_spans.select("tower_id").distinct()
            days = range(first_day, end_us // to_micros(DAY) + 1)
            affected_silences = board.read(partitions=days).join(
                batch_towers, "tower_id", "left_semi"
            )
            active_spans = _split_extents_at_silences(
                previous_extents.join(batch_towers, "tower_id", "left_semi"),
                affected_silences,
            )
            current_silences = union_by_name(
                _find_ended_silences(union_by_name(active_spans, new_spans), patience),
                _find_ongoing_silences(current_extents, end_us, patience),
            )
            previous_silences = union_by_name(
                affected_silences,
                _find_ongoing_silences(previous_extents, previous_end_us, patience),
            )
            versions = union_by_name(
                previous_silences.withColumn("stands", lit(False)),
                current_silences.withColumn("stands", lit(True)),
            )
            changes = latest_per_key(versions, board.keys, ["stands"]).withColumn(
                KeyedTable.REMOVED, ~col("stands")
            )
            # Write the tower state last, so a batch that fails between the upserts is retried from the same state.
            board.upsert(changes.drop("stands"), batch_id)
            tower_state.upsert(
                current_extents.join(batch_towers, "tower_id", "left_semi"), batch_id
            )

    tower_state.create(_SPAN_SCHEMA)
    board.create(SILENCE_SCHEMA)
    heartbeats = filter_not_null(readings, "tower_id", "event_time").filter(
        has_plausible_clock()
    )
    return start(heartbeats.select("tower_id", "event_time"), options, process_batch)


def _bucket_activity_spans(heartbeats: DataFrame, patience: timedelta) -> DataFrame:
    """Aggregate heartbeats into one span per tower and time bucket of length ``patience``.

    A silence cannot fit inside a bucket, so only the first and last heartbeat of each bucket are needed.
    """
    return (
        heartbeats.groupBy("tower_id", period_number("event_time", patience))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .select(*_SPAN_SCHEMA.names)
    )


def _aggregate_tower_extents(spans: DataFrame) -> DataFrame:
    return spans.groupBy("tower_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def _split_extents_at_silences(extents: DataFrame, silences: DataFrame) -> DataFrame:
    """Split each tower's extent into activity spans separated by the given ended silences."""
    span_ends = union_by_name(
        silences.join(extents.drop("last_seen"), "tower_id"), extents
    )
    previous_resumed_at = lag("resumed_at").over(
        Window.partitionBy("tower_id").orderBy("last_seen")
    )
    return span_ends.withColumn(
        "first_seen", coalesce(previous_resumed_at, "first_seen")
    ).select(*_SPAN_SCHEMA.names)


def _find_ended_silences(spans: DataFrame, patience: timedelta) -> DataFrame:
    preceding_window = (
        Window.partitionBy("tower_id")
        .orderBy("first_seen")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.select(
        "tower_id", F.max("last_seen").over(preceding_window), "first_seen"
    ).toDF(*SILENCE_SCHEMA.names[:3])
    derived_columns = {
        "silent_s": seconds_between("last_seen", "resumed_at"),
        RESUMED_DAY: period_number("resumed_at", DAY),
    }
    return gaps.filter(
        micros_between("last_seen", "resumed_at") > to_micros(patience)
    ).withColumns(derived_columns)


def _find_ongoing_silences(
    extents: DataFrame, end_us: int, patience: timedelta
) -> DataFrame:
    duration_us = end_us - unix_micros("last_seen")
    return conform_to_schema(
        extents.filter(duration_us > to_micros(patience)).withColumn(
            "silent_s", duration_us / 1e6
        ),
        SILENCE_SCHEMA,
    )
