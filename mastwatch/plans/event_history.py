"""Event table lifecycle plans run on the archive: versioning, schema evolution, maintenance and replay."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from mastwatch import schemas
from mastwatch.analytics.messages import valid_events
from mastwatch.analytics.readings import filter_valid_readings
from mastwatch.functions.rules import Rules
from mastwatch.functions.times import utc_date
from mastwatch.jobs.events import (
    validate_and_merge_messages,
    compact_events,
    replay_dead_letters,
)
from mastwatch.jobs.retention import (
    expire_events,
    build_hourly_history,
    open_summary_table,
)
from mastwatch.operators.columns import (
    conform_to_schema,
    filter_not_null,
    union_by_name,
)
from mastwatch.plans.replay import Replay
from mastwatch.session import applied_settings
from mastwatch.sources.archive import read_table
from mastwatch.sources.tables import EVENT_DATE
from mastwatch.sources.work_table import WorkTable

# Default timestamps at which the archive is split.
COMMIT_TIMES = (
    datetime(2026, 2, 10, 18, tzinfo=timezone.utc),
    datetime(2026, 2, 11, tzinfo=timezone.utc),
)
SCHEMA_CHANGE_TIME = datetime(2026, 2, 11, 8, 30, tzinfo=timezone.utc)

_SMALL_FILE_ROWS = 50_000


def event_table_as_of(
    spark: SparkSession, data_dir: str, commit_times: Sequence[datetime] = COMMIT_TIMES
) -> DataFrame:
    """Commit the events received before each commit time, then the rest, and summarise every table version."""
    table = Replay(spark, data_dir).table("event_table")
    pending_events = _read_valid_events(spark, data_dir)
    for commit_time in sorted(commit_times):
        table.append(pending_events.filter(col("received_at") < commit_time))
        pending_events = pending_events.filter(col("received_at") >= commit_time)
    table.append(pending_events)
    versions = (
        table.read(n).withColumn("version_no", lit(n))
        for n in range(1, table.version().number + 1)
    )
    return (
        union_by_name(*versions)
        .groupBy("version_no", "operator")
        .agg(
            count("*").alias("readings"),
            count_distinct("tower_id").alias("towers"),
            avg("signal_strength").alias("avg_signal"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def event_table_schema_evolution(
    spark: SparkSession, data_dir: str, change_time: datetime = SCHEMA_CHANGE_TIME
) -> DataFrame:
    """Write and read back events across a schema change that adds newer senders' fields and widens the user count."""
    table = Replay(spark, data_dir).table("event_table")
    events = filter_not_null(
        valid_events(read_table(spark, data_dir, "tower_messages")), "tower_id"
    )
    old_schema = schemas.build_schema(
        schemas.build_schema(message_id=schemas.BIGINT), schemas.EVENT
    )
    new_schema = schemas.build_schema(
        old_schema, schemas.EVENT_EXTENSIONS, connected_users=schemas.BIGINT
    )
    table.append(
        conform_to_schema(events.filter(col("received_at") < change_time), old_schema)
    )
    table.evolve(new_schema)
    table.append(
        conform_to_schema(events.filter(col("received_at") >= change_time), new_schema)
    )
    return table.read().select(
        "message_id",
        "tower_id",
        "ts",
        "signal_strength",
        "connected_users",
        *schemas.EVENT_EXTENSIONS.names,
    )


def event_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events as small files to mimic streaming appends, compact them, and return counts per date."""
    table = Replay(spark, data_dir).dated_table("event_table")
    events = _read_valid_events(spark, data_dir).withColumn(
        EVENT_DATE, utc_date("event_time")
    )
    rows_per_file = read_table(spark, data_dir, "tower_readings").count() // (
        4 * spark.sparkContext.defaultParallelism
    )
    # Concurrent writers keep a file open for each of the few dates, so tasks need not sort by date first.
    with applied_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "16"}):
        replace(table, file_rows=min(rows_per_file + 1, _SMALL_FILE_ROWS)).append(
            events
        )
    before_df = table.read().groupBy(EVENT_DATE).agg(count("*").alias("rows_before"))
    compact_events(table)
    agg_exprs = [
        count("*").alias("rows_after"),
        count_distinct("tower_id").alias("towers"),
        F.sum("connected_users").alias("users_total"),
    ]
    after_df = table.read().groupBy(col(EVENT_DATE).alias("date")).agg(*agg_exprs)
    return before_df.join(after_df, col(EVENT_DATE).eqNullSafe(col("date"))).drop(
        "date"
    )


def event_table_retention(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = COMMIT_TIMES
) -> DataFrame:
    """Roll up and purge the events received before each cutoff, then return each tower's hourly history."""
    events = WorkTable.new(spark, EVENT_DATE)
    summaries = open_summary_table(spark, Replay(spark, data_dir).path("summaries"))
    events.append(
        _read_valid_events(spark, data_dir).withColumn(
            EVENT_DATE, utc_date("event_time")
        )
    )
    for cutoff in cutoffs:
        expire_events(events, summaries, cutoff)
        events.free_expired()
    return build_hourly_history(events, summaries)


def dead_letter_replay(
    spark: SparkSession, data_dir: str, signal_floor: float = -140.0
) -> DataFrame:
    """Revalidate the dead letters with a lower signal floor and return the resulting event table."""
    replay = Replay(spark, data_dir)
    events = replay.dated_table("event_table")
    dead_letters = replay.table("dead_letters")
    validate_and_merge_messages(
        read_table(spark, data_dir, "tower_messages"), events, dead_letters
    )
    replay_dead_letters(events, dead_letters, Rules(signal_floor=signal_floor))
    connected_users = col("connected_users").cast("int")
    return events.read().select(
        "message_id",
        "tower_id",
        "ts",
        "signal_strength",
        "latency_ms",
        connected_users,
        "replayed",
    )


def _read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_readings(
        read_table(spark, data_dir, "tower_readings"), "tower_id"
    )
