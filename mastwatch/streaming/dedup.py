"""Streaming deduplication of redelivered and resent readings.

A resent reading has a new ID and arrival time, so readings are deduplicated by content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from mastwatch.functions.times import HOUR, period_number
from mastwatch.functions.values import finite_or_null
from mastwatch.operators.columns import filter_not_null, union_by_name
from mastwatch.operators.shares import repartition_and_deduplicate, count_rows_per_group
from mastwatch.schemas import BIGINT, DOUBLE, READING_CONTENT, build_schema
from mastwatch.sources.progress import MicroBatchId, StreamOptions
from mastwatch.sources.tables import Table
from mastwatch.streaming.runner import kept, start

EVENT_HOUR = "event_hour"
UNIQUE_READING_SCHEMA = build_schema(READING_CONTENT, event_hour=BIGINT)

# Reset clocks restart from 2000 or earlier, so their readings would keep landing in the same few hourly partitions.
_MIN_PLAUSIBLE_TIME = "2001-01-01 00:00:00Z"


def unique_readings_table(spark: SparkSession, path: str) -> Table:
    """Return a table partitioned by event hour since the epoch, which is null for a missing time or reset clock."""
    return Table(spark, path, partition_by=EVENT_HOUR)


def start_resend_dedup(
    readings: DataFrame, output: Table, options: StreamOptions, backfill: bool = False
) -> StreamingQuery:
    """Append each reading to a ``unique_readings_table`` exactly once, however late a duplicate arrives.

    Keeping state for all readings would be unbounded, so each micro-batch is anti-joined against the matching hourly
    partitions of the output table. Only the few readings with a null event hour are kept in Spark's state store.

    Splitting those out requires a second scan of the input. ``backfill`` scans it once and checks them against the
    table as well. This suits a few large batches, since each may scan the entire null partition. Both modes give the
    same result, but a checkpoint must be resumed in the mode it was created with.
    """
    # State keys are compared as bytes; adding zero normalizes -0.0 to 0.0.
    normalized_doubles = {
        field.name: finite_or_null(field.name) + 0.0
        for field in READING_CONTENT
        if field.dataType == DOUBLE
    }
    event_hour = when(
        col("event_time") >= _MIN_PLAUSIBLE_TIME, period_number("event_time", HOUR)
    )
    normalized = readings.withColumns(
        normalized_doubles | {EVENT_HOUR: event_hour}
    ).select(*UNIQUE_READING_SCHEMA.names)

    def append_new_readings(df: DataFrame, batch_id: MicroBatchId) -> None:
        with kept(df) as batch_df:
            rows_per_hour = count_rows_per_group(batch_df, EVENT_HOUR)
            stored_df = output.read(
                partitions=(
                    rows_per_hour.keys() if backfill else rows_per_hour.keys() - {None}
                )
            )
            output.append(
                repartition_and_deduplicate(
                    _exclude_stored_rows(batch_df, stored_df), EVENT_HOUR, rows_per_hour
                ),
                batch_id,
            )

    output.create(UNIQUE_READING_SCHEMA)
    if backfill:
        return start(normalized, options, append_new_readings)
    null_hour_readings = normalized.filter(col(EVENT_HOUR).isNull()).dropDuplicates()
    return start(
        union_by_name(filter_not_null(normalized, EVENT_HOUR), null_hour_readings),
        options,
        append_new_readings,
    )


def _exclude_stored_rows(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Anti-join the batch against the stored rows. Semi-joining first avoids shuffling them when the batch is small."""
    incoming = batch_df.select(struct("*").alias("reading"))
    existing = stored_df.select(struct("*").alias("reading"))
    return incoming.join(
        existing.join(incoming, "reading", "left_semi"), "reading", "left_anti"
    ).select("reading.*")
