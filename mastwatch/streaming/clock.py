"""Event-time and watermark handling for windowed streaming jobs.

Spark closes a window only when a later event advances the watermark, so the last windows of a bounded input
would stay open forever. These jobs therefore also watch a directory for an end-of-input marker, which
advances the watermark past every possible event time. Because Spark drops late rows without reporting which
ones, the jobs also track the watermark themselves in order to count those rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import to_micros, add_interval
from mastwatch.operators.columns import (
    with_column_evaluated_once,
    filter_not_null,
    union_by_name,
)
from mastwatch.schemas import BIGINT, build_schema
from mastwatch.sources import storage
from mastwatch.sources.progress import MicroBatchId, StreamOptions
from mastwatch.sources.tables import Table
from mastwatch.streaming.runner import kept, start

WATERMARK_COLUMN = "clock"

_MILLENNIUM = timedelta(days=365_250)
_UNBOUNDED_LATENESS = 11 * _MILLENNIUM
_END_OF_INPUT_OFFSET = 25 * _MILLENNIUM
_WATERMARK_OFFSET = 2 * _MILLENNIUM
_MIN_TIME_US = -(2**62)


@dataclass(frozen=True)
class MaxTimeTracker:
    """Tracks the maximum timestamp a job has seen as of each micro-batch, in epoch microseconds."""

    spark: SparkSession
    options: StreamOptions

    def after(self, batch_number: int) -> int:
        """Return the maximum timestamp as of the given batch, or a minimum sentinel before the first batch."""
        return (
            _MIN_TIME_US
            if batch_number < 0
            else int(storage.read_text(self.spark, self._file(batch_number)))
        )

    def note(self, batch_id: MicroBatchId, batch_max_us: int | None) -> int:
        """Update the running maximum with the batch's maximum timestamp, if any, and return it."""
        running_max_us = max(
            self.after(batch_id.number - 1),
            _MIN_TIME_US if batch_max_us is None else batch_max_us,
        )
        if not storage.exists(self.spark, self._file(batch_id.number)):
            storage.create_text(
                self.spark, self._file(batch_id.number), str(running_max_us)
            )
        return running_max_us

    def _file(self, batch_number: int) -> str:
        return f"{self.options.checkpoint}/newest_time/{batch_number}"


def with_watermark_column(
    events: DataFrame,
    condition: Column,
    lateness: timedelta | None,
    options: StreamOptions,
    rules: Rules = RULES,
) -> DataFrame:
    """Add the watermarked ``clock`` column and filter by ``condition``. No event is late if ``lateness`` is None.

    Filtered-out events still advance the watermark, so windows also close while the network is healthy.
    """
    timestamped = filter_not_null(events, "event_time").withColumn(
        WATERMARK_COLUMN, to_watermark_time("event_time", rules)
    )
    if lateness is None:
        return with_watermark_from(
            timestamped.filter(condition),
            WATERMARK_COLUMN,
            col(WATERMARK_COLUMN),
            _UNBOUNDED_LATENESS,
            options,
        )
    watermarked = with_watermark_from(
        timestamped,
        WATERMARK_COLUMN,
        to_watermark_time(trusted_event_time(rules), rules),
        lateness,
        options,
    )
    # The optimizer would push a plain filter down below the watermark.
    return (
        with_column_evaluated_once(watermarked, "wanted", condition)
        .filter("wanted")
        .drop("wanted")
    )


def to_watermark_time(timestamp: Column | str, rules: Rules = RULES) -> Column:
    """Shift a timestamp forward by whole windows for ``clock``, since Spark's watermark starts at 1970, not year 1."""
    return add_interval(timestamp, _WATERMARK_OFFSET - _WATERMARK_OFFSET % rules.window)


def build_watermark_arrivals(
    events: DataFrame, keys: Sequence[str], window_end: Column, rules: Rules = RULES
) -> DataFrame:
    """Build the ``arrivals`` input of ``start_with_late_counts`` for a job that uses ``with_watermark_column``."""
    time_columns = to_watermark_time(trusted_event_time(rules), rules).alias(
        "pace"
    ), to_watermark_time(window_end, rules).alias("closes")
    return events.select(*keys, *time_columns)


def trusted_event_time(rules: Rules = RULES) -> Column:
    """Return the event time used to advance the watermark, or null if it is too far ahead of the arrival time.

    Otherwise a single sender with a clock set in the future would make all other readings late.
    """
    max_allowed_time = add_interval(
        least("received_at", current_timestamp()), rules.clock_tolerance
    )
    return when(col("event_time") <= max_allowed_time, col("event_time"))


def with_watermark_from(
    df: DataFrame,
    time_col: str,
    watermark_time: Column,
    lateness: timedelta,
    options: StreamOptions,
) -> DataFrame:
    """Apply a watermark to ``time_col`` that is advanced by ``watermark_time`` and by the end-of-input marker."""
    markers = read_end_markers(df.sparkSession, options).withColumn(
        time_col, col("pace")
    )
    timestamped = df.withColumn(
        "pace", coalesce(watermark_time, timestamp_micros(lit(0)))
    )
    watermarked = union_by_name(timestamped, markers).withWatermark(
        "pace", format_interval(lateness)
    )
    without_markers = watermarked.filter(
        unix_micros("pace") < to_micros(_END_OF_INPUT_OFFSET)
    )
    return without_markers.drop("pace").withMetadata(
        time_col, watermarked.schema["pace"].metadata
    )


def format_interval(span: timedelta) -> str:
    """Format a timedelta as an interval string for Spark's window and watermark functions."""
    return f"{span.days} days {span.seconds} seconds {span.microseconds} microseconds"


def start_with_late_counts(
    results: DataFrame,
    arrivals: DataFrame,
    lateness: timedelta | None,
    options: StreamOptions,
    write_batch: Callable[[DataFrame, MicroBatchId], None],
    output_mode: str = "append",
    late_counts: Table | None = None,
) -> StreamingQuery:
    """Start a query that writes windowed ``results`` and counts rows that arrive after their window has closed.

    ``arrivals`` is derived from the same input. It has ``pace`` (the timestamp that advances the watermark),
    ``closes`` (the end of the row's window, or null if the row is not aggregated) and any grouping columns. Counts
    are appended to ``late_counts``, which defaults to the table of that name in the checkpoint directory.
    """
    if lateness is None:
        return start(results, options, write_batch, output_mode)
    key_schema = arrivals.drop("pace", "closes").schema
    time_tracker = MaxTimeTracker(results.sparkSession, options)
    counts_table = late_counts or default_late_counts_table(
        results.sparkSession, options
    )

    def write_and_count_late(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        # Spark filters late rows using the watermark from the start of the previous batch, in whole milliseconds.
        watermark_ms = max(
            0,
            time_tracker.after(batch_id.number - 2) // 1000
            - to_micros(lateness) // 1000,
        )
        is_late = unix_micros("closes") <= watermark_ms * 1000
        with kept(batch_df):
            write_batch(batch_df.filter("arrival IS NULL").drop("arrival"), batch_id)
            batch_arrivals = filter_not_null(batch_df, "arrival").select("arrival.*")
            batch_max_us, num_late = batch_arrivals.agg(
                F.max(unix_micros("pace")), count_if(is_late)
            ).first()
            if num_late:
                counts_table.append(
                    batch_arrivals.filter(is_late)
                    .groupBy(*key_schema.names)
                    .agg(count("*").alias("dropped")),
                    batch_id,
                )
            time_tracker.note(batch_id, batch_max_us)

    counts_table.create(build_schema(key_schema, dropped=BIGINT))
    arrival_structs = union_by_name(
        arrivals, read_end_markers(results.sparkSession, options)
    ).select(struct("*").alias("arrival"))
    return start(
        union_by_name(results, arrival_structs),
        options,
        write_and_count_late,
        output_mode,
    )


def default_late_counts_table(spark: SparkSession, options: StreamOptions) -> Table:
    """Return the default table for a job's late row counts, stored in its checkpoint directory."""
    return Table(spark, f"{options.checkpoint}/late_counts")


def read_end_markers(spark: SparkSession, options: StreamOptions) -> DataFrame:
    """Stream one row per ``start_final_run`` call, with a ``pace`` later than every possible event time."""
    storage.make_dirs(spark, _end_marker_dir(options))
    marker_time = timestamp_micros(lit(to_micros(_END_OF_INPUT_OFFSET)))
    return spark.readStream.text(_end_marker_dir(options)).select(
        marker_time.alias("pace")
    )


def start_final_run(
    spark: SparkSession, options: StreamOptions, start_job: Callable[[], StreamingQuery]
) -> StreamingQuery:
    """Start a run that processes the job's remaining input, followed by an end-of-input marker.

    For a windowed job this is irreversible: all windows close, and any subsequent data is late.
    """
    if options.interval:
        raise ValueError("a job that keeps running has no end of input")
    if options.batch_limit:
        # Drain the backlog first, so the marker is not processed ahead of input deferred to later batches.
        start_job().awaitTermination()
    storage.create_text(
        spark, f"{_end_marker_dir(options)}/{uuid.uuid4().hex}", "end of input\n"
    )
    return start_job()


def _end_marker_dir(options: StreamOptions) -> str:
    return f"{options.checkpoint}/end_of_input"
