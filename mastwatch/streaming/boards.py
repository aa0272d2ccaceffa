"""Keyed tables maintained incrementally by streaming jobs.

Each job upserts only the keys changed by a micro-batch. The aggregates are independent of arrival order,
so late rows update a table correctly.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from mastwatch.analytics.marts import regional_risk
from mastwatch.analytics.messages import decode_messages
from mastwatch.analytics.readings import filter_valid_readings
from mastwatch.analytics.registry import (
    CELL_KEY,
    RECORD_VERSION_ORDER,
    filter_valid_cells,
)
from mastwatch.analytics.weather import get_latest_observations
from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import MINUTE, period_start, add_interval
from mastwatch.functions.values import sum_or_zero
from mastwatch.operators.columns import (
    filter_not_null,
    share_via_shuffle,
    union_by_name,
    collect_distinct_values,
)
from mastwatch.operators.keyed import latest_per_key
from mastwatch.schemas import MEASURES
from mastwatch.sources.progress import MicroBatchId, StreamOptions
from mastwatch.sources.tables import KeyedTable
from mastwatch.streaming.clock import (
    format_interval,
    with_watermark_from,
    start_with_late_counts,
    trusted_event_time,
)
from mastwatch.streaming.runner import kept, start


def tower_board(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table keyed by tower."""
    return KeyedTable(spark, path, ["tower_id"])


def minute_board(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table keyed by minute."""
    return KeyedTable(spark, path, ["minute_start"])


def area_board(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table keyed by area."""
    return KeyedTable(spark, path, ["area"])


def area_window_board(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table keyed by area and window."""
    return KeyedTable(spark, path, ["area", "window_start"])


def start_tower_status(
    readings: DataFrame, board: KeyedTable, options: StreamOptions, rules: Rules = RULES
) -> StreamingQuery:
    """Upsert each tower's latest valid reading, status and last alert time."""
    status = rules.alert_type(otherwise="OK").alias("status")
    output_columns = (
        "reading_id",
        "operator",
        "area",
        "event_time",
        *MEASURES.names,
        "status",
    )
    tower_status = (
        filter_valid_readings(readings, "tower_id", "event_time", rules=rules)
        .groupBy("tower_id")
        .agg(
            F.max(
                struct(
                    "event_time",
                    "reading_id",
                    "operator",
                    "area",
                    *MEASURES.names,
                    status,
                )
            ).alias("latest"),
            F.max(when(rules.is_alerting(), col("event_time"))).alias("last_alert_at"),
        )
        .select(
            "tower_id", *(f"latest.{name}" for name in output_columns), "last_alert_at"
        )
    )
    return _start_board_upsert(tower_status, board, options)


def start_latest_weather(
    observations: DataFrame, board: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert each tower's latest weather observation and its impact."""
    return _start_board_upsert(get_latest_observations(observations), board, options)


def start_feed_throughput(
    messages: DataFrame,
    board: KeyedTable,
    options: StreamOptions,
    lateness: timedelta | None = None,
    rules: Rules = RULES,
) -> StreamingQuery:
    """Upsert the raw feed's volume, distinct tower count and valid message count per minute of arrival.

    Each one-minute window closes ``lateness`` after it ends, and messages arriving after that are counted as
    late. If ``lateness`` is None, windows never close.
    """
    minute = col("minute_start")
    decoded = share_via_shuffle(
        decode_messages(messages).select(
            "message_id",
            "tower_id",
            "malformed",
            period_start("received_at", MINUTE).alias("minute_start"),
            rules.is_valid().alias("valid"),
            octet_length("payload").alias("bytes"),
        )
    )
    arrivals = decoded.select(
        minute, minute.alias("pace"), add_interval(minute, MINUTE).alias("closes")
    )
    if lateness is not None:
        decoded = with_watermark_from(
            decoded, "minute_start", minute, lateness + MINUTE, options
        )
    volume = decoded.select("minute_start", "malformed", "valid", "bytes")
    # Streaming does not support distinct counts, so deduplicate by minute and tower before counting.
    distinct_towers = (
        filter_not_null(decoded, "tower_id")
        .select("minute_start", "tower_id")
        .dropDuplicates()
    )
    throughput = (
        union_by_name(volume, distinct_towers)
        .groupBy("minute_start")
        .agg(
            count("malformed").alias("messages"),
            sum_or_zero("bytes").alias("payload_bytes"),
            count_if("malformed").alias("malformed"),
            count_if("valid").alias("valid_messages"),
            count("tower_id").alias("towers"),
        )
        .withColumn("messages_per_second", col("messages") / MINUTE.total_seconds())
    )
    board.create(throughput.schema)
    return start_with_late_counts(
        throughput, arrivals, lateness, options, board.upsert, "update"
    )


def start_alert_rates(
    readings: DataFrame,
    board: KeyedTable,
    options: StreamOptions,
    lateness: timedelta | None = None,
    length: timedelta = timedelta(minutes=30),
    rules: Rules = RULES,
) -> StreamingQuery:
    """Upsert each area's alert rate over windows of ``length`` that slide by the outage window duration.

    Each window closes ``lateness`` after it ends, and readings arriving after that are counted as late. If
    ``lateness`` is None, windows never close.
    """
    valid_readings = filter_valid_readings(
        readings, "area", "event_time", rules=rules
    ).select(
        "area",
        "event_time",
        "received_at",
        "signal_strength",
        rules.is_alerting().alias("alerting"),
    )
    window = F.window(
        "event_time", format_interval(length), format_interval(rules.window)
    )
    arrivals = valid_readings.select(
        "area", window, trusted_event_time(rules).alias("pace")
    )
    arrivals = arrivals.selectExpr(
        "area", "window.start AS window_start", "pace", "window.end AS closes"
    )
    if lateness is not None:
        valid_readings = with_watermark_from(
            valid_readings, "event_time", trusted_event_time(rules), lateness, options
        )
    metrics = {
        "readings": count("*"),
        "alerts": count_if("alerting"),
        "alert_share": count_if("alerting") / count("*"),
        "avg_signal": avg("signal_strength"),
    }
    alert_rates = (
        valid_readings.groupBy("area", window)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select("area", "window_start", "window_end", *metrics)
    )
    board.create(alert_rates.schema)
    return start_with_late_counts(
        alert_rates, arrivals, lateness, options, board.upsert, "update"
    )


def start_regional_risk(
    updates: DataFrame, board: KeyedTable, options: StreamOptions, buckets: int = 32
) -> StreamingQuery:
    """Maintain the regional risk index from a stream of registry updates.

    Only the latest record per cell is used; if it is invalid, the cell is excluded. Each micro-batch recomputes
    the affected areas from their stored cells and deletes areas with no cells left. Cells are hash-partitioned by
    area into ``buckets`` partitions, and only affected ones are read. The bucket count is fixed per checkpoint.
    """
    bucket = pmod(F.hash("area"), lit(buckets)).alias("bucket")
    records = filter_not_null(updates, *CELL_KEY).select(
        bucket, *CELL_KEY, *RECORD_VERSION_ORDER, "radio", "lat", "lon", "range_m"
    )
    cell_table = KeyedTable(
        updates.sparkSession,
        f"{options.checkpoint}/cells",
        ["bucket", *CELL_KEY],
        "bucket",
    )

    def compute_risk(latest_cells: DataFrame) -> DataFrame:
        return regional_risk(filter_valid_cells(latest_cells)).drop(
            "umts_count", "gsm_count"
        )

    def upsert_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        with kept(batch_df):
            affected_areas = batch_df.select("area").distinct()
            stored_cells = cell_table.read(
                partitions=collect_distinct_values(batch_df, "bucket")
            ).join(affected_areas, "area", "left_semi")
            with kept(
                latest_per_key(
                    union_by_name(batch_df, stored_cells),
                    cell_table.keys,
                    RECORD_VERSION_ORDER,
                )
            ) as latest_cells:
                area_risk = compute_risk(latest_cells).join(
                    affected_areas, "area", "right"
                )
                board.upsert(
                    area_risk.withColumn(
                        KeyedTable.REMOVED, col("total_towers").isNull()
                    ),
                    batch_id,
                )
                cell_table.upsert(
                    latest_cells.join(batch_df, cell_table.keys, "left_semi").hint(
                        "rebalance", "bucket"
                    ),
                    batch_id,
                )

    cell_table.create(records.schema)
    board.create(compute_risk(cell_table.read(partitions=[])).schema)
    return start(records, options, upsert_batch)


def _start_board_upsert(
    aggregated: DataFrame, board: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    board.create(aggregated.schema)
    return start(aggregated, options, board.upsert, "update")
