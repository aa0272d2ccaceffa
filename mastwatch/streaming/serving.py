"""Populate the dashboard's serving tables. A fresh start truncates a table; a restart resumes appending to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    sha2,
    struct,
    to_json,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mastwatch.functions.times import utc_date
from mastwatch.operators.columns import conform_to_schema
from mastwatch.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    ENRICHED_ALERT,
    INT,
    MEASURES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from mastwatch.sources.external import CREATED_ON, ServingStore
from mastwatch.sources.progress import MicroBatchId, StreamOptions
from mastwatch.sources.tables import Table
from mastwatch.streaming.runner import kept, start

_SOURCE_FIELDS = build_schema(
    alert_id=STRING, message_id=BIGINT, tower_id=BIGINT, operator=STRING, area=BIGINT
)
_TIME_FIELDS = build_schema(
    received_at=TIMESTAMP, created_at=TIMESTAMP, created_on=DATE
)

REALTIME_ROW_SCHEMA = build_schema(
    _SOURCE_FIELDS,
    build_schema(lat=DOUBLE, lon=DOUBLE, alert_type=STRING),
    MEASURES,
    build_schema(window_start=TIMESTAMP, affected_towers=BIGINT),
    _TIME_FIELDS,
)
ENRICHED_ROW_SCHEMA = build_schema(
    _SOURCE_FIELDS,
    build_schema(alert_type=STRING, weather_impact=STRING, conclusion=STRING),
    build_schema(rain=DOUBLE, wind_speed=DOUBLE, cloud_cover=INT),
    _TIME_FIELDS,
)
QUARANTINED_ALERT_SCHEMA = build_schema(ENRICHED_ALERT, reason=STRING)


def start_realtime_table(
    alerts: DataFrame, table: ServingStore, options: StreamOptions
) -> StreamingQuery:
    """Append every record of the combined alert feed to the realtime table."""
    if options.is_fresh(alerts.sparkSession):
        table.reset(REALTIME_ROW_SCHEMA)
    return start(
        alerts,
        options,
        lambda batch_df, batch_id: table.append(to_realtime_rows(batch_df), batch_id),
    )


def to_realtime_rows(alerts: DataFrame) -> DataFrame:
    """Convert alerts to the realtime table schema. Outages populate only area, operator, type, window and towers."""
    outage_key = to_json(
        struct("area", "operator", unix_seconds("window_start").alias("window"))
    )
    return _add_id_and_write_time(
        alerts,
        REALTIME_ROW_SCHEMA,
        when(col("window_start").isNotNull(), sha2(outage_key, 256)),
    )


def start_enriched_table(
    enriched: DataFrame, table: ServingStore, quarantine: Table, options: StreamOptions
) -> StreamingQuery:
    """Append enriched alerts with the weather struct flattened. Quarantine invalid rows without failing the query."""
    cloud_cover = col("weather.cloud_cover")
    rejection_reason = when(col("alert_type").isNull(), "record is not an alert").when(
        cloud_cover.isNotNull() & cloud_cover.try_cast("int").isNull(),
        "cloud_cover does not fit an int",
    )

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        with kept(batch_df):
            valid_alerts = batch_df.filter(col("reason").isNull()).select(
                "*", "weather.*"
            )
            table.append(
                _add_id_and_write_time(valid_alerts, ENRICHED_ROW_SCHEMA), batch_id
            )
            quarantine.append_if_any(
                batch_df.filter(col("reason").isNotNull()), batch_id
            )

    if options.is_fresh(enriched.sparkSession):
        table.reset(ENRICHED_ROW_SCHEMA)
        quarantine.reset(QUARANTINED_ALERT_SCHEMA)
    return start(
        enriched.withColumn("reason", rejection_reason), options, process_batch
    )


def _add_id_and_write_time(
    df: DataFrame, schema: StructType, *fallback_ids: Column
) -> DataFrame:
    """Add the write time and an ``alert_id`` that is stable across reruns where possible, and conform to ``schema``."""
    alert_id = coalesce(col("message_id").cast("string"), *fallback_ids, expr("uuid()"))
    metadata_columns = {
        "alert_id": alert_id,
        "created_at": current_timestamp(),
        CREATED_ON: utc_date(current_timestamp()),
    }
    return conform_to_schema(df.withColumns(metadata_columns), schema)
