"""Explicit schemas for every input, feed and file. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Merge ``base_schemas`` and then the keyword ``fields`` into one schema, deduplicating by field name."""
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


SENDER = build_schema(
    tower_id=BIGINT, operator=STRING, radio=STRING, lat=DOUBLE, lon=DOUBLE, area=BIGINT
)
MEASURES = build_schema(
    signal_strength=DOUBLE,
    latency_ms=DOUBLE,
    connected_users=INT,
    call_drop_rate=DOUBLE,
)
FLAGS = build_schema(is_peak_hour=BOOLEAN, is_anomaly=BOOLEAN)

# Streaming feed schemas. Every record keeps the broker envelope so it can be traced to its source message.
ENVELOPE = build_schema(message_id=BIGINT, received_at=TIMESTAMP)
MESSAGE = build_schema(ENVELOPE, payload=STRING)
EVENT = build_schema(SENDER, build_schema(ts=STRING), MEASURES, FLAGS)
EVENT_EXTENSIONS = build_schema(firmware=STRING, backhaul_mbps=DOUBLE)
PAYLOAD = build_schema(EVENT, EVENT_EXTENSIONS, timestamp=STRING)
VALID_EVENT = build_schema(ENVELOPE, EVENT)
DEAD_LETTER = build_schema(MESSAGE, route=STRING)
TOWER_ALERT = build_schema(
    build_schema(
        tower_id=BIGINT, operator=STRING, lat=DOUBLE, lon=DOUBLE, area=BIGINT, ts=STRING
    ),
    MEASURES,
    alert_type=STRING,
)
OUTAGE_ALERT = build_schema(
    area=BIGINT,
    operator=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    affected_towers=BIGINT,
    avg_signal=DOUBLE,
    avg_drop_rate=DOUBLE,
    alert_type=STRING,
)
ALERT = build_schema(
    ENVELOPE, build_schema(alert_level=STRING), TOWER_ALERT, OUTAGE_ALERT
)
WEATHER_VALUES = build_schema(
    temperature=DOUBLE, wind_speed=DOUBLE, rain=DOUBLE, cloud_cover=BIGINT
)
ENRICHED_ALERT = build_schema(
    ENVELOPE,
    TOWER_ALERT,
    weather=build_schema(WEATHER_VALUES, weather_impact=STRING),
    conclusion=STRING,
)

# CSV schemas. Field order matches the column order in the files.
REGISTRY_EXPORT = build_schema(
    radio=STRING,
    mcc=INT,
    net=INT,
    area=BIGINT,
    cell=BIGINT,
    unit=INT,
    lon=DOUBLE,
    lat=DOUBLE,
    range_m=BIGINT,
    samples=INT,
    changeable=INT,
    created=BIGINT,
    updated=BIGINT,
    average_signal=INT,
)
TOWER_LIST = build_schema(
    tower_id=BIGINT,
    radio=STRING,
    operator=STRING,
    net=INT,
    lat=DOUBLE,
    lon=DOUBLE,
    range_m=BIGINT,
    area=BIGINT,
)

# The fields reported by a tower, excluding the broker-assigned ID and arrival time.
READING_CONTENT = build_schema(
    SENDER, build_schema(event_time=TIMESTAMP), MEASURES, FLAGS
)

ARCHIVE_TABLES = {
    "tower_messages": MESSAGE,
    "tower_readings": build_schema(
        build_schema(reading_id=BIGINT), READING_CONTENT, received_at=TIMESTAMP
    ),
    "tower_inventory": build_schema(build_schema(entry_id=BIGINT), TOWER_LIST),
    "cell_registry": build_schema(build_schema(record_id=BIGINT), REGISTRY_EXPORT),
    "registry_lines": build_schema(
        line_id=BIGINT, file_name=STRING, line_no=BIGINT, line_text=STRING
    ),
    "weather_responses": build_schema(
        response_id=BIGINT,
        lat=DOUBLE,
        lon=DOUBLE,
        fetched_at=TIMESTAMP,
        http_status=INT,
        payload=STRING,
    ),
    "weather_observations": build_schema(
        observation_id=BIGINT,
        tower_id=BIGINT,
        operator=STRING,
        lat=DOUBLE,
        lon=DOUBLE,
        temperature=DOUBLE,
        wind_speed=DOUBLE,
        rain=DOUBLE,
        cloud_cover=INT,
        fetched_at=TIMESTAMP,
    ),
    "fault_tickets": build_schema(
        ticket_id=BIGINT,
        tower_id=BIGINT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        cause=STRING,
    ),
}
