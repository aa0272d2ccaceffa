"""Decoding, routing and data quality reports for the raw feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    json_object_keys,
    lit,
    nullif,
    reverse,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from mastwatch import schemas
from mastwatch.functions.json_text import json_type, parse_object, json_type_codes
from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import HOUR, parse_timestamp, period_start
from mastwatch.functions.values import matching_labels
from mastwatch.operators.columns import (
    with_column_evaluated_once,
    conform_to_schema,
    nullify_non_finite,
    filter_not_null,
)
from mastwatch.sources.storage import materialize


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each message's payload into columns and add a ``malformed`` flag. Bad payloads never raise.

    A field of the wrong type becomes null without affecting the others. Producers send the event time as ``ts``
    or ``timestamp``; both map to the string column ``ts``. ``keep`` lists extra columns to pass through.
    """
    envelopes = messages.select(*schemas.MESSAGE.names, *keep)
    parsed = with_column_evaluated_once(
        envelopes, "fields", parse_object(col("payload"), schemas.PAYLOAD)
    )
    decoded = parsed.select(
        *envelopes.columns, col("fields").isNull().alias("malformed"), "fields.*"
    )
    ts = coalesce(nullif("ts", lit("")), "timestamp")
    return nullify_non_finite(decoded.withColumn("ts", ts).drop("timestamp"))


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` by parsing ``ts`` as a timestamp; unparseable values become null."""
    return with_column_evaluated_once(events, "event_time", parse_timestamp("ts"))


def events_to_readings(events: DataFrame) -> DataFrame:
    """Conform events from the live feed or event table to the archived readings schema used by the analyses."""
    timestamped = events if "event_time" in events.columns else with_event_time(events)
    return conform_to_schema(
        timestamped.withColumnRenamed("message_id", "reading_id"),
        schemas.ARCHIVE_TABLES["tower_readings"],
    )


def route_message(rules: Rules = RULES) -> Column:
    """Return the route of a decoded message. Every message gets exactly one, so none is silently dropped."""
    return (
        when(col("malformed"), "malformed")
        .when(rules.is_valid(), "valid")
        .when(greatest(*rules.range_faults().values()), "out_of_range")
        .otherwise("incomplete")
    )


def route_messages(messages: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Decode messages and add their ``route``, preserving any extra input columns."""
    return decode_messages(
        messages, messages.drop(*schemas.MESSAGE.names).columns
    ).withColumn("route", route_message(rules))


def valid_events(messages: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the decoded messages that pass validation."""
    return (
        decode_messages(messages).filter(rules.is_valid()).drop("payload", "malformed")
    )


def count_dead_letter_reasons(messages: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Count rejected messages per arrival hour, operator and failed rule; a message may fail several rules."""
    reasons = when(col("malformed"), lit(["malformed"])).otherwise(
        matching_labels(rules.faults())
    )
    return (
        decode_messages(messages)
        .filter(~rules.is_valid().eqNullSafe(True))
        .withColumn("reason", explode(reasons))
        .groupBy(
            period_start("received_at", HOUR).alias("hour_start"), "operator", "reason"
        )
        .agg(
            count("*").alias("messages"),
            count_distinct("tower_id").alias("towers"),
            F.min("message_id").alias("example_message_id"),
        )
    )


def compute_firmware_quality(messages: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Summarize rejects, alerts and latency per firmware to monitor a rollout. Null firmware forms one group."""
    is_valid = rules.is_valid().eqNullSafe(True)
    return (
        decode_messages(messages)
        .filter(~col("malformed"))
        .groupBy("firmware")
        .agg(
            count_distinct("tower_id").alias("towers"),
            count("*").alias("messages"),
            (count_if(~is_valid) / count("*")).alias("rejected_share"),
            try_divide(
                count_if(is_valid & rules.is_alerting()), count_if(is_valid)
            ).alias("alert_share"),
            *(
                avg(when(is_valid, col(name))).alias(f"avg_{name}")
                for name in ("latency_ms", "backhaul_mbps")
            ),
            F.min("received_at").alias("first_seen"),
        )
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Report the frequency and first and last seen times of each top-level payload field and JSON type.

    A feed has few distinct payload schemas, so messages are pre-aggregated per schema before being
    exploded into fields. If an object has duplicate keys, the last value is used.
    """
    payload = col("payload")
    schema_counts = (
        filter_not_null(
            with_column_evaluated_once(messages, "marks", json_type_codes(payload)),
            "marks",
        )
        .groupBy(json_object_keys(payload).alias("names"), "marks")
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    schema_counts = materialize(schema_counts)

    def resolve_field_type(name: Column) -> Column:
        position_from_end = array_position(reverse("names"), name).cast("int")
        return struct(
            name.alias("field_name"),
            json_type(substring("marks", -position_from_end, 1)).alias("json_type"),
        )

    total_objects = schema_counts.agg(F.sum("messages")).scalar()
    return (
        schema_counts.select(
            "*", inline(transform(array_distinct("names"), resolve_field_type))
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("message_share", col("messages") / total_objects)
        .select(
            "field_name",
            "json_type",
            "messages",
            "message_share",
            "first_seen",
            "last_seen",
        )
    )
