"""Backfill weather for stored alerts that were classified as technical only because the lookup returned no data."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from mastwatch.analytics.weather import WEATHER_COLUMNS
from mastwatch.functions.times import HOUR, micros_between
from mastwatch.functions.weather import impact_conclusion, weather_impact
from mastwatch.operators.ordered import as_of_join
from mastwatch.operators.skew import hot_key_condition
from mastwatch.sources.storage import ScratchSpace
from mastwatch.sources.tables import KeyedTable
from mastwatch.sources.weather import (
    RESPONSE_ORDER_COLUMNS,
    LOCATION_KEYS,
    decode_responses,
)

log = logging.getLogger(__name__)


def open_alert_archive(spark: SparkSession, path: str) -> KeyedTable:
    """Open the archive table, which has one row per enriched alert."""
    return KeyedTable(spark, path, ["message_id"])


def archive_alerts(enriched_alerts: DataFrame, archive: KeyedTable) -> None:
    """Insert alerts that are not yet archived, flattening the weather struct. Repaired rows are not overwritten."""
    repair_defaults = {
        "repair_status": lit("kept"),
        "response_id": lit(None).cast("bigint"),
    }
    flattened = (
        enriched_alerts.select("*", "weather.*")
        .drop("weather")
        .withColumns(repair_defaults)
        .dropDuplicates(archive.keys)
    )
    archive.create(flattened.schema)
    archive.upsert(flattened.join(archive.read(), archive.keys, "left_anti"))


def repair_missing_weather(
    archive: KeyedTable, responses: DataFrame, tolerance: timedelta = HOUR
) -> int:
    """Backfill missing weather from the nearest valid response, and return the number of changed conclusions.

    Weather is missing from an alert or response if rain, wind speed and cloud cover are all null. The response must
    be for the same location and fetched at most ``tolerance`` before or after the alert was received; ties go to the
    highest id. Unmatched alerts are marked ``unresolved``. The job writes a single commit and is idempotent.
    """
    with ScratchSpace(responses.sparkSession, "repair") as scratch:
        incomplete_alerts = scratch.stage(archive.read().filter(_is_weather_missing()))
        valid_responses = scratch.stage(
            decode_responses(
                responses.join(incomplete_alerts, LOCATION_KEYS, "left_semi")
            ).filter(~_is_weather_missing())
        )
        response_fields = {
            name: col("answer")[name] for name in (*WEATHER_COLUMNS, "response_id")
        }
        is_repaired = col("answer").isNotNull()
        corrected = scratch.stage(
            _with_nearest_response(incomplete_alerts, valid_responses, tolerance)
            .withColumns(
                {
                    name: when(is_repaired, value).otherwise(col(name))
                    for name, value in response_fields.items()
                }
            )
            .withColumn(
                "repair_status", when(is_repaired, "repaired").otherwise("unresolved")
            )
            .withColumn("changed", weather_impact() != col("weather_impact"))
            .withColumns(
                {
                    "weather_impact": weather_impact(),
                    "conclusion": impact_conclusion(weather_impact()),
                }
            )
        )
        archive.upsert(corrected.select(*incomplete_alerts.columns))
        changed_count = corrected.filter("changed").count()
    log.info("The repair changed %d conclusions", changed_count)
    return changed_count


def _is_weather_missing() -> Column:
    return coalesce("rain", "wind_speed", "cloud_cover").isNull()


def _with_nearest_response(
    alerts: DataFrame, responses: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add the nearest response as the ``answer`` struct. The forward lookup is an as-of join on negated timestamps."""

    def negate_timestamp(time: Column | str) -> Column:
        return timestamp_micros(-unix_micros(time))

    def build_candidate(side: str, time: Column | str) -> Column:
        proximity = micros_between(time, f"{side}.fetched_at").alias("nearness")
        return when(
            col(side).isNotNull(),
            struct(proximity, col(side).dropFields("fetched_at").alias("answer")),
        )

    is_hot_key = hot_key_condition(LOCATION_KEYS, alerts, responses)
    negated_time = negate_timestamp("received_at")
    with_earlier = as_of_join(
        alerts,
        responses,
        LOCATION_KEYS,
        "received_at",
        RESPONSE_ORDER_COLUMNS,
        "earlier",
        is_hot_key,
        tolerance,
    )
    negated_responses = responses.withColumn(
        "fetched_at", negate_timestamp("fetched_at")
    )
    joined = as_of_join(
        with_earlier,
        negated_responses,
        LOCATION_KEYS,
        negated_time,
        RESPONSE_ORDER_COLUMNS,
        "later",
        is_hot_key,
        tolerance,
    )
    return joined.withColumn(
        "answer",
        greatest(
            build_candidate("earlier", "received_at"),
            build_candidate("later", negated_time),
        )["answer"],
    )
