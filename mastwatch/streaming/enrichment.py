"""Third streaming stage: enrich tower alerts with weather data to determine whether weather explains them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from mastwatch import schemas
from mastwatch.analytics.weather import (
    WEATHER_COLUMNS,
    enrich_alerts,
    filter_geolocated_alerts,
)
from mastwatch.functions.times import HOUR, period_number, add_interval
from mastwatch.operators.columns import filter_not_null, union_by_name
from mastwatch.operators.keyed import latest_per_key, lookup_join
from mastwatch.operators.ordered import as_of_join
from mastwatch.operators.skew import hot_key_condition
from mastwatch.sources.feeds import Feed
from mastwatch.sources.progress import MicroBatchId, StreamOptions
from mastwatch.sources.storage import ScratchSpace
from mastwatch.sources.tables import KeyedTable, Table
from mastwatch.sources.weather import (
    RESPONSE_ORDER_COLUMNS,
    LOCATION_KEYS,
    LiveWeather,
    RecordedWeather,
    WeatherSource,
)
from mastwatch.streaming.runner import kept, start

_WEATHER_RESPONSE_SCHEMA = schemas.build_schema(
    schemas.build_schema(
        lat=schemas.DOUBLE, lon=schemas.DOUBLE, fetched_at=schemas.TIMESTAMP
    ),
    schemas.WEATHER_VALUES,
)
_RESPONSE_LOG_SCHEMA = schemas.build_schema(
    _WEATHER_RESPONSE_SCHEMA, response_id=schemas.BIGINT, hour=schemas.BIGINT
)
_MIN_HOUR = -(2**62)


def start_enrichment(
    alerts: DataFrame, weather: WeatherSource, enriched: Feed, options: StreamOptions
) -> StreamingQuery:
    """Publish each geolocated alert with its weather. A failed lookup yields nulls and never drops the alert."""
    start_query = (
        _start_recorded_enrichment
        if isinstance(weather, RecordedWeather)
        else _start_live_enrichment
    )
    return start_query(filter_geolocated_alerts(alerts), weather, enriched, options)


def _start_live_enrichment(
    located: DataFrame, service: LiveWeather, enriched: Feed, options: StreamOptions
) -> StreamingQuery:
    """Call the weather service only for locations with no unexpired cached response. Failures are not cached."""
    response_cache = KeyedTable(
        located.sparkSession, f"{options.checkpoint}/fresh_answers", LOCATION_KEYS
    )

    def process_batch(alerts: DataFrame, batch_id: MicroBatchId) -> None:
        is_fresh = add_interval("fetched_at", service.fresh_for) > lit(
            datetime.now(timezone.utc)
        )
        with kept(alerts), kept(response_cache.read().filter(is_fresh)) as cached:
            fetched = (
                service.current(alerts.join(cached, LOCATION_KEYS, "left_anti"))
                .filter("NOT failed")
                .select(*_WEATHER_RESPONSE_SCHEMA.names)
            )
            enriched.publish(
                enrich_alerts(
                    lookup_join(alerts, union_by_name(cached, fetched), LOCATION_KEYS)
                ),
                batch_id,
            )
            response_cache.upsert(fetched, batch_id)

    response_cache.create(_WEATHER_RESPONSE_SCHEMA)
    return start(located, options, process_batch)


def _start_recorded_enrichment(
    located: DataFrame,
    recorded: RecordedWeather,
    enriched: Feed,
    options: StreamOptions,
) -> StreamingQuery:
    """Join each alert to the latest response as of its ``received_at``, even if that response is failed or stale.

    Responses are a second input stream, so each is decoded only once. They are stored in a log partitioned by
    hour. The latest response per location is also written to the null partition, which is the only one a query
    needs to read while it keeps up with its input.
    """
    response_log = Table(
        located.sparkSession, f"{options.checkpoint}/answers", partition_by="hour"
    )

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        with kept(batch_df), ScratchSpace(
            batch_df.sparkSession, "enrichment"
        ) as scratch:
            alerts = batch_df.filter("answer IS NULL").drop("answer")
            new_responses = filter_not_null(batch_df, "answer").select("answer.*")
            # Running this action first also populates the cache, which two branches of one plan would race to do.
            has_new_responses = not new_responses.isEmpty()
            logged_responses = _read_responses_for_alerts(alerts, response_log, scratch)
            responses = (
                union_by_name(new_responses, logged_responses)
                if has_new_responses
                else logged_responses
            )
            is_hot_key = hot_key_condition(LOCATION_KEYS, alerts, responses)
            matched = as_of_join(
                alerts,
                responses,
                LOCATION_KEYS,
                "received_at",
                RESPONSE_ORDER_COLUMNS,
                "answer",
                is_hot_key,
            )
            enriched.publish(
                enrich_alerts(
                    matched.select("*", *(f"answer.{name}" for name in WEATHER_COLUMNS))
                ),
                batch_id,
            )
            if has_new_responses:
                latest = latest_per_key(
                    new_responses.drop("hour"), LOCATION_KEYS, RESPONSE_ORDER_COLUMNS
                )
                response_log.append(
                    response_log.rebalanced(
                        union_by_name(filter_not_null(new_responses, "hour"), latest)
                    ),
                    batch_id,
                    fold=_compact_response_log,
                )

    response_log.create(_RESPONSE_LOG_SCHEMA)
    response_stream = recorded.stream(located.sparkSession, options.checkpoint)
    log_entries = response_stream.withColumn(
        "hour", period_number("fetched_at", HOUR)
    ).select(struct(*_RESPONSE_LOG_SCHEMA.names))
    return start(
        union_by_name(located, log_entries.toDF("answer")), options, process_batch
    )


def _compact_response_log(answers: DataFrame) -> DataFrame:
    return union_by_name(
        filter_not_null(answers, "hour"),
        latest_per_key(
            answers.filter("hour IS NULL"), LOCATION_KEYS, RESPONSE_ORDER_COLUMNS
        ),
    )


def _read_responses_for_alerts(
    alerts: DataFrame, response_log: Table, scratch: ScratchSpace
) -> DataFrame:
    """Read the subset of the response log needed for the as-of join with ``alerts``.

    Hourly partitions are read only for locations whose latest response is newer than their earliest alert.
    Intermediate results are materialized because each step depends on the previous one and the result is reused.
    """
    if not response_log.locations():
        return response_log.read()
    alert_ranges = alerts.groupBy(*LOCATION_KEYS).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    latest = scratch.stage(
        latest_per_key(
            response_log.read(partitions=[None]).join(alert_ranges, LOCATION_KEYS),
            LOCATION_KEYS,
            RESPONSE_ORDER_COLUMNS,
        )
    )
    lookback_ranges = latest.filter("fetched_at > first").select(*alert_ranges.columns)
    start_hour, end_hour = lookback_ranges.agg(
        F.min(period_number("first", HOUR)) - 1, F.max(period_number("last", HOUR))
    ).first()
    response_dfs = [latest]
    if start_hour is not None:
        response_dfs.append(
            scratch.stage(
                response_log.read(partitions=range(start_hour, end_hour + 1)).join(
                    lookback_ranges, LOCATION_KEYS
                )
            )
        )
        unmatched = scratch.stage(
            lookback_ranges.join(
                response_dfs[-1].filter("fetched_at <= first"),
                LOCATION_KEYS,
                "left_anti",
            )
        )
        if unmatched.take(1):
            older_responses = response_log.read(
                partitions=range(_MIN_HOUR, start_hour)
            ).join(unmatched, LOCATION_KEYS)
            response_dfs.append(
                scratch.stage(
                    latest_per_key(
                        older_responses, LOCATION_KEYS, RESPONSE_ORDER_COLUMNS
                    )
                )
            )
    return union_by_name(*response_dfs).select(*_RESPONSE_LOG_SCHEMA.names)
