"""Weather sources for location lookups: recorded API responses or the live weather API."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    timestamp_micros,
    when,
)

from mastwatch import schemas
from mastwatch.functions.json_text import parse_object
from mastwatch.operators.columns import (
    with_column_evaluated_once,
    nullify_non_finite,
    filter_not_null,
)
from mastwatch.operators.keyed import latest_per_key
from mastwatch.sources.feeds import FolderFeed
from mastwatch.sources.progress import StreamOptions
from mastwatch.sources.storage import materialize

# Maps each weather column to its field name in the API response.
API_FIELD_NAMES = {
    "temperature": "temperature_2m",
    "wind_speed": "wind_speed_10m",
    "rain": "rain",
    "cloud_cover": "cloud_cover",
}

_PAYLOAD_SCHEMA = schemas.build_schema(
    current=schemas.build_schema(
        **{
            API_FIELD_NAMES[field.name]: field.dataType
            for field in schemas.WEATHER_VALUES
        }
    )
)
_RESPONSE_SCHEMA = schemas.ARCHIVE_TABLES["weather_responses"]

LOCATION_KEYS = ["lat", "lon"]
RESPONSE_ORDER_COLUMNS = ("fetched_at", "response_id")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Replace ``http_status`` and ``payload`` with a ``failed`` flag and the four weather columns."""
    parsed_payload = when(
        col("http_status") == 200, parse_object(col("payload"), _PAYLOAD_SCHEMA)
    )
    decoded = with_column_evaluated_once(
        responses, "answer", parsed_payload
    ).withColumns(
        {"failed": col("answer").isNull()}
        | {
            name: col(f"answer.current.{field}")
            for name, field in API_FIELD_NAMES.items()
        }
    )
    return nullify_non_finite(decoded.drop("answer", "http_status", "payload"))


@dataclass(frozen=True)
class RecordedWeather:
    """API responses stored as Parquet. Files are listed on every call, so a running job picks up new ones."""

    path: str

    def current(self, locations: DataFrame) -> DataFrame:
        """Return the latest response per location, if any: ``fetched_at``, ``failed`` and the weather columns."""
        responses = locations.sparkSession.read.schema(_RESPONSE_SCHEMA).parquet(
            self.path
        )
        matched = responses.join(
            locations.select(*LOCATION_KEYS).distinct(), LOCATION_KEYS, "left_semi"
        )
        return decode_responses(
            latest_per_key(matched, LOCATION_KEYS, RESPONSE_ORDER_COLUMNS)
        )

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream all decoded responses, starting with existing ones and continuing as new ones are added."""
        return decode_responses(
            FolderFeed(self.path, "parquet").stream(
                spark, _RESPONSE_SCHEMA, StreamOptions(checkpoint)
            )
        )


def make_url_builder(base_url: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds the ``url`` for an API taking ``latitude``, ``longitude`` and ``current`` fields."""
    fields_param = f"&current={','.join(API_FIELD_NAMES.values())}"

    def with_url(locations: DataFrame) -> DataFrame:
        query = format_string("?latitude=%.6f&longitude=%.6f", "lat", "lon")
        return locations.withColumn(
            "url", concat(lit(base_url), query, lit(fields_param))
        )

    return with_url


@dataclass(frozen=True)
class LiveWeather:
    """Weather API client. Each call sends one request per distinct location, from ``connections`` parallel tasks.

    ``addresses`` adds the ``url`` column to a DataFrame of locations. ``requests_per_second`` is split evenly
    across tasks, so the rate limit holds for any cluster size. Failed lookups never fail the job. ``fresh_for``
    is the cache TTL: enrichment does not refetch a location until its last successful response is that old.
    """

    addresses: Callable[[DataFrame], DataFrame]
    requests_per_second: float = 10.0
    timeout_s: float = 5.0
    connections: int = 8
    fresh_for: timedelta = timedelta(minutes=10)

    def current(self, locations: DataFrame) -> DataFrame:
        """Fetch the API response for each location: ``fetched_at``, ``failed`` and the weather columns."""
        requests = self.addresses(
            filter_not_null(locations, *LOCATION_KEYS).select(*LOCATION_KEYS).distinct()
        ).select(*LOCATION_KEYS, "url")
        responses = requests.repartition(self.connections, *LOCATION_KEYS).mapInPandas(
            self.fetcher(),
            "lat double, lon double, fetched_us bigint, http_status int, payload string",
        )
        # Materialize eagerly so that downstream actions do not repeat the API calls.
        materialized = materialize(responses).withColumn(
            "fetched_at", timestamp_micros("fetched_us")
        )
        return decode_responses(materialized.drop("fetched_us"))

    def fetcher(self) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Return the ``mapInPandas`` function. It is a closure, so executors do not need this package installed."""
        request_interval_s = self.connections / self.requests_per_second
        timeout_s = self.timeout_s

        def fetch_url(url: str) -> tuple[int | None, str | None]:
            try:
                with urllib.request.urlopen(url, timeout=timeout_s) as response:
                    # Only HTTP has status codes; for other schemes, such as file, any response means success.
                    return response.status or 200, response.read().decode(
                        errors="replace"
                    )
            except urllib.error.HTTPError as error:
                return error.code, None
            except (OSError, HTTPException, ValueError):
                return None, None

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for requests in batches:
                responses = []
                for lat, lon, url in requests.itertuples(index=False):
                    next_request_at = time.monotonic() + request_interval_s
                    responses.append(
                        (lat, lon, time.time_ns() // 1_000, *fetch_url(url))
                    )
                    time.sleep(max(0.0, next_request_at - time.monotonic()))
                yield pd.DataFrame(
                    responses,
                    columns=["lat", "lon", "fetched_us", "http_status", "payload"],
                )

        return fetch_partition


WeatherSource = RecordedWeather | LiveWeather
