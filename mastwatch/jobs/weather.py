"""Hourly job that fetches the weather for a sample of towers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from mastwatch.analytics.sampling import sample_entries
from mastwatch.operators.columns import create_empty_df
from mastwatch.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    STRING,
    TIMESTAMP,
    WEATHER_VALUES,
    build_schema,
)
from mastwatch.sources import storage
from mastwatch.sources.csv_files import csv_table, read_tower_list
from mastwatch.sources.weather import WeatherSource

log = logging.getLogger(__name__)

SAMPLED_TOWER_SCHEMA = build_schema(
    build_schema(
        entry_id=BIGINT,
        tower_id=BIGINT,
        operator=STRING,
        lat=DOUBLE,
        lon=DOUBLE,
        saved=BOOLEAN,
    ),
    WEATHER_VALUES,
    fetched_at=TIMESTAMP,
)


def sample_weather(
    spark: SparkSession,
    tower_list_path: str,
    weather_source: WeatherSource,
    output_path: str,
    sample_size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Overwrite the latest-weather CSV with the weather at ``sample_size`` towers sampled from the tower list.

    Towers whose lookup fails are logged and skipped, without resampling. Returns the sampled towers with a
    ``saved`` flag. If the tower list is missing, returns an empty DataFrame and writes nothing.
    """
    if not storage.has_files(spark, tower_list_path):
        log.warning("No tower list at %s; no weather is fetched", tower_list_path)
        return create_empty_df(spark, SAMPLED_TOWER_SCHEMA)
    sampled = storage.materialize(
        sample_entries(read_tower_list(spark, tower_list_path), sample_size, seed)
    )
    is_saved = col("failed").eqNullSafe(False)
    enriched = sampled.join(
        weather_source.current(sampled), ["lat", "lon"], "left"
    ).withColumns({"saved": is_saved, "fetched_at": when(is_saved, col("fetched_at"))})
    result = storage.materialize(enriched.select(*SAMPLED_TOWER_SCHEMA.names))
    csv_table(spark, output_path).replace(
        result.filter("saved").drop("entry_id", "saved")
    )
    towers = result.select("tower_id", "saved").collect()
    for tower in towers:
        if not tower.saved:
            log.warning("No weather for tower %s", tower.tower_id)
    log.info(
        "%d of %d drawn towers have weather in %s",
        sum(t.saved for t in towers),
        len(towers),
        output_path,
    )
    return result
