"""Plans that fetch weather for towers and report its impact on the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.analytics import coverage, weather
from mastwatch.analytics.sampling import sample_stratified_by_area
from mastwatch.functions.weather import weather_impact
from mastwatch.jobs.weather import sample_weather
from mastwatch.plans.replay import Replay
from mastwatch.sources.archive import read_table, table_path
from mastwatch.sources.weather import RecordedWeather, decode_responses


def weather_response_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw weather API responses into typed columns and add the impact level."""
    decoded = decode_responses(read_table(spark, data_dir, "weather_responses"))
    return decoded.withColumn("weather_impact", weather_impact())


def weather_hourly_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a random sample of 100 towers with the weather that the hourly job writes for them."""
    weather_source = RecordedWeather(table_path(data_dir, "weather_responses"))
    output_path = Replay(spark, data_dir).path("weather_latest")
    return sample_weather(
        spark,
        table_path(data_dir, "tower_inventory"),
        weather_source,
        output_path,
        seed=seed,
    )


def weather_stratified_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample 5% of towers for the weather fetch, stratified so that every area is covered."""
    return sample_stratified_by_area(
        read_table(spark, data_dir, "tower_inventory"), seed=seed
    )


def nearest_weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tower in the inventory to the latest weather of the nearest tower with an observation."""
    return coverage.join_nearest_weather(
        read_table(spark, data_dir, "tower_inventory"),
        _read_observations(spark, data_dir),
    )


def alert_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert rates by weather impact level (low, medium, high) and radio technology."""
    readings = read_table(spark, data_dir, "tower_readings")
    return weather.alert_rate_by_weather(readings, _read_observations(spark, data_dir))


def weather_kpi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each weather variable with signal strength, latency and call drop rate."""
    readings = read_table(spark, data_dir, "tower_readings")
    return weather.compute_weather_correlations(
        readings, _read_observations(spark, data_dir)
    )


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_observations")
