"""Weather enrichment of alerts and readings, and analysis of the weather's impact on the network."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from mastwatch import schemas
from mastwatch.analytics.readings import build_hot_tower_filter, filter_valid_readings
from mastwatch.functions.geo import has_coordinates
from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import HOUR, period_number
from mastwatch.functions.values import explode_records
from mastwatch.functions.weather import impact_conclusion, weather_impact
from mastwatch.operators.columns import (
    nullify_non_finite,
    filter_not_null,
    create_literal_df,
    union_by_name,
)
from mastwatch.operators.keyed import latest_per_key
from mastwatch.operators.moments import NUMERICAL_TOLERANCE
from mastwatch.operators.ordered import as_of_join

WEATHER_COLUMNS = tuple(schemas.WEATHER_VALUES.names)

# Observations are hourly, so this tolerates one missing observation.
WEATHER_MAX_AGE = timedelta(hours=2)

_OBSERVATION_ORDER = ("fetched_at", "observation_id")
_CORRELATION_METRICS = ("signal_strength", "latency_ms", "call_drop_rate")


def filter_geolocated_alerts(alerts: DataFrame) -> DataFrame:
    """Return the alerts that have coordinates, which excludes regional alerts."""
    return alerts.filter(has_coordinates()).select(
        *schemas.ENVELOPE.names, *schemas.TOWER_ALERT.names
    )


def enrich_alerts(alerts: DataFrame) -> DataFrame:
    """Nest the alerts' weather columns and their impact in a ``weather`` struct, and add a ``conclusion``."""
    return (
        alerts.withColumn(
            "weather",
            struct(*WEATHER_COLUMNS, weather_impact().alias("weather_impact")),
        )
        .withColumn("conclusion", impact_conclusion("weather.weather_impact"))
        .select(*schemas.ENRICHED_ALERT.names)
    )


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest observation for each tower, with ``weather_impact`` added."""
    latest = latest_per_key(
        nullify_non_finite(filter_not_null(observations, "tower_id")),
        ["tower_id"],
        _OBSERVATION_ORDER,
    )
    return latest.withColumn("weather_impact", weather_impact())


def with_observed_weather(
    df: DataFrame,
    observations: DataFrame,
    as_of_time: Column | str,
    hot: Column,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Add a ``weather`` struct holding the tower's latest observation at or before ``as_of_time``, or null.

    ``hot`` is a predicate matching the towers that are hot keys on either side of the as-of join.
    """
    history = observations.select(
        "tower_id", *_OBSERVATION_ORDER, "rain", "wind_speed", "cloud_cover"
    )
    return as_of_join(
        df,
        nullify_non_finite(history),
        ["tower_id"],
        as_of_time,
        _OBSERVATION_ORDER,
        "weather",
        hot,
        max_age,
    )


def alert_rate_by_weather(
    readings: DataFrame,
    observations: DataFrame,
    max_age: timedelta = WEATHER_MAX_AGE,
    rules: Rules = RULES,
) -> DataFrame:
    """Compute the alert rate per radio technology and weather impact (UNKNOWN if no observation matches)."""
    valid = filter_valid_readings(readings, rules=rules).select(
        "tower_id",
        "event_time",
        "radio",
        "signal_strength",
        rules.is_alerting().alias("alerting"),
    )
    impact = when(col("weather").isNull(), "UNKNOWN").otherwise(
        weather_impact("weather")
    )
    return (
        with_observed_weather(
            valid,
            observations,
            "event_time",
            build_hot_tower_filter(readings, observations),
            max_age,
        )
        .groupBy("radio", impact.alias("weather_impact"))
        .agg(
            count("*").alias("readings"),
            count_if("alerting").alias("alerts"),
            (count_if("alerting") / count("*")).alias("alert_share"),
            avg("signal_strength").alias("avg_signal"),
        )
    )


def compute_weather_correlations(
    readings: DataFrame, observations: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Compute the Pearson correlation of each weather column with each quality metric, over hourly tower means."""

    def compute_hourly_means(
        df: DataFrame, time_column: str, columns: tuple[str, ...]
    ) -> DataFrame:
        grouped = filter_not_null(df, "tower_id", time_column).groupBy(
            "tower_id", period_number(time_column, HOUR).alias("hour")
        )
        return grouped.agg(*(avg(name).alias(name) for name in columns))

    def has_variance(name: str) -> Column:
        return stddev_pop(name) > NUMERICAL_TOLERANCE * F.abs(avg(name))

    tower_hours = compute_hourly_means(
        filter_valid_readings(readings, rules=rules), "event_time", _CORRELATION_METRICS
    ).join(
        compute_hourly_means(
            nullify_non_finite(observations), "fetched_at", WEATHER_COLUMNS
        ),
        ["tower_id", "hour"],
    )
    column_pairs = [
        {"weather_value": w, "measure_name": m}
        for w in WEATHER_COLUMNS
        for m in _CORRELATION_METRICS
    ]
    points = tower_hours.select(
        explode_records(
            p | {"x": col(p["weather_value"]), "y": col(p["measure_name"])}
            for p in column_pairs
        )
    )
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return (
        union_by_name(
            filter_not_null(points, "x", "y"),
            create_literal_df(readings.sparkSession, column_pairs),
        )
        .groupBy("weather_value", "measure_name")
        .agg(
            count("x").alias("tower_hours"),
            when(has_variance("x") & has_variance("y"), pearson).alias("correlation"),
        )
    )
