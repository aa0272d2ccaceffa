"""Forecast each tower's connected users for the next hour.

Towers differ in size but share the same daily seasonality. The model is therefore one growth factor per hour
of the day, fitted across all training towers and applied to each tower's current load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lead, lit, try_divide, when

from mastwatch.analytics.readings import deduplicate_readings, filter_valid_readings
from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import HOUR, hour_of_day, period_start, add_interval
from mastwatch.models.logistic import is_held_out
from mastwatch.operators.columns import filter_not_null
from mastwatch.sources.storage import materialize


def compute_hourly_load(readings: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compute mean users per tower and hour, plus the next hour's mean (null if that hour has no data)."""
    tower_window = Window.partitionBy("tower_id").orderBy("hour_start")
    has_next_hour = lead("hour_start").over(tower_window) == add_interval(
        "hour_start", HOUR
    )
    valid_readings = filter_valid_readings(
        readings, "tower_id", "event_time", rules=rules
    )
    return (
        deduplicate_readings(
            valid_readings,
            "tower_id",
            period_start("event_time", HOUR).alias("hour_start"),
            "connected_users",
        )
        .groupBy("tower_id", "hour_start", is_held_out())
        .agg(avg("connected_users").alias("avg_users"))
        .withColumn(
            "next_users", when(has_next_hour, lead("avg_users").over(tower_window))
        )
    )


def compute_hourly_growth(hourly_load: DataFrame) -> list[float]:
    """Return the next-hour load growth factor for each hour of the day, defaulting to 1 where undefined."""
    growth = try_divide(F.sum("next_users"), F.sum("avg_users")).alias("growth")
    growth_by_hour = dict(
        filter_not_null(hourly_load, "next_users")
        .groupBy(hour_of_day("hour_start"))
        .agg(growth)
        .dropna()
        .collect()
    )
    return [growth_by_hour.get(hour, 1.0) for hour in range(24)]


def forecast_load(readings: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return each tower's hourly load with a next-hour ``forecast``. Training excludes held-out towers."""
    hourly_load = materialize(compute_hourly_load(readings, rules))
    growth = lit(compute_hourly_growth(hourly_load.filter(~col("held_out"))))
    return hourly_load.withColumn(
        "forecast", col("avg_users") * growth[hour_of_day("hour_start")]
    )


def compute_forecast_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute error of the forecast and of a naive no-change baseline."""
    errors = forecasts.agg(
        avg(F.abs(col("forecast") - col("next_users"))).alias("model"),
        avg(F.abs(col("avg_users") - col("next_users"))).alias("no_change"),
    )
    return errors.first().asDict()
