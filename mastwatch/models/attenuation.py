"""Estimate signal attenuation, in decibels, due to rain, wind, cloud cover and peak hours."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mastwatch.analytics.readings import (
    build_hot_tower_filter,
    deduplicate_readings,
    filter_valid_readings,
)
from mastwatch.analytics.weather import WEATHER_MAX_AGE, with_observed_weather
from mastwatch.functions.rules import RULES, Rules
from mastwatch.operators.columns import (
    conform_to_schema,
    filter_not_null,
    create_literal_df,
)
from mastwatch.operators.moments import Moments
from mastwatch.schemas import BIGINT, DOUBLE, STRING, build_schema

TERMS = ("rain", "wind_speed", "cloud_cover", "is_peak_hour")

_RESULT_SCHEMA = build_schema(
    term=STRING, coefficient=DOUBLE, examples=BIGINT, r_squared=DOUBLE
)


def fit_signal_attenuation(
    readings: DataFrame, observations: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Regress signal strength on the weather at event time, returning a row for the intercept and each term.

    A single aggregation computes the covariances, which give the exact least-squares solution. Coefficients are
    null if the solution is not unique or the signal has zero variance.
    """
    valid = filter_valid_readings(
        readings, "tower_id", "event_time", "is_peak_hour", rules=rules
    )
    deduplicated = deduplicate_readings(
        valid,
        "tower_id",
        "event_time",
        "signal_strength",
        col("is_peak_hour").cast("int"),
    )
    hot_tower_filter = build_hot_tower_filter(readings, observations)
    with_weather = with_observed_weather(
        deduplicated, observations, "event_time", hot_tower_filter, WEATHER_MAX_AGE
    )
    examples = filter_not_null(
        with_weather.select("weather.*", "is_peak_hour", "signal_strength"), *TERMS
    )
    moments = Moments.from_row(
        examples.agg(*Moments.aggregates([*TERMS, "signal_strength"])).first()
    )
    coefficients, r_squared = _fit_least_squares(moments)
    rows = (
        {
            "term": term,
            "coefficient": coefficient,
            "examples": moments.count,
            "r_squared": r_squared,
        }
        for term, coefficient in zip(("intercept", *TERMS), coefficients)
    )
    return conform_to_schema(
        create_literal_df(readings.sparkSession, rows), _RESULT_SCHEMA
    )


def _fit_least_squares(moments: Moments) -> tuple[list[float | None], float | None]:
    """Regress the last column on the others and return the coefficients (intercept first) and R-squared."""
    features = moments.of(slice(None, -1))
    target = moments.of(slice(-1, None))
    if features.is_singular() or target.is_singular():
        return [None] * len(moments.mean), None
    cross_covariance = moments.covariance[:-1, -1]
    slopes = np.linalg.solve(features.covariance, cross_covariance)
    intercept = target.mean[0] - slopes @ features.mean
    return [float(intercept), *slopes.tolist()], float(
        slopes @ cross_covariance / target.covariance[0, 0]
    )
