"""Tests for the business rules, covering threshold boundaries and missing values."""

import math
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mastwatch.functions.geo import distance_m, has_coordinates, has_valid_coordinates
from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import hour_of_day, parse_timestamp, utc_date
from mastwatch.functions.towers import (
    health_score,
    operator_name,
    operator_rank,
    risk_level,
    risk_score,
)
from mastwatch.functions.values import percent
from mastwatch.functions.weather import impact_conclusion, weather_impact
from tests.support import make_inferred_df, collect_dicts


def assert_expression_cases(spark, column_names, expression, cases):
    """Assert the expression's result for each case, given as the input column values followed by the expected value."""
    df = make_inferred_df(spark, [dict(zip(column_names, case)) for case in cases])
    actual = [
        row["result"] for row in collect_dicts(df.select(expression.alias("result")))
    ]
    assert actual == [case[-1] for case in cases]


def is_true(condition):
    return condition.eqNullSafe(True)


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_is_valid_rejects_out_of_range_and_missing_values(spark):
    cases = [
        (-120.0, 0.01, 0, True),
        (0.0, 1e9, 10**6, True),
        (-120.01, 1.0, 1, False),
        (0.01, 1.0, 1, False),
        (-70.0, 0.0, 1, False),
        (-70.0, 1.0, -1, False),
        (None, 1.0, 1, False),
        (math.nan, 1.0, 1, False),
        (-70.0, math.nan, 1, False),
        (-70.0, math.inf, 1, False),
        (-70.0, 1.0, None, False),
    ]
    assert_expression_cases(
        spark,
        ["signal_strength", "latency_ms", "connected_users"],
        is_true(RULES.is_valid()),
        cases,
    )


def test_alert_type_uses_highest_severity_and_exclusive_thresholds(spark):
    cases = [
        (-90.01, 801, 0.9, 900.0, "OVERLOADED"),
        (-90.01, 800, 0.9, 900.0, "WEAK_SIGNAL"),
        (-90.0, 801, 0.0501, 900.0, "HIGH_DROP_RATE"),
        (-90.0, 801, 0.05, 200.01, "HIGH_LATENCY"),
        (-70.0, 1, None, 200.01, "HIGH_LATENCY"),
        (-70.0, 1, math.nan, 1.0, None),
        (-90.0, 801, 0.05, 200.0, None),
    ]
    column_names = [
        "signal_strength",
        "connected_users",
        "call_drop_rate",
        "latency_ms",
    ]
    assert_expression_cases(spark, column_names, RULES.alert_type(), cases)
    assert_expression_cases(
        spark,
        column_names,
        is_true(RULES.is_alerting()),
        [(*case[:-1], case[-1] is not None) for case in cases],
    )
    assert_expression_cases(
        spark,
        column_names,
        RULES.alert_type(otherwise="DEGRADED"),
        [(*cases[-1][:-1], "DEGRADED")],
    )


def test_high_latency_alone_is_not_degraded(spark):
    cases = [
        (-91.0, 0.0, 1.0, True),
        (-70.0, 0.06, 1.0, True),
        (-70.0, 0.0, 999.0, False),
    ]
    assert_expression_cases(
        spark,
        ["signal_strength", "call_drop_rate", "latency_ms"],
        RULES.is_degraded(),
        cases,
    )


def test_thresholds_are_configurable(spark):
    cases = [(-81.0, 0.0, True), (-80.0, 0.1, False)]
    assert_expression_cases(
        spark,
        ["signal_strength", "call_drop_rate"],
        Rules(weak_signal=-80, high_drop_rate=0.1).is_degraded(),
        cases,
    )


def test_weather_impact(spark):
    cases = [
        (5.1, 0.0, 0, "HIGH"),
        (None, 40.1, None, "HIGH"),
        (5.0, 40.0, 0, "MEDIUM"),
        (1.1, None, None, "MEDIUM"),
        (0.0, 20.1, 0, "MEDIUM"),
        (0.0, 0.0, 81, "MEDIUM"),
        (1.0, 20.0, 80, "LOW"),
        (None, None, None, "LOW"),
        (math.nan, math.inf, 0, "LOW"),
    ]
    assert_expression_cases(
        spark, ["rain", "wind_speed", "cloud_cover"], weather_impact(), cases
    )
    assert_expression_cases(
        spark,
        ["impact"],
        impact_conclusion("impact"),
        [("LOW", "Technical issue — not weather related")],
    )


def test_tower_lookups_require_exact_match(spark):
    radio_cases = [
        ("LTE", 100.0),
        ("UMTS", 75.0),
        ("GSM", 50.0),
        ("NR", 25.0),
        ("lte", 25.0),
        (None, 25.0),
    ]
    assert_expression_cases(spark, ["radio"], health_score(), radio_cases)
    assert_expression_cases(
        spark,
        ["operator"],
        operator_rank(),
        [("Vodafone", 1), ("e&", 2), ("Orange", 3), ("WE", 4), ("we", None)],
    )
    assert_expression_cases(
        spark,
        ["net"],
        operator_name(),
        [(1, "Orange"), (2, "Vodafone"), (3, "e&"), (4, "WE"), (5, None)],
    )


def test_risk_level_thresholds_are_inclusive(spark):
    assert_expression_cases(
        spark,
        ["pct"],
        risk_level("pct"),
        [(70.0, "LOW"), (69.99, "MEDIUM"), (40.0, "MEDIUM"), (39.99, "HIGH")],
    )
    assert_expression_cases(
        spark, ["pct"], risk_score("pct"), [(66.67, 33.33), (0.0, 100.0)]
    )


def test_percentages_round_half_up_exactly(spark):
    def exact_percent(numerator, denominator):
        return float(
            (Decimal(100 * numerator) / denominator).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )

    ratios = [
        (numerator, denominator)
        for denominator in (1, 3, 7, 32, 160, 800, 4000)
        for numerator in range(denominator + 1)
    ]
    assert_expression_cases(
        spark,
        ["part", "whole"],
        percent("part", "whole"),
        [(*ratio, exact_percent(*ratio)) for ratio in ratios],
    )


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    cases = [
        ("2026-02-11 07:00:01", utc_datetime(2026, 2, 11, 7, 0, 1)),
        ("2026-02-11T07:00:01.5Z", utc_datetime(2026, 2, 11, 7, 0, 1, 500_000)),
        ("2026-02-11T09:30:00.000001+02:30", utc_datetime(2026, 2, 11, 7, 0, 0, 1)),
        ("2026-02-11T07:00:00.1234567", None),
        ("2026-02-30 07:00:00", None),
        ("2026-02-11 24:00:00", None),
        ("2026-02-11 07:00:00\n", None),
        ("2026-02-11", None),
        ("1770793200", None),
        ("", None),
        (None, None),
    ]
    assert_expression_cases(spark, ["ts"], parse_timestamp("ts"), cases)


def test_windows_and_dates_use_utc_including_before_epoch(spark):
    end_of_day = utc_datetime(2026, 2, 10, 23, 59, 59, 999_999)
    pre_epoch = utc_datetime(1969, 12, 31, 23, 55)
    window_cases = [
        (end_of_day, utc_datetime(2026, 2, 10, 23, 50)),
        (pre_epoch, utc_datetime(1969, 12, 31, 23, 50)),
    ]
    assert_expression_cases(spark, ["event_time"], RULES.window_start(), window_cases)
    assert_expression_cases(
        spark,
        ["time"],
        utc_date("time"),
        [(end_of_day, end_of_day.date()), (pre_epoch, pre_epoch.date())],
    )


def test_hour_of_day_respects_daylight_saving_time(spark):
    assert_expression_cases(
        spark,
        ["time"],
        hour_of_day("time", "Africa/Cairo"),
        [(utc_datetime(2026, 2, 1, 22), 0), (utc_datetime(2026, 7, 1, 22), 1)],
    )


def test_zero_coordinates_are_treated_as_missing(spark):
    missing_cases = [
        (0.0, 31.0, False),
        (30.0, -0.0, False),
        (None, 31.0, False),
        (math.nan, 31.0, False),
    ]
    assert_expression_cases(
        spark,
        ["lat", "lon"],
        is_true(has_coordinates()),
        [*missing_cases, (95.0, 31.0, True)],
    )
    assert_expression_cases(
        spark,
        ["lat", "lon"],
        is_true(has_valid_coordinates()),
        [*missing_cases, (95.0, 31.0, False), (-90.0, 180.0, True)],
    )


def test_distance_handles_antimeridian(spark):
    cases = [
        ({"lat": 0.0, "lon": 179.5}, {"lat": 0.0, "lon": -179.5}, 111_195.0),
        ({"lat": 90.0, "lon": 1.0}, {"lat": -90.0, "lon": 7.0}, 20_015_087.0),
        ({"lat": 30.1, "lon": 31.2}, {"lat": 30.1, "lon": 31.2}, 0.0),
    ]
    assert_expression_cases(
        spark, ["one", "other"], F.round(distance_m(col("one"), col("other"))), cases
    )
