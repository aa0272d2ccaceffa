"""Approximate aggregations using sketches whose size does not grow with the data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from mastwatch.analytics.readings import filter_alerting_readings, filter_valid_readings
from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import DAY, HOUR, period_start
from mastwatch.functions.values import explode_records

# 2 ** 14 registers: about 8 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14
# The error of a frequent-items sketch with m counters is at most this factor times N / m.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5


def build_hourly_tower_sketches(readings: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Build a HyperLogLog sketch of the alerting towers per operator and hour."""
    return (
        filter_alerting_readings(readings, "tower_id", "event_time", rules=rules)
        .groupBy("operator", period_start("event_time", HOUR).alias("hour_start"))
        .agg(hll_sketch_agg("tower_id", _HLL_PRECISION).alias("sketch"))
    )


def estimate_affected_towers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct alerting towers per hour and per day. Overlapping sketches do not double-count towers."""
    periods = [
        {"grain": "hour", "period_start": col("hour_start")},
        {"grain": "day", "period_start": period_start("hour_start", DAY)},
    ]
    return (
        sketches.select(explode_records(periods), "operator", "sketch")
        .groupBy("grain", "period_start", "operator")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("towers_estimate"))
    )


def estimate_latency_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 2_000,
    rules: Rules = RULES,
) -> DataFrame:
    """Estimate latency quantiles per operator, radio and hour, with a rank error of up to about ``1 / accuracy``."""
    quantiles = percentile_approx(
        "latency_ms", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        filter_valid_readings(readings, "event_time", rules=rules)
        .groupBy(
            "operator", "radio", period_start("event_time", HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("readings"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_alert_heavy_hitters(
    readings: DataFrame,
    min_share: float = 0.005,
    max_error: float = 0.001,
    rules: Rules = RULES,
) -> DataFrame:
    """Find the towers and areas that raise at least ``min_share`` of all alerts, using frequent-items sketches.

    Counts are accurate to ``max_error`` of all alerts, so sources down to ``min_share - 2 * max_error`` may appear.
    """
    num_counters = 2 * math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    source_columns = {"tower": "tower_id", "area": "area"}
    top_sources = filter_alerting_readings(readings, rules=rules).agg(
        count("*").alias("alerts"),
        *(
            call_function(
                "approx_top_k", col(column), lit(top_k), lit(num_counters)
            ).alias(kind)
            for kind, column in source_columns.items()
        ),
    )
    return (
        top_sources.select(
            "alerts",
            explode_records(
                {"source_kind": kind, "top": col(kind)} for kind in source_columns
            ),
        )
        .select(
            "alerts", "source_kind", inline("top").alias("source_id", "alerts_estimate")
        )
        .filter(
            col("source_id").isNotNull()
            & (col("alerts_estimate") >= col("alerts") * (min_share - max_error))
        )
        .drop("alerts")
    )
