"""Delivery metrics for readings: ingestion lag, late data by watermark delay, and clock faults."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lead,
    shiftright,
    struct,
    unix_micros,
    when,
)

from mastwatch.analytics.readings import deduplicate_readings, filter_valid_readings
from mastwatch.functions.rules import RULES, Rules, has_plausible_clock
from mastwatch.functions.times import (
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    period_number,
    period_start,
    seconds_between,
    add_interval,
)
from mastwatch.functions.values import explode_records, sum_or_zero
from mastwatch.operators.columns import filter_not_null
from mastwatch.operators.keyed import lookup_join
from mastwatch.operators.ordered import maximum, with_running_aggregates, total

LAG_TARGET = timedelta(milliseconds=150)

# Lags are ranked in buckets of at most 2 ** _BUCKET_BITS distinct values.
_BUCKET_BITS = 22


def audit_late_readings(
    readings: DataFrame,
    delays_s: Sequence[int] = (0, 10, 60, 600, 3600),
    rules: Rules = RULES,
) -> DataFrame:
    """For each watermark delay, count the readings that would be late or dropped because their window had closed.

    Lateness is measured against the maximum event time seen before the reading arrived (the ``front`` column).
    """
    arrivals = filter_valid_readings(readings, "event_time", rules=rules).select(
        "tower_id", "event_time", "received_at"
    )
    sort_keys = [
        period_number("received_at", HOUR),
        period_number("received_at", SECOND),
        unix_micros("received_at"),
    ]
    with_max_event_time = with_running_aggregates(
        arrivals,
        [],
        sort_keys,
        {"front": maximum("event_time")},
        inclusive=False,
        ties=True,
    )
    lateness_us = micros_between("event_time", "front")
    past_window_us = micros_between(
        add_interval(rules.window_start(), rules.window), "front"
    )
    # Only readings that could be dropped need per-tower counts; the rest are grouped under a null key.
    tower_counts = with_max_event_time.groupBy(
        when(past_window_us >= 0, col("tower_id")).alias("tower_id")
    ).agg(
        count("*").alias("readings"),
        *(
            count_if(lateness_us > to_micros(delay * SECOND)).alias(f"late_{delay}")
            for delay in delays_s
        ),
        *(
            count_if(past_window_us >= to_micros(delay * SECOND)).alias(
                f"dropped_{delay}"
            )
            for delay in delays_s
        ),
    )
    return tower_counts.select(
        explode_records(
            {
                "delay_s": delay,
                "readings": sum_or_zero("readings"),
                "late": sum_or_zero(f"late_{delay}"),
                "dropped": sum_or_zero(f"dropped_{delay}"),
                "towers_hit": count(when(col(f"dropped_{delay}") > 0, col("tower_id"))),
            }
            for delay in delays_s
        )
    )


def compute_lag_percentiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    target: timedelta = LAG_TARGET,
) -> DataFrame:
    """Compute exact percentiles of the lag from event time to arrival, per operator and arrival hour.

    Spark's exact percentile holds a group's values in one task's memory. This builds a lag histogram and
    computes cumulative counts in buckets instead, so it handles skew such as one operator sending half the feed.
    """
    group_key = struct(
        "operator", period_start("received_at", HOUR).alias("hour_start")
    )
    lag = col("lag")
    histogram = (
        deduplicate_readings(
            filter_not_null(readings, "event_time"),
            group_key.alias("group"),
            micros_between("event_time", "received_at").alias("lag"),
        )
        .groupBy("group", "lag")
        .count()
    )
    group_stats = histogram.groupBy("group").agg(
        F.sum("count").alias("readings"),
        F.max(lag).alias("max_us"),
        sum_or_zero(when((lag >= 0) & (lag < to_micros(target)), col("count"))).alias(
            "on_target"
        ),
    )
    sort_keys = [shiftright(lag, 2 * _BUCKET_BITS), shiftright(lag, _BUCKET_BITS), lag]
    ranked = with_running_aggregates(
        histogram, ["group"], sort_keys, {"position": total("count")}
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("position") * 100 >= col("readings") * percent, lag))

    percentile_cols = {f"p{percent}_us": percent for percent in percentiles}
    return (
        lookup_join(ranked, group_stats, ["group"], "inner")
        .groupBy(*group_stats.columns)
        .agg(
            *(
                percentile(percent).alias(name)
                for name, percent in percentile_cols.items()
            )
        )
        .select("group.*", "readings", *percentile_cols, "max_us", "on_target")
    )


def detect_clock_faults(
    readings: DataFrame, tolerance: timedelta = SECOND, min_readings: int = 6
) -> DataFrame:
    """Find intervals in which a tower's clock was reset or skewed from the broker's by more than ``tolerance``.

    A clock that is ahead closes windows early for all towers; one that is behind makes its own readings late.
    Each arrival hour with at least ``min_readings`` is classified independently. It is reset or ahead if most of
    its readings are. Since delivery only adds delay, it is behind if even the minimum lag exceeds the tolerance;
    that reading also gives ``offset_s``. Consecutive classified hours with the same fault form one interval, and
    ``lasts`` is true if no classified hour follows it.
    """
    lead_s = col("lead_s")
    tolerance_s = tolerance.total_seconds()
    clock_offset = when(
        has_plausible_clock(), seconds_between("received_at", "event_time")
    ).alias("lead_s")
    fault = (
        when(2 * count("lead_s") < count("*"), "reset")
        .when(2 * count_if(lead_s > tolerance_s) > count("*"), "ahead")
        .when(F.max(lead_s) < -tolerance_s, "behind")
    )
    tower_window = Window.partitionBy("tower_id").orderBy("hour")
    hourly_status = (
        deduplicate_readings(
            filter_not_null(readings, "tower_id", "event_time"),
            "tower_id",
            "received_at",
            clock_offset,
        )
        .groupBy("tower_id", period_start("received_at", HOUR).alias("hour"))
        .agg(
            fault.alias("fault"),
            count("*").alias("readings"),
            F.max(lead_s).alias("offset_s"),
        )
        .filter(col("readings") >= min_readings)
        .withColumn(
            "begins", ~col("fault").eqNullSafe(F.lag("fault").over(tower_window))
        )
        .withColumns(
            {
                "spell": count_if("begins").over(tower_window),
                "lasts": lead("hour").over(tower_window).isNull(),
            }
        )
    )
    return (
        filter_not_null(hourly_status, "fault")
        .groupBy("tower_id", "fault", "spell")
        .agg(
            F.min("hour").alias("since"),
            add_interval(F.max("hour"), HOUR).alias("until"),
            F.max("lasts").alias("lasts"),
            F.sum("readings").alias("readings"),
            F.max(when(col("fault") != "reset", col("offset_s"))).alias("offset_s"),
        )
        .drop("spell")
    )
