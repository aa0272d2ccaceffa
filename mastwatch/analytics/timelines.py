"""Per-tower time series analysis: stuck sensors, recovery times, signal drops and trends."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    greatest,
    lit,
    regr_slope,
    sqrt,
    try_divide,
    unix_micros,
    when,
)

from mastwatch.analytics.readings import (
    build_hot_tower_filter,
    deduplicate_readings,
    filter_valid_readings,
)
from mastwatch.functions.rules import RULES, Rules, has_plausible_clock
from mastwatch.functions.times import HOUR, to_micros, seconds_between
from mastwatch.operators.columns import filter_not_null
from mastwatch.operators.keyed import latest_per_key
from mastwatch.operators.ordered import (
    find_consecutive_runs,
    time_and_id_slice,
    time_slice,
    total,
    with_trailing_aggregates,
)
from mastwatch.operators.shares import choose_partition_count
from mastwatch.schemas import MEASURES


def stuck_sensors(
    readings: DataFrame, min_readings: int = 6, rules: Rules = RULES
) -> DataFrame:
    """Find runs in which a tower reports identical measures, after deduplicating by tower and event time."""
    valid = filter_valid_readings(readings, "tower_id", "event_time", rules=rules)
    deduplicated = latest_per_key(
        valid.select("tower_id", "event_time", "reading_id", *MEASURES.names),
        ["tower_id", "event_time"],
        ["reading_id"],
    )
    bucket = time_slice("event_time", build_hot_tower_filter(readings))
    return find_consecutive_runs(
        deduplicated, ["tower_id"], ["event_time"], bucket, MEASURES.names, min_readings
    ).select(
        "tower_id",
        col("first").alias("started_at"),
        col("last").alias("ended_at"),
        col("length").alias("readings"),
        *MEASURES.names,
    )


def compute_recovery_times(readings: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compute how often each tower started alerting and the time until its next healthy reading."""
    valid = filter_valid_readings(
        readings, "tower_id", "event_time", rules=rules
    ).filter(has_plausible_clock())
    states = deduplicate_readings(
        valid,
        "tower_id",
        "event_time",
        rules.is_alerting().eqNullSafe(True).alias("alerting"),
    )
    bucket = time_and_id_slice(
        readings,
        ["tower_id"],
        "event_time",
        "reading_id",
        build_hot_tower_filter(readings),
    )
    recovery_s = seconds_between("first", "next.first")
    return (
        find_consecutive_runs(
            states, ["tower_id"], ["event_time", "reading_id"], bucket, ["alerting"]
        )
        .filter("alerting")
        .groupBy("tower_id")
        .agg(
            F.count("*").alias("faults"),
            F.count("next").alias("recovered"),
            avg(recovery_s).alias("avg_recovery_s"),
            F.max(recovery_s).alias("max_recovery_s"),
            F.max(when(col("next").isNull(), col("first"))).alias("open_since"),
        )
    )


def compute_status_transitions(readings: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compute status transition counts and dwell times, showing whether an alert type tends to clear or escalate.

    A status is an alert type or OK. ``exit_share`` is the fraction of all transitions out of ``from_status``.
    """
    valid = filter_valid_readings(
        readings, "tower_id", "event_time", rules=rules
    ).filter(has_plausible_clock())
    states = deduplicate_readings(
        valid,
        "tower_id",
        "event_time",
        rules.alert_type(otherwise="OK").alias("status"),
    )
    bucket = time_and_id_slice(
        readings,
        ["tower_id"],
        "event_time",
        "reading_id",
        build_hot_tower_filter(readings),
    )
    total_exits = F.sum("transitions").over(Window.partitionBy("from_status"))
    return (
        filter_not_null(
            find_consecutive_runs(
                states, ["tower_id"], ["event_time", "reading_id"], bucket, ["status"]
            ),
            "next",
        )
        .groupBy(
            col("status").alias("from_status"), col("next.status").alias("to_status")
        )
        .agg(
            F.count("*").alias("transitions"),
            count_distinct("tower_id").alias("towers"),
            avg(seconds_between("first", "next.first")).alias("avg_dwell_s"),
        )
        .withColumn("exit_share", col("transitions") / total_exits)
    )


def detect_baseline_drops(
    readings: DataFrame,
    baseline_window: timedelta = HOUR,
    min_readings: int = 6,
    min_stddev: float = 0.5,
    z_threshold: float = -4.0,
    rules: Rules = RULES,
) -> DataFrame:
    """Find readings whose signal z-score over the tower's trailing ``baseline_window`` is below ``z_threshold``."""
    valid = filter_valid_readings(readings, "tower_id", "event_time", rules=rules)
    signal = col("signal_strength")
    count = col("baseline_readings")
    # Center on a typical value to reduce precision loss in the sum of squares.
    centered = signal - rules.weak_signal
    aggregates = {
        "baseline_readings": total(lit(1)),
        "sum": total(centered),
        "squares": total(centered * centered),
    }
    centered_mean = try_divide("sum", count)
    variance = try_divide(col("squares") - col("sum") * centered_mean, count - 1)
    deduplicated = deduplicate_readings(
        valid, "tower_id", "event_time", "signal_strength"
    )
    return (
        with_trailing_aggregates(
            deduplicated,
            ["tower_id"],
            "event_time",
            baseline_window,
            aggregates,
            build_hot_tower_filter(readings),
        )
        .withColumn("baseline_mean", centered_mean + rules.weak_signal)
        .withColumn("baseline_stddev", sqrt(greatest(variance, lit(0.0))))
        .withColumn(
            "z_score", try_divide(signal - col("baseline_mean"), "baseline_stddev")
        )
        .filter(
            (count >= min_readings)
            & (col("baseline_stddev") > min_stddev)
            & (col("z_score") < z_threshold)
        )
        .withColumn("above_limit", signal >= rules.weak_signal)
        .drop("sum", "squares")
    )


def detect_declining_signal(
    readings: DataFrame,
    min_timestamps: int = 24,
    slope_threshold: float = -0.2,
    rules: Rules = RULES,
) -> DataFrame:
    """Find towers with a signal slope below ``slope_threshold`` dB/hour and project the hours until it is weak.

    Distinct timestamps are counted separately from the regression. In a single aggregation, Spark would buffer and
    shuffle the regression state per timestamp instead of per tower.
    """
    valid = filter_valid_readings(
        readings, "tower_id", "event_time", rules=rules
    ).filter(has_plausible_clock())
    epoch_hours = unix_micros("event_time") / to_micros(HOUR)
    slope = regr_slope("signal_strength", epoch_hours)
    hours_to_limit = try_divide(
        rules.weak_signal - col("fitted_signal"), "slope_db_per_hour"
    )
    num_partitions = choose_partition_count(readings.sparkSession, readings.count())
    timestamps = (
        valid.select("tower_id", "event_time")
        .repartition(num_partitions, "tower_id", "event_time")
        .distinct()
    )
    return (
        deduplicate_readings(
            valid.repartition(num_partitions, "reading_id", "event_time"),
            "tower_id",
            "event_time",
            "signal_strength",
        )
        .groupBy("tower_id")
        .agg(
            F.count("*").alias("readings"),
            slope.alias("slope_db_per_hour"),
            (
                avg("signal_strength") + slope * (F.max(epoch_hours) - avg(epoch_hours))
            ).alias("fitted_signal"),
        )
        .join(
            timestamps.groupBy("tower_id").agg(F.count("*").alias("instants")),
            "tower_id",
        )
        .filter(
            (col("instants") >= min_timestamps)
            & (col("slope_db_per_hour") < slope_threshold)
        )
        .withColumn("hours_to_limit", greatest(lit(0.0), hours_to_limit))
        .drop("instants")
    )
