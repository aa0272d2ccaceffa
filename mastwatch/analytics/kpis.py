"""Quality and load KPIs per tower, area, operator and hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    grouping_id,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from mastwatch.analytics.readings import deduplicate_readings, filter_valid_readings
from mastwatch.functions.geo import has_valid_coordinates
from mastwatch.functions.rules import (
    ALERT_TYPES,
    NETWORK_TIMEZONE,
    PEAK_HOURS,
    RULES,
    Rules,
    has_plausible_clock,
    has_plausible_drop_rate,
)
from mastwatch.functions.times import HOUR, hour_of_day, period_start, utc_date
from mastwatch.functions.values import sum_or_zero, map_values
from mastwatch.operators.columns import create_literal_df, union_by_name
from mastwatch.operators.keyed import top_per_key
from mastwatch.schemas import MEASURES

# Aggregation levels for the network totals, keyed by the grouping id of (hour, operator, radio).
_GROUPING_LEVELS = {0: "operator_radio", 1: "operator", 2: "radio", 3: "network"}


def peak_hour_profile(
    readings: DataFrame, timezone: str = NETWORK_TIMEZONE, rules: Rules = RULES
) -> DataFrame:
    """Aggregate load and quality per operator and local hour, and count incorrectly reported peak-hour flags."""
    return (
        filter_valid_readings(readings, "event_time", rules=rules)
        .withColumn("local_hour", hour_of_day("event_time", timezone))
        .withColumn("is_peak", col("local_hour").isin(*PEAK_HOURS))
        .groupBy("operator", "local_hour", "is_peak")
        .agg(
            count("*").alias("readings"),
            avg("signal_strength").alias("avg_signal"),
            avg("latency_ms").alias("avg_latency_ms"),
            avg("connected_users").alias("avg_users"),
            count_if(col("is_peak_hour") != col("is_peak")).alias("flag_mismatches"),
        )
    )


def compute_tower_daily_kpis(readings: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compute daily quality KPIs per tower; ``calm_share`` is the fraction of its windows without an alert."""
    weight = when(has_plausible_drop_rate(), col("connected_users"))
    valid_readings = filter_valid_readings(
        readings, "tower_id", "event_time", rules=rules
    )
    window_stats = (
        deduplicate_readings(valid_readings, "tower_id", "event_time", *MEASURES.names)
        .groupBy(
            "tower_id", utc_date("event_time").alias("event_date"), rules.window_start()
        )
        .agg(
            *_alert_count_aggs(rules.is_alerting()),
            F.sum("signal_strength").alias("signal_sum"),
            F.min("signal_strength").alias("min_signal"),
            F.sum("latency_ms").alias("latency_sum"),
            F.max("connected_users").alias("max_users"),
            F.sum(weight * col("call_drop_rate")).alias("drops"),
            F.sum(weight).alias("weight"),
        )
    )
    return window_stats.groupBy("tower_id", "event_date").agg(
        F.sum("readings").alias("readings"),
        F.sum("alerts").alias("alerts"),
        (F.sum("signal_sum") / F.sum("readings")).alias("avg_signal"),
        F.min("min_signal").alias("min_signal"),
        (F.sum("latency_sum") / F.sum("readings")).alias("avg_latency_ms"),
        F.max("max_users").alias("max_users"),
        try_divide(F.sum("drops"), F.sum("weight")).alias("weighted_drop_rate"),
        (count_if(col("alerts") == 0) / count("*")).alias("calm_share"),
    )


def find_busy_hours(readings: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Find each tower's daily busy hour for capacity planning, breaking ties by the latest hour.

    ``usual_users`` is the mean of the day's hourly averages. ``headroom_users`` is the overload threshold
    minus the busy hour's peak user count.
    """
    valid_readings = filter_valid_readings(
        readings, "tower_id", "event_time", rules=rules
    ).filter(has_plausible_clock())
    hour = period_start("event_time", HOUR).alias("busy_hour")
    is_alerting = rules.is_alerting().alias("alerting")
    busy_hour_cols = ("busy_hour", "busy_users", "peak_users", "busy_alert_share")
    return (
        deduplicate_readings(
            valid_readings, "tower_id", hour, "connected_users", is_alerting
        )
        .groupBy("tower_id", "busy_hour")
        .agg(
            avg("connected_users").alias("busy_users"),
            F.max("connected_users").alias("peak_users"),
            (count_if("alerting") / count("*")).alias("busy_alert_share"),
        )
        .groupBy("tower_id", utc_date("busy_hour").alias("event_date"))
        .agg(
            max_by(struct(*busy_hour_cols), struct("busy_users", "busy_hour")).alias(
                "busiest"
            ),
            avg("busy_users").alias("usual_users"),
        )
        .select("tower_id", "event_date", "busiest.*", "usual_users")
        .withColumn("headroom_users", rules.overload_users - col("peak_users"))
    )


def compute_network_totals(readings: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Count hourly readings, towers and alerts by operator and radio, with subtotals and a network total.

    Readings are pre-aggregated per tower and hour before the grouping sets expand the rows.
    """
    hour_col = "hour_start"
    alert_columns = {alert_type.lower(): alert_type for alert_type in ALERT_TYPES}
    tower_counts = (
        filter_valid_readings(readings, "event_time", rules=rules)
        .withColumn("alert_type", rules.alert_type())
        .groupBy(
            period_start("event_time", HOUR).alias(hour_col),
            "operator",
            "radio",
            "tower_id",
        )
        .agg(
            count("*").alias("readings"),
            *(
                count_if(col("alert_type") == alert_type).alias(name)
                for name, alert_type in alert_columns.items()
            ),
        )
    )
    grouping_sets = [
        [hour_col, "operator", "radio"],
        [hour_col, "operator"],
        [hour_col, "radio"],
        [hour_col],
    ]
    return (
        tower_counts.groupingSets(grouping_sets, hour_col, "operator", "radio")
        .agg(
            map_values(grouping_id(), _GROUPING_LEVELS).alias("breakdown"),
            count_distinct("tower_id").alias("towers"),
            *(F.sum(name).alias(name) for name in ("readings", *alert_columns)),
        )
        .select(
            hour_col,
            "breakdown",
            "operator",
            "radio",
            "readings",
            "towers",
            *alert_columns,
        )
    )


def rank_worst_towers(
    readings: DataFrame, top_n: int = 3, min_readings: int = 20, rules: Rules = RULES
) -> DataFrame:
    """Return the ``top_n`` towers by alert rate in each area, among those with at least ``min_readings``."""
    valid_readings = filter_valid_readings(readings, "area", "tower_id", rules=rules)
    candidates = (
        deduplicate_readings(
            valid_readings, "area", "tower_id", rules.is_alerting().alias("alerting")
        )
        .groupBy("area", "tower_id")
        .agg(*_alert_count_aggs(col("alerting")))
        .filter((col("readings") >= min_readings) & (col("alerts") > 0))
        .withColumn("alert_share", col("alerts") / col("readings"))
    )
    worst_first = [desc("alert_share"), desc("alerts"), "tower_id"]
    return top_per_key(
        candidates, ["area"], worst_first, top_n, "list_position"
    ).select("area", "list_position", "tower_id", "readings", "alerts", "alert_share")


def build_alert_heatmap(
    readings: DataFrame,
    cells_per_degree: Sequence[int] = (2, 16, 128),
    rules: Rules = RULES,
) -> DataFrame:
    """Compute alert density on a latitude/longitude grid for each zoom level."""
    resolution = col("cells_per_degree")
    return (
        filter_valid_readings(readings.filter(has_valid_coordinates()), rules=rules)
        .groupBy("lat", "lon", "tower_id")
        .agg(*_alert_count_aggs(rules.is_alerting()))
        .withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .groupBy(
            resolution,
            floor(col("lat") * resolution).cast("int").alias("cell_y"),
            floor(col("lon") * resolution).cast("int").alias("cell_x"),
        )
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("alerts").alias("alerts"),
            (F.sum("alerts") / F.sum("readings")).alias("alert_share"),
            count_distinct(when(col("alerts") > 0, col("tower_id"))).alias("towers"),
        )
        .filter(col("alerts") > 0)
    )


def sweep_alert_thresholds(
    readings: DataFrame,
    signal_limits: Sequence[int] = (-100, -95, -90, -85),
    drop_limits_pct: Sequence[int] = (3, 5, 8, 10),
    latency_limits: Sequence[int] = (150, 200, 250),
    rules: Rules = RULES,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each threshold combination against anomaly labels.

    Readings are pre-aggregated by the most lenient threshold that each measure breaches, so at most a few
    hundred rows are evaluated against the threshold grid.
    """

    def get_breached_limits(limits: Sequence[int], conditions: list[Column]) -> Column:
        return array(*(when(cond, limit) for limit, cond in zip(limits, conditions)))

    signal = col("signal_strength")
    drop_rate = col("call_drop_rate")
    latency = col("latency_ms")
    breach_levels = {
        "signal": array_min(
            get_breached_limits(
                signal_limits, [signal < limit for limit in signal_limits]
            )
        ),
        "drop": array_max(
            get_breached_limits(
                drop_limits_pct, [drop_rate > limit / 100 for limit in drop_limits_pct]
            )
        ),
        "latency": array_max(
            get_breached_limits(
                latency_limits, [latency > limit for limit in latency_limits]
            )
        ),
    }
    labelled = filter_valid_readings(readings, "is_anomaly", rules=rules).withColumns(
        breach_levels
    )
    breach_counts = (
        deduplicate_readings(labelled, "is_anomaly", *breach_levels)
        .groupBy("is_anomaly", *breach_levels)
        .count()
    )
    # Add a zero-count row so every combination appears even when there are no readings.
    sweep_df = union_by_name(
        breach_counts, create_literal_df(readings.sparkSession, [{"count": 0}])
    )
    threshold_grid = {
        "signal_limit": signal_limits,
        "drop_limit_pct": drop_limits_pct,
        "latency_limit": latency_limits,
    }
    for name, limits in threshold_grid.items():
        sweep_df = sweep_df.withColumn(name, explode(lit(list(limits))))
    is_flagged = (
        (col("signal") <= col("signal_limit"))
        | (col("drop") >= col("drop_limit_pct"))
        | (col("latency") >= col("latency_limit"))
    ).eqNullSafe(True)
    is_anomaly = col("is_anomaly")
    outcomes = {
        "hits": is_flagged & is_anomaly,
        "false_alarms": is_flagged & ~is_anomaly,
        "misses": ~is_flagged & is_anomaly,
        "quiet": ~is_flagged & ~is_anomaly,
    }
    return (
        sweep_df.groupBy(*threshold_grid)
        .agg(
            *(
                sum_or_zero(when(cond, col("count"))).alias(name)
                for name, cond in outcomes.items()
            )
        )
        .withColumn(
            "alert_precision", try_divide("hits", col("hits") + col("false_alarms"))
        )
        .withColumn("alert_recall", try_divide("hits", col("hits") + col("misses")))
    )


def _alert_count_aggs(is_alerting: Column) -> list[Column]:
    return [count("*").alias("readings"), count_if(is_alerting).alias("alerts")]
