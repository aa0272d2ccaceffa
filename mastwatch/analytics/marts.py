"""Data marts built from the tower inventory, and planning reports based on the regional risk index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from mastwatch.analytics.readings import filter_valid_readings
from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.towers import (
    LOW_RISK_PCT,
    MEDIUM_RISK_PCT,
    RADIO_SCORES,
    health_score,
    operator_rank,
    radio_score,
    risk_level,
    risk_score,
)
from mastwatch.functions.values import floor_div, percent, sum_or_zero
from mastwatch.operators.columns import nullify_non_finite, filter_not_null
from mastwatch.operators.ordered import with_global_running_aggregates, total


def health_scores(towers: DataFrame) -> DataFrame:
    """Score each tower in the inventory by its radio technology."""
    return nullify_non_finite(
        towers.select("tower_id", "operator", "radio", "lat", "lon", "area")
    ).withColumns(
        {
            "radio_score": radio_score(),
            "operator_rank": operator_rank(),
            "health_score": health_score(),
        }
    )


def operator_performance(towers: DataFrame) -> DataFrame:
    """Compute each operator's radio technology mix and rank operators by LTE share; ties share a rank."""
    shares = {
        f"{r.lower()}_pct": percent(f"{r.lower()}_towers", "total_towers")
        for r in RADIO_SCORES
    }
    counts = towers.groupBy("operator").agg(
        *_radio_count_aggs("towers"), count_distinct("area").alias("areas")
    )
    # An unpartitioned window is safe here because there is only one row per operator.
    rank = F.rank().over(Window.orderBy(desc("lte_pct"))).cast("bigint")
    return (
        counts.withColumns(shares)
        .withColumns({"areas_covered": col("areas"), "performance_rank": rank})
        .drop("areas")
    )


def regional_risk(towers: DataFrame) -> DataFrame:
    """Compute each area's radio technology mix and rate its risk by the share of non-LTE towers."""
    return (
        towers.groupBy("area")
        .agg(*_radio_count_aggs("count"))
        .withColumn("lte_coverage_pct", percent("lte_count", "total_towers"))
        .withColumns(
            {
                "risk_level": risk_level("lte_coverage_pct"),
                "risk_score": risk_score("lte_coverage_pct"),
            }
        )
    )


def compute_alert_rate_by_risk(
    towers: DataFrame, readings: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Compute the alert rate per risk level; readings from areas without a rating are grouped as UNRATED."""
    area_ratings = regional_risk(filter_not_null(towers, "area")).select(
        "area", col("risk_level").alias("rating")
    )
    area_counts = (
        filter_valid_readings(readings, rules=rules)
        .groupBy("area")
        .agg(
            count("*").alias("readings"), count_if(rules.is_alerting()).alias("alerts")
        )
    )
    return (
        area_ratings.join(area_counts, "area", "full")
        .groupBy(coalesce("rating", lit("UNRATED")).alias("risk_level"))
        .agg(
            count("rating").alias("rated_areas"),
            count_if(col("area").isNotNull() & col("readings").isNotNull()).alias(
                "reporting_areas"
            ),
            sum_or_zero("readings").alias("readings"),
            sum_or_zero("alerts").alias("alerts"),
        )
        .withColumn("alert_share", try_divide("alerts", "readings"))
    )


def prioritize_lte_upgrades(towers: DataFrame) -> DataFrame:
    """Rank at-risk areas by priority, with the minimum LTE upgrades needed to lower each area's risk by one level."""
    is_high_risk = col("risk_level") == "HIGH"
    target_pct = when(is_high_risk, MEDIUM_RISK_PCT).otherwise(LOW_RISK_PCT)
    # The percentage is rounded to two decimals, so a value up to 0.005 below the target still meets it.
    lte_needed = -floor_div(-col("total_towers") * (target_pct * 200 - 1), 20_000)
    at_risk_areas = (
        regional_risk(filter_not_null(towers, "area"))
        .filter(col("risk_level") != "LOW")
        .withColumn("upgrades", lte_needed - col("lte_count"))
        .select("area", "risk_level", "total_towers", "lte_coverage_pct", "upgrades")
    )
    return with_global_running_aggregates(
        at_risk_areas,
        [is_high_risk.desc(), "upgrades", desc("total_towers"), "area"],
        {"priority": total(lit(1)), "upgrades_so_far": total("upgrades")},
    )


def _radio_count_aggs(suffix: str) -> list[Column]:
    per_radio = (
        count_if(col("radio") == r).alias(f"{r.lower()}_{suffix}") for r in RADIO_SCORES
    )
    return [count("*").alias("total_towers"), *per_radio]
