"""Queries for the six dashboard panels, run against the serving store that the streaming and batch layers populate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from mastwatch.analytics import dashboard
from mastwatch.jobs.marts import MARTS
from mastwatch.sources.external import (
    CREATED_ON,
    ENRICHED_TABLE,
    REALTIME_TABLE,
    serving_table,
)

PANELS = (
    "map",
    "alerts",
    "weather",
    "operator_scores",
    "operator_performance",
    "regional_risk",
)


def read_panel(
    spark: SparkSession, serving_location: str, panel: str, since: date | None = None
) -> DataFrame:
    """Return a panel's rows in display order. ``serving_location`` is a folder or a ``jdbc:`` URL.

    If ``since`` is given, alerts stored before that date are not read.
    """

    def read_table(name: str) -> DataFrame:
        df = serving_table(spark, serving_location, name).read()
        return (
            df.filter(col(CREATED_ON) >= since)
            if since and CREATED_ON in df.columns
            else df
        )

    newest_first = [desc("created_at"), desc("received_at")]
    match panel:
        case "map":
            return dashboard.build_alert_map_from_serving(
                read_table(REALTIME_TABLE), read_table(ENRICHED_TABLE)
            )
        case "alerts":
            return read_table(REALTIME_TABLE).orderBy(*newest_first)
        case "weather":
            return read_table(ENRICHED_TABLE).orderBy(*newest_first)
        case "operator_scores":
            return dashboard.operator_scores(read_table("health_scores")).orderBy(
                desc("avg_health_score")
            )
        case "operator_performance" | "regional_risk":
            return read_table(panel).orderBy(desc(MARTS[panel].score))
    raise ValueError(f"unknown panel {panel!r}; choose from {PANELS}")
