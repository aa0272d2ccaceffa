"""Event table retention: roll up expired readings into hourly summaries per tower, then delete them.

Two tables are written, but the event table's commit is the only commit point. A run writes its summaries under the
next run number, and the commit that deletes the readings records that number. Readers ignore summaries with a higher
run number and a retry overwrites them, so no reading is ever lost or double-counted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.times import HOUR, period_start
from mastwatch.operators.columns import union_by_name
from mastwatch.sources.progress import MicroBatchId
from mastwatch.sources.tables import EVENT_DATE, Table

_JOB, _RUN = "retention", "run_no"
_TOWER_HOUR_KEY = ("tower_id", "hour_start")


def open_summary_table(spark: SparkSession, path: str) -> Table:
    """Open the summary table for one event table, partitioned by run number."""
    return Table(spark, path, partition_by=_RUN)


def expire_events(
    events: Table, summaries: Table, cutoff: datetime, rules: Rules = RULES
) -> None:
    """Roll up readings received before ``cutoff`` into the summaries, and delete them from the event table.

    Only date partitions with expired readings are rewritten. A streaming job may append concurrently; late-arriving
    expired readings are rolled up by the next run. Runs on the same table must not overlap.
    """
    is_expired = (col("received_at") < cutoff).eqNullSafe(True)
    run_number = events.version().batches.get(_JOB, 0) + 1

    def roll_up_expired(df: DataFrame) -> DataFrame:
        summaries.replace_partitions(
            _aggregate_hourly_totals(df.filter(is_expired), rules).withColumn(
                _RUN, lit(run_number)
            ),
            emptied=[run_number],
        )
        return df.filter(~is_expired)

    affected_dates = [
        row[EVENT_DATE]
        for row in events.read()
        .filter(is_expired)
        .select(EVENT_DATE)
        .distinct()
        .collect()
    ]
    events.rewrite(roll_up_expired, affected_dates, MicroBatchId(_JOB, run_number))


def build_hourly_history(
    events: Table, summaries: Table, rules: Rules = RULES
) -> DataFrame:
    """Return counts of rolled-up (``folded``) and raw (``kept``) readings per tower and hour, with combined metrics."""
    version = events.version()
    hourly_dfs = [
        _aggregate_hourly_totals(events.read(version.number), rules).withColumn(
            "is_folded", lit(False)
        )
    ]
    if last_run := version.batches.get(_JOB):
        hourly_dfs.append(
            summaries.read(partitions=range(1, last_run + 1)).withColumn(
                "is_folded", lit(True)
            )
        )
    total_count = F.sum("readings")
    rolled_up_count = F.sum(when(col("is_folded"), col("readings")).otherwise(0))
    return (
        union_by_name(*hourly_dfs)
        .groupBy(*_TOWER_HOUR_KEY)
        .agg(
            rolled_up_count.alias("folded"),
            (total_count - rolled_up_count).alias("kept"),
            F.sum("alerts").alias("alerts"),
            (F.sum("signal_total") / total_count).alias("avg_signal"),
            (F.sum("latency_total") / total_count).alias("avg_latency_ms"),
            F.max("max_users").alias("max_users"),
        )
    )


def _aggregate_hourly_totals(readings: DataFrame, rules: Rules) -> DataFrame:
    """Compute mergeable aggregates, so late readings can be combined with an hour's existing summary."""
    return readings.groupBy(
        "tower_id", period_start("event_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("readings"),
        count_if(rules.is_alerting()).alias("alerts"),
        F.sum("signal_strength").alias("signal_total"),
        F.sum("latency_ms").alias("latency_total"),
        F.max("connected_users").cast("bigint").alias("max_users"),
    )
