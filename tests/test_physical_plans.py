"""Check the physical plan properties that determine how the reports scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from mastwatch.analytics.inventory import enrich_with_inventory
from mastwatch.analytics.messages import valid_events
from mastwatch.plans.catalog import get_all_plans
from mastwatch.sources.archive import read_table
from mastwatch.sources.feeds import FolderFeed
from mastwatch.sources.tables import KeyedTable
from mastwatch.streaming.boards import start_feed_throughput
from mastwatch.streaming.detection import start_detection, tower_alerts
from tests.support import time_at, make_message, settings

ORDERED_REPORTS = [
    "alert_rate_by_weather",
    "alert_transitions",
    "registry_history",
    "signal_baseline_drops",
    "stuck_sensors",
    "tower_recovery_times",
]


@pytest.fixture
def explain(capsys):
    def get_plan_text(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan_text


@pytest.mark.parametrize("name", ORDERED_REPORTS)
def test_ordered_reports_avoid_python_udfs_nested_loop_joins_and_single_partitions(
    spark, awkward_archive, small_floods, explain, name
):
    plan = explain(get_all_plans()[name](spark, awkward_archive))
    assert re.findall("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan) == []


def test_validation_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, sample_archive, explain
):
    plan = explain(get_all_plans()["peak_hour_profile"](spark, sample_archive))
    (pushed_filters,), (read_schema,) = re.findall(
        "PushedFilters: (.*)", plan
    ), re.findall("ReadSchema: (.*)", plan)
    assert (
        "GreaterThanOrEqual(signal_strength,-120.0)" in pushed_filters
        and "IsNotNull(event_time)" in pushed_filters
    )
    assert "tower_id" not in read_schema and "call_drop_rate" not in read_schema


def test_payload_is_parsed_once_for_all_rules(spark, sample_archive, explain):
    alerts_df = tower_alerts(
        valid_events(read_table(spark, sample_archive, "tower_messages"))
    )
    assert explain(alerts_df).count("from_json(StructField") == 1


def detection(inbox, lateness):
    events_df = valid_events(inbox.stream("tower_messages"))
    return start_detection(
        events_df,
        FolderFeed(inbox.path("alerts")).publish,
        inbox.options,
        lateness=lateness,
    )


def throughput(inbox, lateness):
    output = KeyedTable(inbox.spark, inbox.path("board"), ["minute_start"])
    return start_feed_throughput(
        inbox.stream("tower_messages"), output, inbox.options, lateness
    )


@pytest.mark.parametrize("lateness", [None, timedelta(seconds=10)])
@pytest.mark.parametrize("start_job", [detection, throughput])
def test_multi_branch_job_reads_each_message_once(inbox, start_job, lateness):
    inbox.deliver(
        "tower_messages",
        [
            make_message(time_at(n), tower_id=n, signal_strength=-80.0 - n)
            for n in range(20)
        ],
    )
    query = start_job(inbox, lateness)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 20


def test_as_of_join_scans_each_table_once_without_hot_keys(
    spark, sample_archive, explain
):
    assert (
        explain(get_all_plans()["alert_rate_by_weather"](spark, sample_archive)).count(
            "ReadSchema"
        )
        == 2
    )


def test_skew_join_splits_hot_tower_when_inventory_is_too_large_to_broadcast(
    spark, sample_archive, explain
):
    readings_df = read_table(spark, sample_archive, "tower_readings").repartition(
        16, "reading_id"
    )
    skewed_df = readings_df.withColumn(
        "tower_id", when(col("reading_id") % 3 == 0, 1).otherwise(col("tower_id"))
    )
    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with settings(spark, cluster_like_conf):
        joined_df = enrich_with_inventory(
            skewed_df, read_table(spark, sample_archive, "tower_inventory")
        )
        joined_df.collect()
        assert "skew=true" in explain(joined_df, "simple")
