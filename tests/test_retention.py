"""Retention must roll up each expired reading exactly once, despite crashes and concurrent writes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mastwatch.cli.main import main
from mastwatch.functions.times import utc_date
from mastwatch.jobs.retention import (
    expire_events,
    build_hourly_history,
    open_summary_table,
)
from mastwatch.sources.tables import EVENT_DATE, Table, dated_table
from mastwatch.sources.work_table import WorkTable
from tests.support import time_at, crashing, make_df, make_reading, collect_tuples

# Hourly history of the `events` fixture after expiring with a cutoff at minute 30.
EXPECTED_HISTORY = [
    (1, None, 1, 0, 0, -70.0, 40.0, 100),
    (1, time_at(), 2, 1, 1, -80.0, 50.0, 700),
]


def make_dated_readings_df(spark, *readings):
    return make_df(spark, "tower_readings", readings).withColumn(
        EVENT_DATE, utc_date("event_time")
    )


def count_rows_on_disk(table):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(table.path).rglob("*.parquet")
    )


@pytest.fixture
def events(spark, tmp_path):
    table = WorkTable(spark, str(tmp_path / "events"), EVENT_DATE)
    duplicate_reading = make_reading()
    reading_at_cutoff = make_reading(
        time_at(30), signal_strength=-100.0, latency_ms=70.0, connected_users=700
    )
    table.append(
        make_dated_readings_df(
            spark,
            duplicate_reading,
            duplicate_reading,
            make_reading(None),
            reading_at_cutoff,
        )
    )
    return table


@pytest.fixture
def summaries(spark, tmp_path):
    return open_summary_table(spark, str(tmp_path / "summaries"))


def test_expire_events_is_idempotent(events, summaries):
    for _ in range(2):
        main(
            [
                "expire-events",
                events.path,
                summaries.path,
                "--before",
                "2026-02-10 12:30",
            ]
        )
        assert (events.version().number, summaries.version().number) == (2, 1)
    assert collect_tuples(build_hourly_history(events, summaries)) == EXPECTED_HISTORY


def test_crash_between_commits_does_not_double_count(events, summaries):
    with crashing(Table, "replace_partitions"):
        expire_events(events, summaries, time_at(60))
    assert collect_tuples(
        build_hourly_history(events, summaries), "folded", "kept"
    ) == [(0, 1), (0, 3)]
    expire_events(events, summaries, time_at(30))
    assert collect_tuples(build_hourly_history(events, summaries)) == EXPECTED_HISTORY


def test_expired_reading_appended_concurrently_is_rolled_up_in_next_run(
    spark, events, summaries, monkeypatch
):
    def append_then_replace(*args, original_replace=Table.replace_partitions, **kwargs):
        events.append(make_dated_readings_df(spark, make_reading(time_at(5))))
        original_replace(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "replace_partitions", append_then_replace)
        expire_events(events, summaries, time_at(30))
    assert collect_tuples(
        build_hourly_history(events, summaries), "folded", "kept"
    ) == [(1, 0), (2, 2)]
    expire_events(events, summaries, time_at(30))
    assert collect_tuples(
        build_hourly_history(events, summaries), "folded", "kept"
    ) == [(1, 0), (3, 1)]


def test_work_table_deletes_only_expired_files_it_wrote(spark, events, summaries):
    dated_table(spark, events.path).append(
        make_dated_readings_df(
            spark, make_reading(time_at(1)), make_reading(time_at(2))
        )
    )
    expire_events(events, summaries, time_at(30))
    assert count_rows_on_disk(events) == 7
    events.free_expired()
    assert (count_rows_on_disk(events), events.read().count()) == (3, 1)
