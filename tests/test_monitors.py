"""Streaming monitors must match the equivalent batch query regardless of input batching or crashes."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest

from mastwatch.operators import shares
from mastwatch.plans import monitors
from mastwatch.plans.sql import get_plan_sql
from mastwatch.sources.storage import ScratchSpace
from mastwatch.sources.tables import Table
from mastwatch.streaming import boards, throttle
from mastwatch.streaming.clock import default_late_counts_table, start_final_run
from mastwatch.streaming.dedup import (
    EVENT_HOUR,
    start_resend_dedup,
    unique_readings_table,
)
from mastwatch.streaming.episodes import start_alert_episodes
from mastwatch.streaming.silences import RESUMED_DAY, silence_board, start_silence_watch
from mastwatch.streaming.storms import start_storm_alerts, storm_board
from mastwatch.streaming.throttle import start_throttle
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_table,
    time_at,
    make_cell,
    collect_column,
    crashing,
    make_message,
    make_observation,
    make_reading,
    run_statement,
    table_traffic,
    collect_tuples,
    write_archive,
)

TABLES = make_edge_case_tables()

# Plan name -> (input table, output table factory, job start function).
ORDER_INDEPENDENT_JOBS = {
    "feed_throughput_stream": (
        "tower_messages",
        boards.minute_board,
        boards.start_feed_throughput,
    ),
    "tower_status_stream": (
        "tower_readings",
        boards.tower_board,
        boards.start_tower_status,
    ),
    "weather_latest_upsert": (
        "weather_observations",
        boards.tower_board,
        boards.start_latest_weather,
    ),
    "sliding_alert_rate_stream": (
        "tower_readings",
        boards.area_window_board,
        boards.start_alert_rates,
    ),
    "regional_risk_stream": (
        "cell_registry",
        boards.area_board,
        boards.start_regional_risk,
    ),
    "resend_dedup_stream": (
        "tower_readings",
        unique_readings_table,
        start_resend_dedup,
    ),
    "silent_towers_stream": ("tower_readings", silence_board, start_silence_watch),
}


def shuffle_rows(table):
    return random.Random(3).sample(TABLES[table], len(TABLES[table]))


def split_into_thirds(table, rows):
    batch_size = len(rows) // 3 + 1
    return [
        (table, rows[start : start + batch_size])
        for start in range(0, len(rows), batch_size)
    ]


def run_with_restarts(inbox, batches, start_job):
    """Restart the job for each input batch. The second run crashes after its first commit."""
    for index, (table, rows) in enumerate(batches):
        inbox.deliver(table, rows)
        if index == 1:
            with crashing(Table, "_commit"):
                start_job().awaitTermination()
        else:
            start_job().awaitTermination()


def expected_notifications(alerts, cooldown):
    notifications = []
    cooldown_end = time_at()
    suppressed_count = 0
    for alert in sorted(
        alerts, key=lambda row: (row["received_at"], row["reading_id"])
    ):
        if alert["received_at"] >= cooldown_end:
            notifications.append((alert["reading_id"], suppressed_count))
            cooldown_end = alert["received_at"] + cooldown
            suppressed_count = 0
        else:
            suppressed_count += 1
    return sorted(notifications)


def assert_matches_sql(df, archive, plan):
    assert_same_table(
        df.drop(EVENT_HOUR, RESUMED_DAY).toArrow(),
        run_statement(archive, get_plan_sql(plan)),
    )


@pytest.mark.parametrize("plan", ORDER_INDEPENDENT_JOBS)
def test_output_is_independent_of_order_and_batching(
    spark, inbox, awkward_archive, plan
):
    table, open_output, start_job = ORDER_INDEPENDENT_JOBS[plan]
    output = open_output(spark, inbox.path("output"))
    run_with_restarts(
        inbox,
        split_into_thirds(table, shuffle_rows(table)),
        lambda: start_job(inbox.stream(table), output, inbox.options),
    )
    assert_matches_sql(output.read(), awkward_archive, plan)


def test_late_alerts_are_merged_into_episodes(spark, inbox, awkward_archive):
    output = Table(spark, inbox.path("output"))

    def start_job():
        return start_alert_episodes(
            inbox.stream("tower_readings"), output, inbox.options, lateness=None
        )

    run_with_restarts(
        inbox,
        split_into_thirds("tower_readings", shuffle_rows("tower_readings")),
        start_job,
    )
    start_final_run(spark, inbox.options, start_job).awaitTermination()
    assert_matches_sql(output.read(), awkward_archive, "alert_episodes_stream")


def test_storm_alerts_tolerate_lag_in_either_stream(
    spark, inbox, awkward_archive, small_floods
):
    output = storm_board(spark, inbox.path("output"))
    weather = sorted(TABLES["weather_observations"], key=lambda row: row["fetched_at"])
    readings = shuffle_rows("tower_readings")
    batches = [
        ("weather_observations", weather[::2]),
        ("tower_readings", readings[40:]),
        ("weather_observations", weather[1::2]),
        ("tower_readings", readings[:40]),
    ]

    def start_job():
        streams = inbox.stream("weather_observations"), inbox.stream("tower_readings")
        return start_storm_alerts(*streams, output, inbox.options)

    run_with_restarts(inbox, batches, start_job)
    assert_matches_sql(output.read(), awkward_archive, "storm_alerts_stream")


def test_throttle_cooldowns_and_suppressed_counts_survive_restarts(
    spark, inbox, awkward_archive
):
    output = Table(spark, inbox.path("output"))
    sorted_readings = sorted(
        TABLES["tower_readings"],
        key=lambda row: (row["received_at"], row["reading_id"]),
    )
    batches = split_into_thirds("tower_readings", sorted_readings)
    # Simulate the broker redelivering part of the log.
    batches[2][1].extend(sorted_readings[:500])
    run_with_restarts(
        inbox,
        batches,
        lambda: start_throttle(inbox.stream("tower_readings"), output, inbox.options),
    )
    assert_matches_sql(output.read(), awkward_archive, "alert_throttle_stream")


def test_throttle_is_exact_for_alert_burst(spark, inbox):
    rng = random.Random(4)
    cooldown = timedelta(seconds=7, microseconds=300_001)
    alerts = [
        make_reading(
            time_at(microseconds=rng.randrange(120_000) * 1_000), signal_strength=-99.0
        )
        for _ in range(6_000)
    ]
    inbox.deliver("tower_readings", alerts)
    output = Table(spark, inbox.path("output"))
    start_throttle(
        inbox.stream("tower_readings"), output, inbox.options, cooldown
    ).awaitTermination()
    assert collect_tuples(
        output.read(), "reading_id", "held_before"
    ) == expected_notifications(alerts, cooldown)


def test_throttle_does_not_reprocess_all_readings_for_one_long_alert_chain(
    spark, inbox, monkeypatch
):
    single_alerts = [
        make_reading(tower_id=tower_id, latency_ms=300.0) for tower_id in range(2, 502)
    ]
    chained_alerts = [
        make_reading(time_at(30 * i), latency_ms=300.0) for i in range(20)
    ]
    inbox.deliver(
        "tower_readings",
        [*single_alerts, *chained_alerts, *(make_reading() for _ in range(2_000))],
    )
    staged_counts = []
    cached_counts = []
    original_stage = ScratchSpace.stage
    original_cache = throttle.kept

    def record_count(counts, df):
        counts.append(df.count())
        return df

    monkeypatch.setattr(
        ScratchSpace,
        "stage",
        lambda scratch, df: record_count(staged_counts, original_stage(scratch, df)),
    )
    monkeypatch.setattr(
        throttle, "kept", lambda df: original_cache(record_count(cached_counts, df))
    )
    output = Table(spark, inbox.path("output"))
    start_throttle(
        inbox.stream("tower_readings"), output, inbox.options
    ).awaitTermination()
    assert collect_tuples(output.read(), "reading_id", "held_before") == [
        (row["reading_id"], 0) for row in single_alerts + chained_alerts
    ]
    assert sum(staged_counts) < 6 * len(single_alerts + chained_alerts)
    assert max(cached_counts) <= len(single_alerts + chained_alerts) + 1


def test_throttle_resumes_alert_chains_of_any_length_after_restart(
    spark, inbox, small_floods
):
    rng = random.Random(5)
    cooldown = timedelta(minutes=30)
    output = Table(spark, inbox.path("output"))
    minutes_by_tower = [
        [30 * step for step in range(length)] + rng.choices(range(30 * length), k=9)
        for length in range(1, 20)
    ]
    alerts_by_tower = [
        [make_reading(time_at(m), tower_id=tower_id, latency_ms=300.0) for m in minutes]
        for tower_id, minutes in enumerate(minutes_by_tower)
    ]
    # The second batch falls within the cooldowns started by the first.
    for start, end in ((0, 275), (275, 299), (299, 600)):
        alerts = [
            row
            for tower_alerts in alerts_by_tower
            for row in tower_alerts
            if time_at(start) <= row["received_at"] < time_at(end)
        ]
        inbox.deliver("tower_readings", alerts)
        start_throttle(
            inbox.stream("tower_readings"), output, inbox.options
        ).awaitTermination()
    expected = sorted(
        notification
        for tower_alerts in alerts_by_tower
        for notification in expected_notifications(tower_alerts, cooldown)
    )
    assert collect_tuples(output.read(), "reading_id", "held_before") == expected


def test_throttle_handles_nulls_duplicates_and_batches_without_alerts(spark, inbox):
    def make_latency_alert(minute, **overrides):
        return make_reading(time_at(minute), latency_ms=300.0, **overrides)

    output, (first, tied, suppressed, second) = Table(spark, inbox.path("output")), map(
        make_latency_alert, (0, 0, 29, 30)
    )
    with_nulls = [
        make_latency_alert(1, tower_id=None),
        make_latency_alert(2, received_at=None),
        make_latency_alert(3, signal_strength=None),
        make_latency_alert(4, reading_id=None),
    ]
    last_batch = [suppressed, second, make_latency_alert(60, reading_id=None)]
    for readings in (
        [],
        [make_reading()],
        [first, first, tied, suppressed, suppressed, *with_nulls],
        last_batch,
    ):
        inbox.deliver("tower_readings", readings)
        start_throttle(
            inbox.stream("tower_readings"), output, inbox.options
        ).awaitTermination()
    notifications = collect_tuples(
        output.read(), "reading_id", "received_at", "held_before"
    )
    assert notifications == [
        (None, time_at(60), 0),
        (first["reading_id"], time_at(0), 0),
        (second["reading_id"], time_at(30), 3),
    ]
    assert default_late_counts_table(spark, inbox.options).read().isEmpty()


def test_throttle_matches_sql_for_interleaved_files(spark, inbox, awkward_archive):
    output, inbox.options = Table(spark, inbox.path("output")), replace(
        inbox.options, batch_limit=1
    )
    for table, rows in split_into_thirds(
        "tower_readings", shuffle_rows("tower_readings")
    ):
        inbox.deliver(table, rows)
    start_throttle(
        inbox.stream("tower_readings"), output, inbox.options
    ).awaitTermination()
    assert_matches_sql(output.read(), awkward_archive, "alert_throttle_stream")


def test_running_throttle_accepts_out_of_order_alerts_and_counts_late_ones(
    spark, inbox
):
    output = Table(spark, inbox.path("output"))
    options = replace(inbox.options, interval="0 seconds")
    first, second, too_late = (
        make_reading(time_at(seconds=offset), latency_ms=300.0)
        for offset in (0, 30, 10)
    )
    query = start_throttle(inbox.stream("tower_readings"), output, options)
    try:
        for readings in (
            [second],
            [first, make_reading(time_at(5))],
            [first, too_late],
        ):
            inbox.deliver("tower_readings", readings)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_column(output.read(), "reading_id") == [first["reading_id"]]
    assert collect_tuples(default_late_counts_table(spark, options).read()) == [
        (1, "HIGH_LATENCY", 1)
    ]


def test_ongoing_silence_is_reported_and_retracted_by_late_reading(spark, inbox):
    output = silence_board(spark, inbox.path("output"))

    def run_and_collect_silences(*readings):
        inbox.deliver("tower_readings", readings)
        start_silence_watch(
            inbox.stream("tower_readings"), output, inbox.options
        ).awaitTermination()
        return collect_tuples(
            output.read(), "tower_id", "last_seen", "resumed_at", "silent_s"
        )

    assert run_and_collect_silences(
        make_reading(time_at(0)), make_reading(time_at(20), tower_id=2)
    ) == [(1, time_at(0), None, 1200.0)]
    assert run_and_collect_silences(make_reading(time_at(25))) == [
        (1, time_at(0), time_at(25), 1500.0)
    ]
    assert run_and_collect_silences(make_reading(time_at(15))) == []


def test_watermark_closes_episodes(spark, inbox):
    output = Table(spark, inbox.path("output"))
    alerts = [make_reading(time_at(minute), latency_ms=300.0) for minute in (0, 15, 31)]
    for readings in (
        [*alerts, make_reading(time_at(40))],
        [make_reading(time_at(1), latency_ms=300.0), make_reading(time_at(2))],
    ):
        inbox.deliver("tower_readings", readings)
        query = start_alert_episodes(
            inbox.stream("tower_readings"), output, inbox.options, timedelta(minutes=5)
        )
        query.awaitTermination()
    assert collect_tuples(output.read(), "started_at", "ended_at", "alerts") == [
        (time_at(0), time_at(15), 2)
    ]
    assert collect_tuples(default_late_counts_table(spark, inbox.options).read()) == [
        (1, 1)
    ]


def test_watermark_evicts_old_windows_from_state_but_not_from_output(spark, inbox):
    output = boards.area_window_board(spark, inbox.path("output"))
    for minutes in ([0, 600], [1, 601]):
        inbox.deliver(
            "tower_readings", [make_reading(time_at(minute)) for minute in minutes]
        )
        query = boards.start_alert_rates(
            inbox.stream("tower_readings"), output, inbox.options, timedelta(hours=1)
        )
        query.awaitTermination()
    assert collect_column(output.read(), "readings") == [1, 1, 1, 2, 2, 2]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    assert collect_tuples(default_late_counts_table(spark, inbox.options).read()) == [
        (7, time_at(start), 1) for start in (-20, -10, 0)
    ]


def test_future_timestamp_does_not_drop_other_readings(spark, inbox):
    output = boards.area_window_board(spark, inbox.path("output"))
    future_time = time_at().replace(year=2099)
    for readings in (
        [make_reading(future_time, received_at=time_at()), make_reading(future_time)],
        [make_reading(time_at(1))] * 50,
    ):
        inbox.deliver("tower_readings", readings)
        query = boards.start_alert_rates(
            inbox.stream("tower_readings"), output, inbox.options, timedelta(seconds=10)
        )
        query.awaitTermination()
    assert collect_column(output.read(), "readings") == [2, 2, 2, 50, 50, 50]
    assert default_late_counts_table(spark, inbox.options).read().isEmpty()


def test_messages_for_closed_window_are_counted_as_late(spark, inbox):
    output = boards.minute_board(spark, inbox.path("output"))
    for minutes in ([0, 10], [0, 7, 8, 9]):
        inbox.deliver(
            "tower_messages", [make_message(time_at(minute)) for minute in minutes]
        )
        query = boards.start_feed_throughput(
            inbox.stream("tower_messages"), output, inbox.options, timedelta(minutes=2)
        )
        query.awaitTermination()
    assert collect_tuples(output.read(), "minute_start", "messages") == [
        (time_at(minute), 1) for minute in (0, 8, 9, 10)
    ]
    assert collect_tuples(default_late_counts_table(spark, inbox.options).read()) == [
        (time_at(0), 1),
        (time_at(7), 1),
    ]


def test_dedup_removes_resend_received_a_month_later(spark, inbox):
    output = unique_readings_table(spark, inbox.path("output"))
    month_later = time_at(30 * 24 * 60)
    resend = make_reading(received_at=month_later, call_drop_rate=-0.0)
    for readings in (
        [make_reading(call_drop_rate=0.0), make_reading(month_later, tower_id=2)],
        [resend, make_reading(tower_id=3)],
    ):
        inbox.deliver("tower_readings", readings)
        start_resend_dedup(
            inbox.stream("tower_readings"), output, inbox.options
        ).awaitTermination()
    assert collect_column(output.read(), "tower_id") == [1, 2, 3]


def test_dedup_replay_reads_each_reading_once(spark, tmp_path, monkeypatch):
    def start_and_record_query(*args, **kwargs):
        queries.append(start_resend_dedup(*args, **kwargs))
        return queries[-1]

    queries = []
    times = [None, time_at().replace(year=2000), time_at()]
    archive = write_archive(
        tmp_path, tower_readings=[make_reading(time) for time in times * 2]
    )
    monkeypatch.setattr(monitors, "start_resend_dedup", start_and_record_query)
    assert (
        collect_column(monitors.resend_dedup_stream(spark, archive), "event_time")
        == times
    )
    assert (
        sum(
            progress.numInputRows
            for query in queries
            for progress in query.recentProgress
        )
        == 6
    )


def test_backfill_deduplicates_across_batches_and_crashes(
    spark, inbox, awkward_archive
):
    def start_job():
        return start_resend_dedup(
            inbox.stream("tower_readings"), output, inbox.options, backfill=True
        )

    output = unique_readings_table(spark, inbox.path("output"))
    readings = shuffle_rows("tower_readings")
    run_with_restarts(
        inbox,
        [*split_into_thirds("tower_readings", readings), ("tower_readings", readings)],
        start_job,
    )
    assert_matches_sql(output.read(), awkward_archive, "resend_dedup_stream")


@pytest.mark.parametrize("backfill", [False, True])
def test_dedup_handles_edge_case_readings_without_event_hour_after_restart(
    spark, inbox, backfill
):
    output = unique_readings_table(spark, inbox.path("output"))
    times = (None, time_at().replace(year=2000))
    for rates in (
        [],
        [None, None, 0.0],
        [float("nan"), -0.0, 0.5],
        [0.5, float("inf")],
    ):
        readings = [
            make_reading(time, tower_id=None, operator=None, call_drop_rate=rate)
            for time in times
            for rate in rates
        ]
        inbox.deliver("tower_readings", readings * 2)
        start_resend_dedup(
            inbox.stream("tower_readings"), output, inbox.options, backfill
        ).awaitTermination()
    expected = [(time, rate) for time in times for rate in (None, 0.0, 0.5)]
    assert collect_tuples(output.read(), "event_time", "call_drop_rate") == expected


def make_daily_readings(day):
    """Return two alerting readings per tower: one on the given day and one with a null event time."""
    times = (time_at(day * 24 * 60), None)
    return [
        make_reading(time, tower_id=n, latency_ms=300.0 + day)
        for n in range(20)
        for time in times
    ]


@pytest.mark.parametrize(
    "plan",
    ["resend_dedup_stream", "silent_towers_stream", "regional_risk_stream", "storms"],
)
def test_incremental_batch_cost_does_not_grow_with_history(spark, inbox, plan):
    def start_storms(readings, output, options):
        return start_storm_alerts(
            inbox.stream("weather_observations"), readings, output, options
        )

    def measure_row_io(*days):
        cells = [make_cell(i, area=day) for day in days for i in range(20)]
        inbox.deliver(
            "weather_observations",
            [make_observation(time_at(day * 24 * 60), rain=9.0) for day in days],
        )
        inbox.deliver(
            table,
            (
                cells
                if table == "cell_registry"
                else [r for day in days for r in make_daily_readings(day)]
            ),
        )
        with table_traffic() as row_counts:
            start_job(
                inbox.stream(table),
                open_output(spark, inbox.path("output")),
                inbox.options,
            ).awaitTermination()
        return row_counts.total()

    table, open_output, start_job = ORDER_INDEPENDENT_JOBS.get(
        plan, ("tower_readings", storm_board, start_storms)
    )
    history_io = measure_row_io(*range(40))
    incremental_io = measure_row_io(40)
    assert incremental_io < history_io / 5


def test_dedup_splits_skewed_hour_into_bounded_files(spark, inbox, monkeypatch):
    monkeypatch.setattr(shares, "SHARE_ROWS", 200)
    busy_hour = [
        make_reading(time_at(0), latency_ms=1.0 + i)
        for i in range(2000)
        for _ in range(2)
    ]
    quiet_hour = [
        make_reading(time_at(120), tower_id=i) for i in range(30) for _ in range(2)
    ]
    inbox.deliver(
        "tower_readings",
        [*busy_hour, *quiet_hour, make_reading(None), make_reading(None)],
    )
    output = unique_readings_table(spark, inbox.path("output"))
    start_resend_dedup(
        inbox.stream("tower_readings"), output, inbox.options
    ).awaitTermination()
    file_counts_df = (
        output.read()
        .selectExpr("event_time", "input_file_name() AS file")
        .groupBy("event_time", "file")
        .count()
    )
    sizes = collect_tuples(file_counts_df, "count", "event_time")
    assert (
        sum(size for size, _ in sizes) == 2031 and max(size for size, _ in sizes) <= 200
    )
    assert (30, time_at(120)) in sizes and (1, None) in sizes


def test_dedup_handles_batch_with_only_null_event_times(spark, inbox):
    output = unique_readings_table(spark, inbox.path("output"))
    for _ in range(2):
        inbox.deliver("tower_readings", [make_reading(None), make_reading(None)])
        start_resend_dedup(
            inbox.stream("tower_readings"), output, inbox.options
        ).awaitTermination()
        assert collect_column(output.read(), "event_time") == [None]
