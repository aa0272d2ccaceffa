"""Test reports on small inputs with hand-computed expected results."""

import re

import pytest

from mastwatch.analytics.delivery import detect_clock_faults
from mastwatch.analytics.kpis import find_busy_hours
from mastwatch.analytics.messages import compute_firmware_quality
from mastwatch.analytics.outages import detect_mast_faults
from mastwatch.analytics.readings import build_hot_tower_filter
from mastwatch.analytics.timelines import (
    compute_recovery_times,
    detect_declining_signal,
    compute_status_transitions,
)
from mastwatch.operators.ordered import time_and_id_slice
from tests.support import (
    time_at,
    collect_column,
    make_df,
    make_message,
    raw_message,
    make_reading,
    collect_tuples,
)

WEAK = {"signal_strength": -100.0}
SLOW = {"latency_ms": 300.0}


def test_clock_faults_report_intervals_and_ignore_single_outliers(spark):
    reset_time = time_at().replace(year=2000)
    clocks = {
        1: lambda minute: time_at(minute - 20 * (minute >= 15)),
        2: lambda minute: time_at(minute, 5 * (60 <= minute < 120)),
        3: lambda minute: (
            reset_time if minute == 30 else time_at(minute, 90 * (minute == 100))
        ),
        4: lambda minute: (
            reset_time if minute < 60 or minute >= 180 else time_at(minute)
        ),
    }
    rows = [
        make_reading(clock(m), tower_id=n, received_at=time_at(m))
        for n, clock in clocks.items()
        for m in range(0, 240, 5)
    ]
    assert collect_tuples(
        detect_clock_faults(make_df(spark, "tower_readings", rows))
    ) == [
        (1, "behind", time_at(60), time_at(240), True, 36, -1200.0),
        (2, "ahead", time_at(60), time_at(120), False, 12, 5.0),
        (4, "reset", time_at(0), time_at(60), False, 12, None),
        (4, "reset", time_at(180), time_at(240), True, 12, None),
    ]


def test_firmware_quality_uses_only_parseable_messages(spark):
    new_firmware = {"firmware": "2.0", "backhaul_mbps": 10}
    rows = [
        make_message(time_at(5), **new_firmware),
        make_message(time_at(6), **new_firmware, **SLOW),
        make_message(time_at(1)),
        raw_message("{"),
    ]
    rows += [
        make_message(time_at(7), connected_users=-1, firmware="2.0", backhaul_mbps=99)
    ] * 2
    assert collect_tuples(
        compute_firmware_quality(make_df(spark, "tower_messages", rows))
    ) == [
        (None, 1, 1, 0.0, 0.0, 40.0, None, time_at(1)),
        ("2.0", 1, 4, 0.5, 0.5, 170.0, 10.0, time_at(5)),
    ]


def test_busy_hour_is_chosen_by_mean_not_peak(spark):
    users_by_minute = {0: 700, 30: 100, 60: 500, 90: 600, 120: 250}
    rows = [
        make_reading(time_at(minute), connected_users=n, **(SLOW if n == 600 else {}))
        for minute, n in users_by_minute.items()
    ]
    assert collect_tuples(
        find_busy_hours(make_df(spark, "tower_readings", rows + rows[:1]))
    ) == [(1, time_at().date(), time_at(60), 550.0, 600, 0.5, 400.0, 200)]


def test_mast_fault_requires_multiple_degraded_cells_in_one_window(spark):
    first_window = [
        make_reading(time_at(1), **WEAK),
        make_reading(time_at(2), tower_id=2, operator="WE", **WEAK),
        make_reading(time_at(3), tower_id=3),
    ]
    second_window = [
        make_reading(time_at(11), **WEAK),
        make_reading(time_at(12), **WEAK),
        make_reading(time_at(13), tower_id=2, **SLOW),
    ]
    third_window = [
        make_reading(time_at(21), **WEAK),
        make_reading(time_at(22), tower_id=2, **WEAK),
        make_reading(time_at(23), tower_id=4, lat=29.0),
    ]
    assert collect_tuples(
        detect_mast_faults(
            make_df(
                spark, "tower_readings", first_window + second_window + third_window
            )
        )
    ) == [
        (30.0, 31.0, time_at(0), 3, 2, False),
        (30.0, 31.0, time_at(20), 2, 2, True),
    ]


def test_status_transitions_report_counts_and_time_in_previous_status(spark):
    overrides_by_minute = {0: {}, 5: WEAK, 10: WEAK, 20: SLOW, 25: WEAK, 30: {}}
    rows = [
        make_reading(time_at(minute), **overrides)
        for minute, overrides in overrides_by_minute.items()
    ]
    assert collect_tuples(
        compute_status_transitions(make_df(spark, "tower_readings", rows))
    ) == [
        ("HIGH_LATENCY", "WEAK_SIGNAL", 1, 1, 300.0, 1.0),
        ("OK", "WEAK_SIGNAL", 1, 1, 300.0, 1.0),
        ("WEAK_SIGNAL", "HIGH_LATENCY", 1, 1, 900.0, 0.5),
        ("WEAK_SIGNAL", "OK", 1, 1, 300.0, 0.5),
    ]


def test_readings_with_identical_timestamps_are_sliced_preserving_order(
    spark, small_floods
):
    readings_df = make_df(
        spark,
        "tower_readings",
        [make_reading(**(WEAK if i % 50 < 20 else {})) for i in range(500)],
    )
    slices = readings_df.groupBy(
        time_and_id_slice(
            readings_df,
            ["tower_id"],
            "event_time",
            "reading_id",
            build_hot_tower_filter(readings_df),
        )
    )
    assert max(collect_column(slices.count(), "count")) <= 12
    assert collect_tuples(
        compute_recovery_times(readings_df), "faults", "recovered"
    ) == [(10, 10)]


def test_signal_trend_aggregates_per_tower_and_deduplicates_timestamps(spark, capsys):
    def make_declining_readings(tower_id, hours):
        return [
            make_reading(
                time_at(60 * hour), tower_id=tower_id, signal_strength=-60.0 - hour
            )
            for hour in range(hours)
        ]

    redelivered = make_declining_readings(1, 24) * 2
    resent = make_declining_readings(2, 23) + make_declining_readings(2, 23)
    trends_df = detect_declining_signal(
        make_df(spark, "tower_readings", redelivered + resent)
    )
    trends_df.explain()
    assert set(
        re.findall(r"(\w+)#\w+\], functions=[^\n]*regr_slope", capsys.readouterr().out)
    ) == {"tower_id"}
    assert collect_tuples(trends_df) == [pytest.approx((1, 24, -1.0, -83.0, 7.0))]
