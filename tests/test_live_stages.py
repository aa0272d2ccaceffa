"""Tests for the streaming stages under restarts, crashes and late data. Malformed payloads are synthetic."""

import json
import time
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit, udf

from mastwatch import schemas
from mastwatch.analytics.messages import valid_events
from mastwatch.jobs.dashboard import read_panel
from mastwatch.plans.live import regional_outages_live
from mastwatch.plans.replay import partitions_for_batch
from mastwatch.sources.feeds import FolderFeed
from mastwatch.sources.progress import StreamOptions
from mastwatch.sources.storage import get_shared_dir
from mastwatch.sources.tables import Table
from mastwatch.sources.weather import LiveWeather, RecordedWeather
from mastwatch.streaming.chain import STAGES, LivePipeline, LiveOutputs
from mastwatch.streaming.clock import start_final_run
from mastwatch.streaming.detection import start_detection, tower_alerts
from mastwatch.streaming.direct import DirectServing
from mastwatch.streaming.enrichment import start_enrichment
from tests.support import (
    time_at,
    collect_column,
    crashing,
    make_message,
    raw_message,
    make_response,
    settings,
    table_traffic,
    collect_tuples,
    write_archive,
)


@pytest.fixture
def chain(spark, inbox):
    responses = [
        make_response(time_at(-60), rain=9.0),
        make_response(time_at(-60), lat=30.5, cloud_cover=2**32 - 1),
        make_response(time_at(-60), lat=30.6, rain=9.0),
        make_response(time_at(-30), lat=30.6, status=None),
    ]
    inbox.deliver("weather_responses", responses)
    weather = RecordedWeather(inbox.path("weather_responses.parquet"))
    outputs = LiveOutputs.under(spark, inbox.path("out"))
    return LivePipeline(
        spark, inbox.feed("tower_messages"), weather, outputs, inbox.options
    )


class DetectionHarness:
    """Runs detection with the production watermark delay, restarting the query for each input batch."""

    def __init__(self, inbox):
        self.inbox = inbox
        self.feed = FolderFeed(inbox.path("alerts"))
        self.late_counts = Table(inbox.spark, inbox.path("late"))

    def start(self):
        events_df = valid_events(self.inbox.stream("tower_messages"))
        return start_detection(
            events_df,
            self.feed.publish,
            self.inbox.options,
            late_counts=self.late_counts,
        )

    def take(self, *messages):
        self.inbox.deliver("tower_messages", messages)
        self.start().awaitTermination()

    def alerts(self, level):
        return self.feed.read(self.inbox.spark, schemas.ALERT).filter(
            f"alert_level = '{level}'"
        )

    def outages(self):
        return collect_tuples(
            self.alerts("REGIONAL"), "window_start", "affected_towers", "avg_signal"
        )


def make_weak_signal_messages(timestamp, *tower_ids, **overrides):
    return [
        make_message(
            timestamp, **{"tower_id": tower_id, "signal_strength": -100.0} | overrides
        )
        for tower_id in tower_ids
    ]


def test_validation_is_exactly_once_after_crash_between_sink_writes(
    spark, inbox, chain
):
    valid = make_message()
    malformed = raw_message('{"tower_id": 1, "sig')
    out_of_range = make_message(connected_users=-1)
    inbox.deliver("tower_messages", [valid, malformed])
    with crashing(FolderFeed, "publish"):
        chain.run(["validation"])
    inbox.deliver("tower_messages", [out_of_range])
    chain.run(["validation"])
    chain.run(["validation"])
    assert collect_column(
        chain.outputs.valid_events.read(spark, schemas.VALID_EVENT), "message_id"
    ) == [valid["message_id"]]
    assert collect_tuples(
        chain.outputs.dead_letters.read(spark, schemas.DEAD_LETTER), "route", "payload"
    ) == [
        ("malformed", malformed["payload"]),
        ("out_of_range", out_of_range["payload"]),
    ]


def test_outage_is_published_once_when_window_closes(inbox):
    detector = DetectionHarness(inbox)
    # Repeated and null tower IDs affect the mean but not the tower count; high-latency alerts affect neither.
    first_batch = (
        make_weak_signal_messages(time_at(1), 1, 1, 2)
        + make_weak_signal_messages(time_at(2), None, signal_strength=-110.0)
        + [make_message(time_at(3), latency_ms=900.0)]
    )
    detector.take(*first_batch, make_message(time_at(10, 9)))
    assert (detector.alerts("TOWER").count(), detector.outages()) == (5, [])

    # A late event within the watermark delay still counts, and even a healthy reading can close the window.
    detector.take(
        *make_weak_signal_messages(time_at(9, 59), 3), make_message(time_at(10, 10))
    )
    assert detector.outages() == [(time_at(0), 3, -102.0)]

    detector.take(
        *make_weak_signal_messages(time_at(5), 4, 5, 6),
        *make_weak_signal_messages(time_at(11), 1, 2, 3),
    )
    assert (detector.alerts("TOWER").count(), detector.outages()) == (
        12,
        [(time_at(0), 3, -102.0)],
    )
    assert collect_tuples(detector.late_counts.read()) == [(7, "Orange", time_at(0), 3)]

    with crashing(FolderFeed, "publish", call=2):
        start_final_run(inbox.spark, inbox.options, detector.start).awaitTermination()
    detector.start().awaitTermination()
    assert detector.outages() == [(time_at(0), 3, -102.0), (time_at(10), 3, -100.0)]


def test_future_timestamp_does_not_close_windows_early(inbox):
    detector = DetectionHarness(inbox)
    detector.take(
        *make_weak_signal_messages(time_at(1), 1, 2),
        *make_weak_signal_messages(time_at(2), 9, ts="2099-01-01 00:00:00"),
    )
    detector.take(*make_weak_signal_messages(time_at(3), 3), make_message(time_at(30)))
    assert detector.outages() == [(time_at(0), 3, -100.0)]
    assert detector.late_counts.read().isEmpty()


def test_tower_with_clock_skew_is_counted_in_outage(inbox):
    detector = DetectionHarness(inbox)
    detector.take(
        *make_weak_signal_messages(time_at(1), 1, 2),
        *make_weak_signal_messages(time_at(1), 3, ts=time_at(3).isoformat()),
        make_message(time_at(30)),
    )
    assert detector.outages() == [(time_at(0), 3, -100.0)]


def test_final_run_rejects_processing_time_trigger(spark, inbox):
    with pytest.raises(ValueError, match="no end of input"):
        start_final_run(
            spark,
            replace(inbox.options, interval="1 second"),
            DetectionHarness(inbox).start,
        )


def test_landing_quarantines_null_tower_ids_and_recovers_from_crash(inbox, chain):
    inbox.deliver(
        "tower_messages",
        [
            make_message(),
            make_message(tower_id=None),
            make_message(tower_id=2, ts="unreadable"),
        ],
    )
    with crashing(Table, "append"):
        chain.run(["validation", "landing"])
    inbox.deliver("tower_messages", [make_message(time_at(24 * 60), tower_id=3)])
    chain.run(["validation", "landing"])
    assert collect_tuples(
        chain.outputs.event_table.read(), "tower_id", "event_date"
    ) == [
        (1, time_at().date()),
        (2, None),
        (3, time_at().date() + timedelta(days=1)),
    ]
    assert collect_column(chain.outputs.quarantined_events.read(), "reason") == [
        "tower_id is missing"
    ]


def test_end_to_end_from_raw_feed_to_dashboard(spark, inbox, chain):
    lat_by_tower = {1: 30.0, 2: 30.5, 3: 30.6, 4: 30.7, 5: 0.0}
    inbox.deliver(
        "tower_messages",
        [
            message
            for tower_id, lat in lat_by_tower.items()
            for message in make_weak_signal_messages(time_at(1), tower_id, lat=lat)
        ],
    )
    chain.run(end_of_input=True)
    outputs = chain.outputs

    lines = [
        line
        for path in (inbox.folder / "out/enriched").rglob("*.json")
        for line in path.read_text().splitlines()
    ]
    weather_by_tower = {
        alert["tower_id"]: alert["weather"] for alert in map(json.loads, lines)
    }
    unknown_weather = dict.fromkeys(schemas.WEATHER_VALUES.names) | {
        "weather_impact": "LOW"
    }
    assert sorted(weather_by_tower) == [1, 2, 3, 4]
    assert weather_by_tower[3] == weather_by_tower[4] == unknown_weather

    assert collect_tuples(
        outputs.enriched_table.read(), "tower_id", "weather_impact", "rain"
    ) == [
        (1, "HIGH", 9.0),
        (3, "LOW", None),
        (4, "LOW", None),
    ]
    assert collect_tuples(outputs.quarantined_alerts.read(), "tower_id", "reason") == [
        (2, "cloud_cover does not fit an int")
    ]
    realtime_df = outputs.realtime_table.read()
    assert len(
        set(collect_column(realtime_df, "alert_id"))
    ) == 6 and None not in collect_column(realtime_df, "created_at")
    assert collect_tuples(
        realtime_df.filter("tower_id IS NULL"), "area", "alert_type", "lat"
    ) == [(7, "REGIONAL_OUTAGE", None)]
    colours = collect_tuples(
        read_panel(spark, inbox.path("out"), "map"), "tower_id", "colour"
    )
    assert colours == [(1, "purple"), (2, "yellow"), (3, "yellow"), (4, "yellow")]


def test_enrichment_and_serving_tables_recover_from_crash(inbox, chain):
    inbox.deliver(
        "tower_messages",
        make_weak_signal_messages(time_at(1), 1)
        + make_weak_signal_messages(time_at(1), 2, lat=30.5),
    )
    chain.run(["validation", "detection"])
    publish = (FolderFeed, "publish")
    append = (Table, "append")
    for stage, crash_target in {
        "enrichment": publish,
        "enriched_table": append,
        "realtime_table": append,
    }.items():
        with crashing(*crash_target):
            chain.run([stage])
        chain.run([stage])
    assert collect_column(chain.outputs.realtime_table.read(), "tower_id") == [1, 2]
    assert collect_column(chain.outputs.enriched_table.read(), "tower_id") == [1]
    assert collect_column(chain.outputs.quarantined_alerts.read(), "tower_id") == [2]


def test_restart_appends_to_serving_table_and_new_checkpoint_overwrites_it(
    inbox, chain
):
    stages = ["validation", "detection", "realtime_table"]
    for tower_id in (1, 2):
        inbox.deliver("tower_messages", make_weak_signal_messages(time_at(1), tower_id))
        chain.run(stages)
    assert collect_column(chain.outputs.realtime_table.read(), "tower_id") == [1, 2]
    replace(chain, options=StreamOptions(inbox.path("again"))).run(["realtime_table"])
    assert collect_column(chain.outputs.realtime_table.read(), "tower_id") == [1, 2]
    replace(
        chain, options=StreamOptions(inbox.path("from_now"), first_position="latest")
    ).run(["realtime_table"])
    assert chain.outputs.realtime_table.read().isEmpty()


def test_alert_propagates_through_long_running_stages(inbox, chain):
    options = replace(inbox.options, interval="200 milliseconds")
    queries = [chain.start(stage, options.stage(stage)) for stage in STAGES]
    try:
        inbox.deliver("tower_messages", make_weak_signal_messages(time_at(1), 1))
        deadline = time.monotonic() + 120
        while chain.outputs.enriched_table.read().isEmpty():
            assert (
                all(query.isActive for query in queries) and time.monotonic() < deadline
            )
            time.sleep(0.3)
    finally:
        for query in queries:
            query.stop()
    assert collect_column(chain.outputs.enriched_table.read(), "conclusion") == [
        "Weather is the main cause of the issue"
    ]


def test_map_panel_breaks_ties_by_numeric_message_id(spark, inbox, chain):
    message_9 = make_message(latency_ms=900.0) | {"message_id": 9}
    message_10 = make_message(call_drop_rate=0.5) | {"message_id": 10}
    inbox.deliver("tower_messages", [message_9, message_10])
    chain.run()
    assert collect_column(
        read_panel(spark, inbox.path("out"), "map"), "alert_type"
    ) == ["HIGH_DROP_RATE"]
    assert read_panel(spark, inbox.path("out"), "alerts", since=date.max).isEmpty()


def test_enrichment_reads_historical_responses_only_when_needed(spark, inbox, chain):
    def enrich_and_count_reads(*minutes):
        alerts = [
            make_message(time_at(minute), lat=20.0, latency_ms=900.0)
            for minute in minutes
        ]
        inbox.deliver("tower_messages", alerts)
        with table_traffic() as row_counts:
            tower_alert_stream = tower_alerts(
                valid_events(inbox.stream("tower_messages"))
            )
            start_enrichment(
                tower_alert_stream, chain.weather, enriched_feed, inbox.options
            ).awaitTermination()
        rain_by_message_id = dict(
            collect_tuples(
                enriched_feed.read(spark, schemas.ENRICHED_ALERT),
                "message_id",
                "weather.rain",
            )
        )
        return [
            rain_by_message_id[alert["message_id"]] for alert in alerts
        ], row_counts["read"]

    enriched_feed = chain.outputs.enriched
    hours = [0, *range(10, 100)]
    inbox.deliver(
        "weather_responses",
        [
            make_response(time_at(60 * h), lat=20.0 + n, rain=h)
            for h in hours
            for n in range(5)
        ],
    )
    assert enrich_and_count_reads(61)[0] == [0]
    rain, rows_read = enrich_and_count_reads(60 * 5000)
    assert rain == [99] and rows_read <= 10
    rain, rows_read = enrich_and_count_reads(60 * 50 - 1, 60 * 50)
    assert rain == [49, 50] and rows_read <= 30
    inbox.deliver(
        "weather_responses", [make_response(time_at(60 * 3), lat=20.0, rain=3)]
    )
    assert enrich_and_count_reads(-1, 60 * 2, 60 * 9, 60 * 100)[0] == [None, 0, 3, 99]


def enrich_and_collect_rain(inbox, chain, responses, alerts):
    """Restart enrichment with a new input batch and return the rain value joined to each of its alerts."""
    inbox.deliver("weather_responses", responses)
    inbox.deliver("tower_messages", alerts)
    alert_stream = tower_alerts(valid_events(inbox.stream("tower_messages")))
    enriched_feed = chain.outputs.enriched
    start_enrichment(
        alert_stream, chain.weather, enriched_feed, inbox.options
    ).awaitTermination()
    published = collect_tuples(
        enriched_feed.read(inbox.spark, schemas.ENRICHED_ALERT),
        "message_id",
        "weather.rain",
    )
    return [
        rain
        for message_id, rain in published
        if message_id in {alert["message_id"] for alert in alerts}
    ]


def test_restarted_enrichment_reads_each_logged_response_at_most_once(
    spark, inbox, chain, monkeypatch
):
    hours_by_lat = {20.0: [0], 21.0: [9, 20], 22.0: [1, 20]}
    enrich_and_collect_rain(
        inbox,
        chain,
        [
            make_response(time_at(60 * h), lat=lat, rain=h)
            for lat in hours_by_lat
            for h in hours_by_lat[lat]
        ],
        [],
    )
    logged_count = Table(spark, inbox.path("progress/answers"), "hour").read().count()
    rows_read = spark.sparkContext.accumulator(0)
    original_scan = Table._scan
    count_read_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        Table, "_scan", lambda *args: original_scan(*args).filter(count_read_udf())
    )
    assert enrich_and_collect_rain(
        inbox,
        chain,
        [],
        [make_message(time_at(600), lat=lat, latency_ms=900.0) for lat in hours_by_lat],
    ) == [0, 9, 1]
    assert 0 < rows_read.value <= logged_count


def test_restarted_enrichment_handles_nulls_duplicates_and_hot_keys(
    inbox, chain, small_floods
):
    def make_latency_alert(minute, lat=20.0):
        return make_message(time_at(minute), lat=lat, latency_ms=900.0)

    old, tied, new = (
        make_response(time_at(minute), lat=20.0, rain=rain)
        for minute, rain in ((0, 1), (0, 2), (900, 3))
    )
    null_key_responses = [
        make_response(None, lat=20.0, rain=7),
        make_response(None, lat=21.0, rain=7),
        make_response(lat=None, rain=7),
    ]
    assert (
        enrich_and_collect_rain(
            inbox, chain, [old, tied, tied, new, *null_key_responses], []
        )
        == []
    )
    assert enrich_and_collect_rain(inbox, chain, [], []) == []
    alerts = [
        make_latency_alert(600) | {"received_at": None},
        make_latency_alert(600, 21.0),
        make_latency_alert(600, None),
        make_latency_alert(900),
        *[make_latency_alert(600)] * 20,
    ]
    assert enrich_and_collect_rain(inbox, chain, [], alerts) == [
        None,
        None,
        3,
        *[2] * 20,
    ]


def test_row_counts_scan_each_output_once_and_include_empty_outputs(
    inbox, chain, capsys
):
    chain.run()
    assert collect_column(chain.row_counts(), "row_count") == [0] * 7
    inbox.deliver(
        "tower_messages",
        [
            *make_weak_signal_messages(time_at(1), 1, 2, 3, None),
            make_message(),
            make_message(),
            raw_message(None),
        ],
    )
    chain.run(end_of_input=True)
    assert dict(collect_tuples(chain.row_counts())) == {
        "valid_events": 6,
        "dead_letter": 1,
        "event_table": 5,
        "tower_alerts": 4,
        "regional_outages": 1,
        "realtime_alerts": 5,
        "enriched_feed": 4,
    }
    chain.row_counts().explain("formatted")
    assert capsys.readouterr().out.count("ReadSchema") == 6


def test_live_weather_retries_only_failed_locations(spark, inbox, chain, tmp_path):
    url = concat(lit(f"{tmp_path.as_uri()}/"), "lat")
    service = LiveWeather(
        lambda locations_df: locations_df.withColumn("url", url),
        requests_per_second=1_000,
    )
    for rain, available_files in ((1, ["1.0"]), (2, ["1.0", "2.0"])):
        for filename in available_files:
            (tmp_path / filename).write_text(json.dumps({"current": {"rain": rain}}))
        inbox.deliver(
            "tower_messages",
            [
                make_message(tower_id=rain, lat=lat, latency_ms=900.0)
                for lat in (1.0, 1.0, 2.0)
            ],
        )
        alert_stream = tower_alerts(valid_events(inbox.stream("tower_messages")))
        start_enrichment(
            alert_stream, service, chain.outputs.enriched, inbox.options
        ).awaitTermination()
    actual = collect_tuples(
        chain.outputs.enriched.read(spark, schemas.ENRICHED_ALERT),
        "tower_id",
        "lat",
        "weather.rain",
    )
    assert actual == [
        (1, 1, 1),
        (1, 1, 1),
        (1, 2, None),
        (2, 1, 1),
        (2, 1, 1),
        (2, 2, 2),
    ]


def test_direct_serving_writes_before_windows_close_and_recovers_from_crash(
    spark, inbox, chain
):
    table = chain.outputs.realtime_table
    dead_letters = chain.outputs.dead_letters
    job = DirectServing(
        inbox.stream("tower_messages"), table, dead_letters, inbox.options
    )
    inbox.deliver(
        "tower_messages",
        [*make_weak_signal_messages(time_at(1), 1, 2), raw_message("{")],
    )
    with crashing(FolderFeed, "publish"):
        job.run()
    assert collect_column(table.read(), "tower_id") == [1, 2]
    inbox.deliver("tower_messages", make_weak_signal_messages(time_at(2), 3))
    job.run(end_of_input=True)
    assert collect_tuples(table.read(), "tower_id", "affected_towers") == [
        (None, 3),
        (1, None),
        (2, None),
        (3, None),
    ]
    assert collect_column(dead_letters.read(spark, schemas.DEAD_LETTER), "payload") == [
        "{"
    ]
    median_latency, max_latency, target_latency = job.delays().first()
    assert 0 < median_latency <= max_latency < 600_000 and target_latency == 700


def test_rejects_unknown_stages(chain):
    with pytest.raises(ValueError, match="unknown stages"):
        chain.run(["validation", "guessing"])


def test_incremental_replay_sizes_shuffle_partitions_by_batch_not_table(
    spark, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    shared_dir = Path(get_shared_dir(spark), "mastwatch")
    weak_signal_messages = [
        make_message(tower_id=tower_id, signal_strength=-100.0) for tower_id in range(3)
    ]
    existing_run_dirs = set(shared_dir.glob("replay-*"))
    with settings(spark, {"spark.sql.shuffle.partitions": str(3 * cores)}):
        outages_df = regional_outages_live(
            spark, write_archive(tmp_path, tower_messages=weak_signal_messages)
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
        assert partitions_for_batch(spark, cores * 2**30) == 32 * cores
    assert collect_tuples(outages_df, "published", "affected_towers", "dropped") == [
        (True, 3, 0)
    ]
    (run_dir,) = set(shared_dir.glob("replay-*")) - existing_run_dirs
    assert len(list(run_dir.glob("progress/job/query/state/0/[0-9]*"))) == cores
