"""Test batch jobs on real files, including idempotency and failure recovery. All input data is synthetic."""

import csv
import logging
import re
from datetime import timedelta
from pathlib import Path

import pytest

from mastwatch.functions.rules import Rules
from mastwatch.functions.times import utc_date
from mastwatch.jobs import marts
from mastwatch.jobs.dashboard import read_panel
from mastwatch.jobs.events import (
    validate_and_merge_messages,
    compact_events,
    replay_dead_letters,
)
from mastwatch.jobs.history import backfill_outages, update_daily_kpis
from mastwatch.jobs.towers import clean_registry, merge_export, refresh_from_files
from mastwatch.operators import shares
from mastwatch.plans.event_history import event_table_compaction
from mastwatch.sources.csv_files import RegistryExport, csv_table, read_tower_list
from mastwatch.sources.tables import EVENT_DATE, Table, dated_table
from tests.support import (
    time_at,
    collect_column,
    crashing,
    make_df,
    make_message,
    raw_message,
    make_reading,
    collect_dicts,
    settings,
    collect_tuples,
    write_archive,
)

TODAY = time_at().date()
TOMORROW = TODAY + timedelta(days=1)


def make_export_line(cell, radio="LTE", net=1, lat=30.0, range_m=1000, updated=100):
    return f"{radio},602,{net},7,{cell},0,31.0,{lat},{range_m},3,1,50,{updated},0"


def write_text_file(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def read_csv_rows(table):
    files = [
        path for folder in table.locations() for path in Path(folder).glob("*.csv")
    ]
    return [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_clean_registry_reports_counts_per_rule_and_writes_csv_with_header(
    spark, tmp_path
):
    lines = [
        make_export_line(1),
        make_export_line(2, net=5),
        make_export_line(3, lat=0),
        make_export_line(4, lat=""),
    ]
    export = RegistryExport(
        write_text_file(
            tmp_path / "export.csv", *lines, make_export_line(5, range_m="far")
        )
    )
    output_path = str(tmp_path / "new" / "towers")
    for _ in range(2):
        report = clean_registry(spark, export, output_path)
    assert report == {
        "loaded": 5,
        "known_operator": 4,
        "has_coordinates": 2,
        "positive_range": 1,
    }
    (row,) = read_csv_rows(csv_table(spark, output_path))
    assert ",".join(row) == "tower_id,radio,operator,net,lat,lon,range_m,area"
    assert ",".join(row.values()) == "1,LTE,Orange,1,30.0,31.0,1000,7"


def test_refresh_handles_different_column_order_per_file(spark, tmp_path):
    padded_header = "\ufeffradio, mcc ,net,cell,lat,lon"
    write_text_file(
        tmp_path / "in/a.csv",
        padded_header,
        '"G,""SM",602,2,1,0,31',
        "LTE,603,2,2,30,31",
    )
    write_text_file(
        tmp_path / "in/b.csv",
        "lon,lat,remark,cell,net,mcc",
        "31,30,,3,,602,spare",
        "",
        "31,30,,4,10,602",
    )
    output_path = str(tmp_path / "towers")
    assert refresh_from_files(spark, str(tmp_path / "in"), output_path) == 2
    assert collect_tuples(
        csv_table(spark, output_path).read(), "tower_id", "operator", "radio", "lat"
    ) == [
        (1, "Vodafone", 'G,"SM', 0.0),
        (3, None, None, 30.0),
    ]


def test_refresh_applies_header_to_all_file_splits(spark, tmp_path):
    export_path = write_text_file(
        tmp_path / "big.csv",
        "mcc,lat,lon,cell",
        *(f"602,30,31,{cell}" for cell in range(2_000)),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        refresh_from_files(spark, export_path, str(tmp_path / "towers"))
    assert collect_column(
        read_tower_list(spark, str(tmp_path / "towers")), "tower_id"
    ) == list(range(2_000))


@pytest.mark.parametrize("missing", ["absent", "absent/*.csv", "empty"])
def test_refresh_without_input_preserves_existing_table(
    spark, tmp_path, caplog, missing
):
    (tmp_path / "empty").mkdir()
    towers_table = csv_table(spark, str(tmp_path / "towers"))
    towers_table.replace(spark.range(1).toDF("tower_id"))
    with caplog.at_level(logging.WARNING):
        assert (
            refresh_from_files(spark, str(tmp_path / missing), towers_table.path)
            is None
        )
    assert "No registry export" in caplog.text
    assert collect_column(towers_table.read(), "tower_id") == [0]


def test_merge_export_upserts_idempotently(spark, tmp_path):
    towers_table = csv_table(spark, str(tmp_path / "towers"))
    clean_registry(
        spark,
        RegistryExport(
            write_text_file(
                tmp_path / "old.csv", make_export_line(1), make_export_line(2)
            )
        ),
        towers_table.path,
    )
    lines = [
        make_export_line(2, "GSM", updated=200),
        make_export_line(2, "NR", updated=150),
        make_export_line(3),
    ]
    export = RegistryExport(write_text_file(tmp_path / "new.csv", *lines))
    for outcomes in (
        ["kept", "updated", "inserted"],
        ["kept", "unchanged", "unchanged"],
    ):
        merge_export(spark, export, towers_table.path)
        expected = zip((1, 2, 3), ("LTE", "GSM", "LTE"), outcomes)
        assert collect_tuples(
            towers_table.read(), "tower_id", "radio", "outcome"
        ) == list(expected)


def test_failed_batch_layer_preserves_previous_exports(spark, tmp_path, monkeypatch):
    warehouse_dir = str(tmp_path / "warehouse")
    serving_dir = str(tmp_path / "serving")
    lines = [
        make_export_line(1, "GSM"),
        make_export_line(2, net=2),
        make_export_line(3, net=3),
        make_export_line(4, "UMTS"),
    ]
    export = RegistryExport(write_text_file(tmp_path / "a", *lines))
    summary = collect_tuples(
        marts.run_batch_layer(spark, export, warehouse_dir, serving_dir)
    )
    assert summary[0] == ("health_scores", 4, 50.0, 81.25, 100.0)

    scores = collect_dicts(marts.read_mart(spark, warehouse_dir, "health_scores"))
    assert [row["health_score"] for row in scores] == [100.0, 100.0, 75.0, 50.0]
    assert [
        row["performance_rank"]
        for row in collect_dicts(read_panel(spark, serving_dir, "operator_performance"))
    ] == [1, 1, 3]
    assert collect_tuples(read_panel(spark, serving_dir, "operator_scores"))[0] == (
        "Orange",
        2,
        62.5,
    )

    failing_mart = marts.Mart(
        lambda towers_df: towers_df.selectExpr(
            "int(raise_error('disk full')) AS score"
        ),
        "score",
    )
    monkeypatch.setitem(marts.MARTS, "regional_risk", failing_mart)
    with pytest.raises(Exception, match="disk full"):
        marts.run_batch_layer(
            spark,
            RegistryExport(write_text_file(tmp_path / "b", lines[0])),
            warehouse_dir,
            serving_dir,
        )
    monkeypatch.undo()
    assert collect_tuples(marts.export_summary(spark, serving_dir)) == summary


def test_backfill_overwrites_only_covered_windows(spark, tmp_path):
    def make_readings(minute, signal):
        return [
            make_reading(time_at(minute), tower_id=tower_id, signal_strength=signal)
            for tower_id in (1, 2, 3)
        ]

    history_table = dated_table(spark, str(tmp_path))
    backfill_outages(
        make_df(
            spark,
            "tower_readings",
            make_readings(0, -95.0)
            + make_readings(10, -95.0)
            + make_readings(20, -95.0),
        ),
        history_table,
    )
    backfill_outages(
        make_df(
            spark, "tower_readings", make_readings(10, -99.0) + make_readings(20, -60.0)
        ),
        history_table,
    )
    assert collect_tuples(history_table.read(), "window_start", "avg_signal") == [
        (time_at(0), -95.0),
        (time_at(10), -99.0),
    ]


def test_daily_kpis_overwrite_only_requested_date_partitions(spark, tmp_path):
    def make_two_day_df(users):
        return make_df(
            spark,
            "tower_readings",
            [make_reading(time_at(m), connected_users=users) for m in (0, 12 * 60)],
        )

    kpi_table = dated_table(spark, str(tmp_path))
    update_daily_kpis(make_two_day_df(10), kpi_table)
    update_daily_kpis(make_two_day_df(20), kpi_table, [TOMORROW])
    assert collect_tuples(kpi_table.read(), EVENT_DATE, "max_users") == [
        (TODAY, 10),
        (TOMORROW, 20),
    ]


def test_compaction_writes_one_file_per_small_partition_and_keeps_resends(
    spark, tmp_path
):
    readings = [make_reading(time_at(minute)) for minute in range(0, 24 * 60, 60)] + [
        make_reading(time_at(0))
    ]
    duplicated_df = make_df(spark, "tower_readings", readings * 2).withColumn(
        EVENT_DATE, utc_date("event_time")
    )
    events_table = dated_table(spark, str(tmp_path))
    events_table.append(duplicated_df.repartition(8))
    with crashing(Table, "_write"):
        compact_events(events_table)
    assert (
        events_table.read().count() == 50 and len(events_table.read().inputFiles()) > 8
    )
    for _ in range(2):
        compact_events(events_table)
        assert (
            collect_dicts(events_table.read().drop(EVENT_DATE).orderBy("reading_id"))
            == readings
        )
        assert len(events_table.read().inputFiles()) == 2


def test_dead_letter_replay_can_be_retried_after_crash(spark, tmp_path):
    events_table = dated_table(spark, str(tmp_path / "events"))
    dead_letter_table = Table(spark, str(tmp_path / "dead"))
    messages = [
        make_message(signal_strength=signal) for signal in (-70.0, -140.0, -140.5)
    ] + [raw_message("{")]
    validate_and_merge_messages(
        make_df(spark, "tower_messages", messages), events_table, dead_letter_table
    )
    with crashing(Table, "append"):
        replay_dead_letters(events_table, dead_letter_table, Rules(signal_floor=-140))
    replay_dead_letters(events_table, dead_letter_table, Rules(signal_floor=-140))
    assert collect_tuples(events_table.read(), "signal_strength", "replayed") == [
        (-140.0, True),
        (-70.0, False),
    ]
    assert collect_column(dead_letter_table.read(), "route") == [
        "malformed",
        "out_of_range",
    ]


def test_event_table_compaction_plan_shuffles_once(
    spark, tmp_path, monkeypatch, capsys
):
    original_write, file_counts = Table._write, []

    def write_spy(table, df, *args, **kwargs):
        df.explain()
        folders = original_write(table, df, *args, **kwargs)
        file_counts.append(
            [
                len(list(Path(table.path, "data", folder).glob("*.parquet")))
                for folder in folders
            ]
        )
        return folders

    monkeypatch.setattr(Table, "_write", write_spy)
    monkeypatch.setattr(shares, "SHARE_ROWS", 200)
    same_day_readings = [
        make_reading(tower_id=tower_id, connected_users=1) for tower_id in range(290)
    ]
    null_time_readings = [make_reading(None, connected_users=1) for _ in range(10)]
    counts_df = event_table_compaction(
        spark,
        write_archive(
            tmp_path, tower_readings=(same_day_readings + null_time_readings) * 2
        ),
    )
    assert len(re.findall(r"\bExchange\b", capsys.readouterr().out)) == 1
    assert collect_tuples(counts_df) == [
        (None, 20, 10, 1, 10),
        (TODAY, 580, 290, 290, 290),
    ]
    fragmented_counts, compacted_counts = file_counts
    assert compacted_counts == [3, 1] and sum(fragmented_counts) > sum(compacted_counts)


def test_unpartitioned_table_can_be_compacted(spark, tmp_path):
    events_table = Table(spark, str(tmp_path))
    events_table.append(
        make_df(
            spark, "tower_readings", [make_reading(), make_reading()] * 2
        ).repartition(4)
    )
    compact_events(events_table)
    assert (
        events_table.read().count() == 2 and len(events_table.read().inputFiles()) == 1
    )
