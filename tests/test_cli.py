"""End-to-end CLI tests that chain commands as a user would. The registry data is synthetic."""

import shlex

import pytest

from mastwatch import schemas
from mastwatch.cli.live import MONITORS
from mastwatch.cli.main import main
from mastwatch.jobs.dashboard import PANELS
from mastwatch.sources.feeds import FolderFeed
from mastwatch.sources.tables import open_table
from tests.support import (
    time_at,
    make_cell,
    collect_column,
    make_message,
    make_observation,
    make_reading,
    make_response,
    write_archive,
)

REGISTRY_LINE_TEMPLATE = "LTE,602,2,7,{},0,31.0,30.0,1000,3,1,50,100,0\n"


@pytest.fixture
def mastwatch(spark, tmp_path, capsys):
    """Provide a CLI runner that returns stdout. ``~`` expands to a temporary directory containing a small archive."""
    anomaly_fields = {"signal_strength": -100.0, "is_anomaly": True}
    write_archive(
        tmp_path,
        tower_messages=[
            *(make_message(tower_id=n, **anomaly_fields) for n in (1, 2, 3)),
            make_message(),
            make_message(signal_strength=-130),
        ],
        tower_readings=[
            *(make_reading(tower_id=n, **anomaly_fields) for n in (1, 2, 3)),
            make_reading(time_at(600)),
        ],
        weather_responses=[make_response(rain=9.0)],
        weather_observations=[make_observation(rain=9.0)],
        cell_registry=[make_cell(1)],
    )
    (tmp_path / "export.csv").write_text(REGISTRY_LINE_TEMPLATE.format(1))

    def run_command(command_line):
        main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command_line)])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: open_table(spark, str(tmp_path / name)).read()


def test_live_stages_batch_layer_and_panels(mastwatch, stored):
    weather_option = "--weather-answers ~/weather_responses.parquet"
    live_output = mastwatch(
        f"live ~/tower_messages.parquet ~/out --checkpoint ~/progress {weather_option} --end-of-input"
    )
    assert "regional_outages|        1" in live_output
    assert "regional_risk" in mastwatch("batch-layer ~/export.csv ~/warehouse ~/out")
    mastwatch("merge-files ~/out/realtime_alerts")
    assert (
        len(stored("out/realtime_alerts").inputFiles()),
        stored("out/realtime_alerts").count(),
    ) == (1, 4)
    expected_by_panel = dict(
        zip(
            PANELS,
            ("purple", "REGIONAL_OUTAGE", "main cause", "100.0", "Vodafone", "LOW"),
            strict=True,
        )
    )
    for panel, expected_text in expected_by_panel.items():
        assert expected_text in mastwatch(f"panel ~/out {panel}")

    mastwatch(
        "replay-dead-letters ~/out/dead_letters ~/out/event_table ~/remaining --rule signal_floor=-140"
    )
    mastwatch("compact ~/out/event_table --date 2026-02-10")
    assert collect_column(stored("out/event_table"), "replayed") == [False] * 4 + [True]
    assert "-130.0" not in mastwatch("show ~/out/event_table --version 2")
    assert (
        len(mastwatch("list-expired ~/out/event_table --keep-versions 1").splitlines())
        == 2
    )
    assert mastwatch("list-expired ~/out/event_table --keep-versions 2") == ""

    mastwatch("backfill-outages ~/out/event_table ~/outages")
    mastwatch(
        "monitor throttle ~/out/valid_events ~/notified --from-events --checkpoint ~/throttle"
    )
    assert collect_column(stored("outages"), "affected_towers") == [3]
    assert collect_column(stored("notified"), "tower_id") == [1, 2, 3]


def test_live_stages_accept_json_lines_input(spark, mastwatch, stored, tmp_path):
    (tmp_path / "raw").mkdir()
    alert_payload = make_message(latency_ms=900.0)["payload"]
    (tmp_path / "raw/monday.jsonl").write_text(
        f"{alert_payload}\n{alert_payload}\r\n\n{make_message()['payload']}\nno reading"
    )
    mastwatch(
        "live lines:~/raw ~/out --checkpoint ~/a --weather-answers ~/weather_responses.parquet"
    )
    assert stored("out/event_table").count() == 3 and collect_column(
        stored("out/enriched_alerts"), "rain"
    ) == [9.0, 9.0]
    dead_letters_df = spark.read.json(
        str(tmp_path / "out/dead_letters"), recursiveFileLookup=True
    )
    assert collect_column(dead_letters_df, "payload") == ["", "no reading"]
    assert all(
        path.endswith("raw/monday.jsonl")
        for path in collect_column(dead_letters_df, "file")
    )
    mastwatch("serve lines:~/raw ~/direct --checkpoint ~/b")
    assert (
        collect_column(stored("direct/realtime_alerts"), "alert_type")
        == ["HIGH_LATENCY"] * 2
    )


def test_repair_alerts_backfills_missing_weather_idempotently(
    mastwatch, stored, caplog
):
    stages_option = "--stages validation detection enrichment"
    mastwatch(
        f"live ~/tower_messages.parquet ~/out --checkpoint ~/a --weather-answers ~/none.parquet {stages_option}"
    )
    for expected_changes in (3, 0):
        mastwatch("repair-alerts ~/out/enriched ~/weather_responses.parquet ~/archive")
        assert f"changed {expected_changes} conclusions" in caplog.text
        assert collect_column(stored("archive"), "weather_impact") == ["HIGH"] * 3


def test_standalone_stages_and_scoring(spark, mastwatch, stored, tmp_path):
    mastwatch("validate ~/tower_messages.parquet ~/valid ~/dead --checkpoint ~/a")
    mastwatch(
        "detect ~/valid ~/alerts --checkpoint ~/b --levels TOWER --rule weak_signal=-60"
    )
    assert FolderFeed(str(tmp_path / "alerts")).read(spark, schemas.ALERT).count() == 4
    mastwatch(
        "detect ~/tower_messages.parquet ~/direct --checkpoint ~/d --levels TOWER --from-raw"
    )
    assert FolderFeed(str(tmp_path / "direct")).read(spark, schemas.ALERT).count() == 3
    mastwatch("train ~/tower_readings.parquet ~/model")
    mastwatch("score ~/valid ~/model ~/scores --checkpoint ~/c")
    healthy_score, *anomaly_scores = collect_column(stored("scores"), "score")
    assert healthy_score < 0.5 < min(anomaly_scores) == max(anomaly_scores)


def test_tower_list_jobs(mastwatch, stored, tmp_path):
    (tmp_path / "newer.csv").write_text(REGISTRY_LINE_TEMPLATE.format(2))
    (tmp_path / "headed.csv").write_text("mcc,cell,lat,lon\n602,3,30,31\n")
    assert "Vodafone" in mastwatch("clean-registry ~/export.csv ~/towers")
    mastwatch("merge-registry ~/newer.csv ~/towers")
    mastwatch("build-marts ~/towers ~/warehouse --serving ~/serving")
    assert collect_column(stored("serving/health_scores"), "tower_id") == [1, 2]
    mastwatch("refresh-registry ~/headed.csv ~/towers")
    mastwatch(
        "sample-weather ~/towers ~/latest --weather-answers ~/weather_responses.parquet"
    )
    assert collect_column(stored("latest"), "tower_id") == [3]


def test_history_jobs_and_reports(spark, mastwatch, stored, tmp_path):
    mastwatch("backfill-outages ~/tower_readings.parquet ~/outages")
    mastwatch("daily-kpis ~/tower_readings.parquet ~/daily --date 2026-02-10")
    mastwatch("run outage_incidents ~ --output ~/incidents")
    assert collect_column(stored("outages"), "affected_towers") == [3]
    assert collect_column(stored("daily"), "readings") == [1, 1, 2]
    assert collect_column(
        spark.read.parquet(str(tmp_path / "incidents")), "towers"
    ) == [3]


@pytest.mark.parametrize("monitor", MONITORS)
def test_each_monitor_writes_output(mastwatch, stored, monitor):
    source_tables = {
        "throughput": "tower_messages",
        "weather": "weather_observations",
        "risk": "cell_registry",
    }
    source_path = f"~/{source_tables.get(monitor, 'tower_readings')}.parquet"
    required_args = {
        "storms": "--observations ~/weather_observations.parquet",
        "episodes": "--end-of-input",
    }
    mastwatch(
        f"monitor {monitor} {source_path} ~/out --checkpoint ~/a {required_args.get(monitor, '')}"
    )
    assert not stored("out").isEmpty()


@pytest.mark.parametrize(
    ("command_line", "complaint"),
    [
        ("run no_such_plan ~", "invalid choice"),
        ("detect ~/a ~/b --checkpoint ~/c --rule loudness=3", "expected a limit"),
        ("detect ~/a ~/b --checkpoint ~/c --lateness soon", "expected seconds"),
        (
            "detect ~/a ~/b --checkpoint ~/c --interval '1 second' --end-of-input",
            "cannot be combined",
        ),
        ("monitor storms ~/a ~/b --checkpoint ~/c", "needs --observations"),
        ("monitor episodes ~/a ~/b --checkpoint ~/c", "no episode would ever close"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    mastwatch, capsys, command_line, complaint
):
    with pytest.raises(SystemExit):
        mastwatch(command_line)
    assert complaint in capsys.readouterr().err
