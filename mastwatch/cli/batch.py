"""CLI commands that run batch jobs."""

from __future__ import annotations

import time
from argparse import ArgumentTypeError, Namespace
from datetime import date, datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from mastwatch import schemas
from mastwatch.analytics.messages import events_to_readings
from mastwatch.analytics.registry import count_towers_by_operator
from mastwatch.cli import arguments
from mastwatch.cli.arguments import FEED_HELP, add_command
from mastwatch.functions.times import HOUR
from mastwatch.jobs import events, history, marts, retention, towers, training
from mastwatch.jobs.repair import (
    open_alert_archive,
    archive_alerts,
    repair_missing_weather,
)
from mastwatch.jobs.weather import sample_weather
from mastwatch.sources.csv_files import RegistryExport, read_tower_list
from mastwatch.sources.feeds import open_feed
from mastwatch.sources.tables import Table, dated_table, open_table

_EXPORT_HELP = "the registry export: CSV without a header"
_TOWER_LIST_HELP = "folder of the tower list"
_READINGS_HELP = "folder of the event table, or archived readings as Parquet"
_SERVING_HELP = "the serving store: a folder or a jdbc: URL"
_WAREHOUSE_HELP = "folder of the marts"


def register(subparsers: Any) -> None:
    """Register the batch subcommands."""
    clean_parser = add_command(
        subparsers,
        "clean-registry",
        _clean,
        export=_EXPORT_HELP,
        tower_list=_TOWER_LIST_HELP,
    )
    add_command(
        subparsers,
        "refresh-registry",
        _refresh,
        export="CSV files with headers",
        tower_list=_TOWER_LIST_HELP,
    )
    merge_parser = add_command(
        subparsers,
        "merge-registry",
        _merge,
        export=_EXPORT_HELP,
        tower_list=_TOWER_LIST_HELP,
    )
    marts_parser = add_command(
        subparsers,
        "build-marts",
        _build_marts,
        tower_list=_TOWER_LIST_HELP,
        warehouse=_WAREHOUSE_HELP,
    )
    marts_parser.add_argument("--serving", help=f"also export to {_SERVING_HELP}")
    batch_layer_parser = add_command(
        subparsers,
        "batch-layer",
        _batch_layer,
        export=_EXPORT_HELP,
        warehouse=_WAREHOUSE_HELP,
        serving=_SERVING_HELP,
    )

    sample_parser = add_command(
        subparsers,
        "sample-weather",
        _sample_weather,
        tower_list=_TOWER_LIST_HELP,
        out="folder of the CSV",
    )
    sample_parser.add_argument(
        "--size", type=int, default=100, help="how many towers to draw"
    )
    sample_parser.add_argument(
        "--seed",
        type=int,
        help="default: the current hour, so that a retry draws the same",
    )
    arguments.add_weather_options(sample_parser)

    compact_parser = add_command(
        subparsers, "compact", _compact, event_table="folder of the event table"
    )
    expire_parser = add_command(
        subparsers,
        "expire-events",
        _expire,
        event_table="folder of the event table",
        summaries="its hourly summaries",
    )
    expire_parser.add_argument(
        "--before",
        required=True,
        type=_parse_timestamp,
        help="the cutoff, in UTC unless it names a zone",
    )
    add_command(
        subparsers, "merge-files", _merge_files, table="folder of a stored table"
    )
    list_expired_parser = add_command(
        subparsers, "list-expired", _list_expired, table="folder of a stored table"
    )
    list_expired_parser.add_argument(
        "--keep-versions",
        type=int,
        default=100,
        help="how many versions must stay readable",
    )
    list_expired_parser.add_argument(
        "--since-version",
        type=int,
        default=1,
        help="skip the versions that an earlier run covered",
    )
    replay_parser = add_command(
        subparsers,
        "replay-dead-letters",
        _replay,
        dead_letters=FEED_HELP,
        event_table="folder of the event table",
        remaining="table for the messages that still fail",
    )
    repair_parser = add_command(
        subparsers,
        "repair-alerts",
        _repair,
        enriched=f"enriched alerts: {FEED_HELP}",
        weather_answers="recorded answers of the weather service, as Parquet",
        archive="the table of enriched alerts",
    )
    repair_parser.add_argument(
        "--within",
        type=float,
        default=60,
        metavar="MINUTES",
        help="how far off an answer may be",
    )
    backfill_parser = add_command(
        subparsers,
        "backfill-outages",
        _backfill,
        readings=_READINGS_HELP,
        out="the history table",
    )
    kpis_parser = add_command(
        subparsers,
        "daily-kpis",
        _daily_kpis,
        readings=_READINGS_HELP,
        out="the daily table",
    )
    train_parser = add_command(
        subparsers,
        "train",
        _train,
        readings=_READINGS_HELP,
        model="a new folder for the model",
    )
    train_parser.add_argument(
        "--assess",
        action="store_true",
        help="hold out a fifth of the towers and report quality",
    )

    for parser in (clean_parser, merge_parser, batch_layer_parser):
        parser.add_argument(
            "--multiline",
            action="store_true",
            help="quoted text in the export may span lines",
        )
    for parser in (compact_parser, kpis_parser):
        parser.add_argument(
            "--date",
            action="append",
            type=date.fromisoformat,
            help="only this date; repeatable",
        )
    for parser in (
        expire_parser,
        replay_parser,
        backfill_parser,
        kpis_parser,
        train_parser,
    ):
        arguments.add_rule_options(parser)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a raw registry export and write the tower list."""
    towers.clean_registry(spark, _build_registry_export(args), args.tower_list)
    count_towers_by_operator(read_tower_list(spark, args.tower_list)).show(
        truncate=False
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the tower list from the month's registry files; do nothing if there are none."""
    towers.refresh_from_files(spark, args.export, args.tower_list)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a registry export into the stored tower list, keeping towers missing from the export."""
    towers.merge_export(spark, _build_registry_export(args), args.tower_list)


def _build_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the three marts from the tower list."""
    marts.build_marts(spark, args.tower_list, args.warehouse)
    if args.serving:
        marts.export_marts(spark, args.warehouse, args.serving)


def _batch_layer(spark: SparkSession, args: Namespace) -> None:
    """Clean the registry, rebuild the marts and export them for the dashboard."""
    marts.run_batch_layer(
        spark, _build_registry_export(args), args.warehouse, args.serving
    ).show(truncate=False)


def _sample_weather(spark: SparkSession, args: Namespace) -> None:
    """Save the current weather for a random sample of towers."""
    seed = int(time.time() // HOUR.total_seconds()) if args.seed is None else args.seed
    sample_weather(
        spark, args.tower_list, arguments.weather(args), args.out, args.size, seed
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact and deduplicate the event table."""
    events.compact_events(dated_table(spark, args.event_table), args.date)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Roll up events received before a cutoff into hourly summaries per tower, then delete them from the table."""
    event_table = dated_table(spark, args.event_table)
    summary_table = retention.open_summary_table(spark, args.summaries)
    retention.expire_events(
        event_table, summary_table, args.before, arguments.rules(args)
    )


def _merge_files(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of a table that a streaming job appends to, such as a serving table."""
    table = open_table(spark, args.table)
    if not isinstance(table, Table):
        raise ArgumentTypeError("a table with keys merges its files by itself")
    events.compact_files(table)


def _list_expired(spark: SparkSession, args: Namespace) -> None:
    """Print the folders referenced only by expired table versions, for a retention job to delete."""
    for folder in Table(spark, args.table).expired_folders(
        args.keep_versions, args.since_version
    ):
        print(folder)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Revalidate dead letters against the given thresholds and add those that pass to the event table."""
    dead_letters_df = (
        open_feed(args.dead_letters).read(spark, schemas.DEAD_LETTER).distinct()
    )
    event_table = dated_table(spark, args.event_table)
    remaining_table = Table(spark, args.remaining)
    events.validate_and_merge_messages(
        dead_letters_df,
        event_table,
        remaining_table,
        arguments.rules(args),
        replayed=True,
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Archive the enriched alerts and backfill those whose weather lookup returned no data."""
    archive_table = open_alert_archive(spark, args.archive)
    archive_alerts(
        open_feed(args.enriched).read(spark, schemas.ENRICHED_ALERT), archive_table
    )
    responses_df = spark.read.schema(
        schemas.ARCHIVE_TABLES["weather_responses"]
    ).parquet(args.weather_answers)
    repair_missing_weather(archive_table, responses_df, timedelta(minutes=args.within))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the outage history, including late-arriving readings."""
    history.backfill_outages(
        _load_readings(spark, args), dated_table(spark, args.out), arguments.rules(args)
    )


def _daily_kpis(spark: SparkSession, args: Namespace) -> None:
    """Recompute the daily KPIs for each tower."""
    kpi_table = dated_table(spark, args.out)
    history.update_daily_kpis(
        _load_readings(spark, args), kpi_table, args.date or (), arguments.rules(args)
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the fault model and save it."""
    train_fn = training.train_and_assess if args.assess else training.train_for_live_use
    train_fn(_load_readings(spark, args), args.model, arguments.rules(args))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_registry_export(args: Namespace) -> RegistryExport:
    return RegistryExport(args.export, args.multiline)


def _load_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    event_table = dated_table(spark, args.readings)
    if event_table.exists():
        return events_to_readings(event_table.read())
    return spark.read.schema(schemas.ARCHIVE_TABLES["tower_readings"]).parquet(
        args.readings
    )
