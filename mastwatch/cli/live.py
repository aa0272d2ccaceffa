"""CLI commands that run streaming jobs."""

from __future__ import annotations

from argparse import ArgumentTypeError, Namespace
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mastwatch import schemas
from mastwatch.analytics.messages import events_to_readings, valid_events
from mastwatch.analytics.outages import LIVE_WATERMARK_DELAY
from mastwatch.cli import arguments
from mastwatch.cli.arguments import FEED_HELP, RAW_FEED_HELP, add_command
from mastwatch.sources.external import CatalogTable
from mastwatch.sources.feeds import open_feed
from mastwatch.sources.tables import EVENT_DATE, Table
from mastwatch.streaming import boards
from mastwatch.streaming.chain import STAGES, LivePipeline, LiveOutputs
from mastwatch.streaming.clock import start_final_run
from mastwatch.streaming.dedup import start_resend_dedup, unique_readings_table
from mastwatch.streaming.detection import ALERT_LEVELS, start_detection
from mastwatch.streaming.direct import DirectServing
from mastwatch.streaming.episodes import start_alert_episodes
from mastwatch.streaming.runner import await_queries
from mastwatch.streaming.scoring import start_fault_scoring
from mastwatch.streaming.silences import silence_board, start_silence_watch
from mastwatch.streaming.storms import start_storm_alerts, storm_board
from mastwatch.streaming.throttle import ARRIVAL_LATENESS, start_throttle
from mastwatch.streaming.validation import start_validation

MONITORS = (
    "throughput",
    "status",
    "alert-rates",
    "episodes",
    "throttle",
    "silences",
    "dedup",
    "storms",
    "weather",
    "risk",
)


def register(subparsers: Any) -> None:
    """Register the streaming subcommands."""
    live_parser = add_command(
        subparsers, "live", _live, source=RAW_FEED_HELP, out="folder of the outputs"
    )
    live_parser.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        help="run only these stages",
    )
    live_parser.add_argument(
        "--feeds", help="keep the feeds at kafka://servers instead"
    )
    live_parser.add_argument(
        "--serving", help="keep the serving tables at this jdbc: URL instead"
    )
    live_parser.add_argument(
        "--event-table", help="keep the events in this Iceberg table instead"
    )
    arguments.add_weather_options(live_parser)
    arguments.add_lateness_options(live_parser, LIVE_WATERMARK_DELAY)

    validate_parser = add_command(
        subparsers,
        "validate",
        _validate,
        source=RAW_FEED_HELP,
        valid_events=FEED_HELP,
        dead_letters=FEED_HELP,
    )

    detect_parser = add_command(
        subparsers,
        "detect",
        _detect,
        source=f"valid events: {FEED_HELP}",
        alerts=FEED_HELP,
    )
    detect_parser.add_argument(
        "--levels", nargs="+", choices=ALERT_LEVELS, default=ALERT_LEVELS
    )
    detect_parser.add_argument(
        "--from-raw",
        action="store_true",
        help="validate the raw feed here too, which saves a hop",
    )
    detect_parser.add_argument(
        "--late-counts",
        help="table that counts dropped rows (default: inside the checkpoint)",
    )
    arguments.add_lateness_options(detect_parser, LIVE_WATERMARK_DELAY)

    serve_parser = add_command(
        subparsers, "serve", _serve, source=RAW_FEED_HELP, out="folder of the outputs"
    )
    serve_parser.add_argument(
        "--serving", help="keep the table of alerts at this jdbc: URL instead"
    )
    arguments.add_lateness_options(serve_parser, LIVE_WATERMARK_DELAY)

    score_parser = add_command(
        subparsers,
        "score",
        _score,
        valid_events=FEED_HELP,
        model="a saved model",
        out="table",
    )

    monitor_parser = add_command(subparsers, "monitor", _monitor)
    monitor_parser.add_argument("monitor", choices=MONITORS)
    monitor_parser.add_argument(
        "source",
        help=f"{FEED_HELP}: messages for throughput, observations for weather, registry rows for risk, else readings",
    )
    monitor_parser.add_argument("out", help="the table to keep current")
    monitor_parser.add_argument(
        "--from-events",
        action="store_true",
        help="take the readings from a feed of valid events",
    )
    monitor_parser.add_argument("--observations", help="the weather feed, for storms")
    arguments.add_lateness_options(monitor_parser, None)

    for parser in (
        live_parser,
        validate_parser,
        detect_parser,
        serve_parser,
        monitor_parser,
    ):
        arguments.add_rule_options(parser)
    for parser in (
        live_parser,
        validate_parser,
        detect_parser,
        serve_parser,
        score_parser,
        monitor_parser,
    ):
        arguments.add_stream_options(parser)


def _live(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming pipeline, from the raw feed to the event table and the serving tables."""
    outputs = LiveOutputs.under(spark, args.out, args.feeds, args.serving)
    if args.event_table:
        outputs = replace(
            outputs, event_table=CatalogTable(spark, args.event_table, EVENT_DATE)
        )
    options = arguments.build_stream_options(args)
    rules = arguments.rules(args)
    pipeline = LivePipeline(
        spark,
        open_feed(args.source),
        arguments.weather(args),
        outputs,
        options,
        args.lateness,
        rules,
    )
    pipeline.run(args.stages, args.end_of_input)
    if set(args.stages) == set(STAGES):
        pipeline.row_counts().show()


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split the raw feed into valid events and dead letters."""
    options = arguments.build_stream_options(args)
    messages_df = open_feed(args.source).messages(spark, options)
    output_feeds = open_feed(args.valid_events), open_feed(args.dead_letters)
    await_queries(
        [start_validation(messages_df, *output_feeds, options, arguments.rules(args))]
    )


def _detect(spark: SparkSession, args: Namespace) -> None:
    """Detect tower alerts and regional outages in valid events and publish them."""
    options = arguments.build_stream_options(args)
    source_feed = open_feed(args.source)
    if args.from_raw:
        events_df = valid_events(
            source_feed.messages(spark, options), arguments.rules(args)
        )
    else:
        events_df = source_feed.stream(spark, schemas.VALID_EVENT, options)
    start_query = partial(
        start_detection,
        events_df,
        open_feed(args.alerts).publish,
        options,
        levels=args.levels,
        lateness=args.lateness,
        late_counts=Table(spark, args.late_counts or f"{args.checkpoint}/late_counts"),
        rules=arguments.rules(args),
    )
    await_queries(
        [
            (
                start_final_run(spark, options, start_query)
                if args.end_of_input
                else start_query()
            )
        ]
    )


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Stream alerts from the raw feed directly to the dashboard's real-time table and report the latency."""
    outputs = LiveOutputs.under(spark, args.out, serving=args.serving)
    options = arguments.build_stream_options(args)
    messages_df = open_feed(args.source).messages(spark, options)
    rules = arguments.rules(args)
    job = DirectServing(
        messages_df,
        outputs.realtime_table,
        outputs.dead_letters,
        options,
        args.lateness,
        rules,
    )
    job.run(args.end_of_input)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score valid events with a saved fault model."""
    options = arguments.build_stream_options(args)
    events_df = open_feed(args.valid_events).stream(spark, schemas.VALID_EVENT, options)
    await_queries(
        [start_fault_scoring(events_df, args.model, Table(spark, args.out), options)]
    )


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Continuously update one of the monitoring tables from a stream."""
    if args.monitor == "episodes" and args.lateness is None and not args.end_of_input:
        raise ArgumentTypeError(
            "no episode would ever close: give a --lateness, or --end-of-input"
        )
    start_query = partial(_start_monitor, spark, args)
    await_queries(
        [
            (
                start_final_run(
                    spark, arguments.build_stream_options(args), start_query
                )
                if args.end_of_input
                else start_query()
            )
        ]
    )


def _start_monitor(spark: SparkSession, args: Namespace) -> StreamingQuery:
    options = arguments.build_stream_options(args)
    rules = arguments.rules(args)
    output_path = args.out
    lateness = args.lateness

    def read_stream(
        table_name: str = "tower_readings", address: str = args.source
    ) -> DataFrame:
        if args.from_events and table_name == "tower_readings":
            return events_to_readings(
                open_feed(address).stream(spark, schemas.VALID_EVENT, options)
            )
        return open_feed(address).stream(
            spark, schemas.ARCHIVE_TABLES[table_name], options
        )

    match args.monitor:
        case "throughput":
            messages_df = open_feed(args.source).messages(spark, options)
            return boards.start_feed_throughput(
                messages_df,
                boards.minute_board(spark, output_path),
                options,
                lateness,
                rules,
            )
        case "status":
            return boards.start_tower_status(
                read_stream(), boards.tower_board(spark, output_path), options, rules
            )
        case "alert-rates":
            rates_table = boards.area_window_board(spark, output_path)
            return boards.start_alert_rates(
                read_stream(), rates_table, options, lateness, rules=rules
            )
        case "episodes":
            return start_alert_episodes(
                read_stream(), Table(spark, output_path), options, lateness, rules=rules
            )
        case "throttle":
            watermark_delay = ARRIVAL_LATENESS if lateness is None else lateness
            return start_throttle(
                read_stream(),
                Table(spark, output_path),
                options,
                lateness=watermark_delay,
                rules=rules,
            )
        case "silences":
            return start_silence_watch(
                read_stream(), silence_board(spark, output_path), options
            )
        case "dedup":
            return start_resend_dedup(
                read_stream(), unique_readings_table(spark, output_path), options
            )
        case "weather":
            return boards.start_latest_weather(
                read_stream("weather_observations"),
                boards.tower_board(spark, output_path),
                options,
            )
        case "risk":
            return boards.start_regional_risk(
                read_stream("cell_registry"),
                boards.area_board(spark, output_path),
                options,
            )
        case "storms" if args.observations:
            observations_df = read_stream("weather_observations", args.observations)
            return start_storm_alerts(
                observations_df,
                read_stream(),
                storm_board(spark, output_path),
                options,
                rules=rules,
            )
    raise ArgumentTypeError("the storms monitor needs --observations")
