"""Command-line arguments shared by several subcommands."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import asdict
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession

from mastwatch.functions.rules import RULES, Rules
from mastwatch.sources.progress import STARTING_OFFSETS, StreamOptions
from mastwatch.sources.weather import (
    LiveWeather,
    RecordedWeather,
    WeatherSource,
    make_url_builder,
)

FEED_HELP = "a folder or kafka://servers/topic"
RAW_FEED_HELP = "the raw feed: a folder of messages, lines:folder of plain JSON readings, or kafka://servers/topic"


def add_command(
    subparsers: Any,
    name: str,
    handler: Callable[[SparkSession, argparse.Namespace], None],
    **positionals: str,
) -> argparse.ArgumentParser:
    """Register a subcommand with the handler's docstring as help. ``positionals`` maps argument names to help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for argument, description in positionals.items():
        parser.add_argument(argument, help=description)
    return parser


def add_rule_options(parser: argparse.ArgumentParser) -> None:
    """Add the ``--rule`` option for overriding rule thresholds."""
    rule_names = ", ".join(asdict(RULES))
    parser.add_argument(
        "--rule",
        action="append",
        default=[],
        type=_rule,
        metavar="NAME=VALUE",
        help=f"change a limit: {rule_names} (the last two in seconds)",
    )


def rules(args: argparse.Namespace) -> Rules:
    """Build the rules with any ``--rule`` overrides applied."""
    return Rules(**dict(args.rule))


def add_stream_options(parser: argparse.ArgumentParser) -> None:
    """Add the checkpoint, trigger, starting offset and batch size options for a streaming job."""
    parser.add_argument(
        "--checkpoint", required=True, help="the job's progress; reuse it to resume"
    )
    parser.add_argument(
        "--interval",
        help='keep running at this pace, such as "5 seconds"; else catch up and stop',
    )
    parser.add_argument(
        "--first-position",
        choices=STARTING_OFFSETS,
        default="earliest",
        help="where a fresh start begins",
    )
    parser.add_argument(
        "--batch-limit", type=int, help="most files or records per micro-batch"
    )


def build_stream_options(args: argparse.Namespace) -> StreamOptions:
    """Build the stream options from the parsed arguments."""
    if args.interval and getattr(args, "end_of_input", False):
        raise argparse.ArgumentTypeError(
            "--end-of-input cannot be combined with --interval"
        )
    return StreamOptions(
        args.checkpoint, args.interval, args.first_position, args.batch_limit
    )


def add_lateness_options(
    parser: argparse.ArgumentParser, default: timedelta | None
) -> None:
    """Add the watermark delay and end-of-input options for a windowed job."""
    default_label = "unlimited" if default is None else f"{default.total_seconds():.0f}"
    parser.add_argument(
        "--lateness",
        type=_parse_seconds_or_unlimited,
        default=default,
        metavar="SECONDS",
        help=f'how long to wait for late rows, or "unlimited" (default {default_label})',
    )
    parser.add_argument(
        "--end-of-input",
        action="store_true",
        help="nothing more will come: close all windows",
    )


def add_weather_options(parser: argparse.ArgumentParser) -> None:
    """Add the options for choosing between recorded responses and the live weather API."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--weather-answers", help="recorded answers of the weather service, as Parquet"
    )
    source_group.add_argument(
        "--weather-url", help="the address of the weather service"
    )
    parser.add_argument(
        "--weather-rate",
        type=float,
        default=LiveWeather.requests_per_second,
        help="most requests per second",
    )


def weather(args: argparse.Namespace) -> WeatherSource:
    """Build the weather source from the parsed arguments."""
    if args.weather_answers:
        return RecordedWeather(args.weather_answers)
    return LiveWeather(make_url_builder(args.weather_url), args.weather_rate)


def _parse_seconds_or_unlimited(text: str) -> timedelta | None:
    try:
        return None if text == "unlimited" else timedelta(seconds=float(text))
    except ValueError:
        raise argparse.ArgumentTypeError(
            f'expected seconds or "unlimited", not {text!r}'
        ) from None


def _rule(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        default = asdict(RULES)[name]
        return name, (
            timedelta(seconds=float(value))
            if isinstance(default, timedelta)
            else type(default)(value)
        )
    except (KeyError, ValueError):
        raise argparse.ArgumentTypeError(
            f"expected a limit's NAME=NUMBER, not {text!r}"
        ) from None
