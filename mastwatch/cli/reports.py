"""CLI commands that show or save results."""

from __future__ import annotations

from argparse import Namespace, RawDescriptionHelpFormatter
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from mastwatch.cli.arguments import add_command
from mastwatch.jobs.dashboard import PANELS, read_panel
from mastwatch.plans.catalog import get_all_plans
from mastwatch.sources.tables import open_table


def register(subparsers: Any) -> None:
    """Register the reporting subcommands."""
    plans = get_all_plans()
    run_parser = add_command(subparsers, "run", _run)
    run_parser.add_argument(
        "plan", choices=plans, metavar="plan", help="one of the plans below"
    )
    run_parser.add_argument(
        "data_dir", help="the archive: a folder with a <table>.parquet for each table"
    )
    run_parser.formatter_class = RawDescriptionHelpFormatter
    run_parser.epilog = "plans:\n" + "\n".join(
        f"  {name}\n      {plan.__doc__}" for name, plan in plans.items()
    )

    show_parser = add_command(
        subparsers, "show", _show, table="folder of a stored table"
    )
    show_parser.add_argument(
        "--version", type=int, help="read the table as of this version, counted from 1"
    )

    panel_parser = add_command(
        subparsers,
        "panel",
        _panel,
        serving="the serving store: a folder or a jdbc: URL",
    )
    panel_parser.add_argument("panel", choices=PANELS)
    panel_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="read only the alerts stored from this date on",
    )

    for parser in (run_parser, show_parser, panel_parser):
        parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        parser.add_argument(
            "--output",
            help="instead of printing, save all rows as Parquet in this new folder",
        )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a report or replay a job against an archive folder."""
    _write_or_show(get_all_plans()[args.plan](spark, args.data_dir), args)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Read the latest or an earlier version of a stored table."""
    _write_or_show(open_table(spark, args.table).read(args.version), args)


def _panel(spark: SparkSession, args: Namespace) -> None:
    """Read a dashboard panel from the serving store."""
    _write_or_show(read_panel(spark, args.serving, args.panel, args.since), args)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)
