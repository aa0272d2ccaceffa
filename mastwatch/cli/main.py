"""CLI entry point: argument parsing and command dispatch."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

import mastwatch
from mastwatch.cli import batch, live, reports
from mastwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Job status is logged; results are printed."""
    parser = argparse.ArgumentParser(prog="mastwatch", description=mastwatch.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for module in (live, batch, reports):
        module.register(subparsers)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(mastwatch.__name__).setLevel(logging.INFO)
    try:
        args.run(build_session(f"mastwatch {args.command}"), args)
    except argparse.ArgumentTypeError as exc:
        parser.error(str(exc))
