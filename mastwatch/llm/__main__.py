"""Run one of the corpus plans and save its result: ``python -m mastwatch.llm PLAN CORPUS OUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from mastwatch.llm import plans
from mastwatch.plans.catalog import discover_plans
from mastwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan specified on the command line."""
    available_plans = discover_plans(plans)
    parser = argparse.ArgumentParser(
        prog="python -m mastwatch.llm",
        description=plans.__doc__,
        epilog="plans:\n"
        + "\n".join(
            f"  {name}\n      {plan.__doc__}" for name, plan in available_plans.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "plan", choices=available_plans, metavar="plan", help="one of the plans below"
    )
    parser.add_argument("corpus", help="a folder with a <table>.parquet for each table")
    parser.add_argument("out", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    available_plans[args.plan](
        build_session(f"mastwatch {args.plan}"), args.corpus
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
