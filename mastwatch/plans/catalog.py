"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from mastwatch.plans import (
    coverage,
    dashboard,
    event_history,
    feed_quality,
    learning,
    live,
    monitors,
    network,
    outages,
    towers,
    weather,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    live,
    monitors,
    event_history,
    towers,
    dashboard,
    feed_quality,
    network,
    outages,
    weather,
    coverage,
    learning,
)


def get_all_plans() -> dict[str, Plan]:
    """Return all telemetry plans, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in discover_plans(module).items()
    }


def discover_plans(module: ModuleType) -> dict[str, Plan]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: plan
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
