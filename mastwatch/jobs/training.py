"""Jobs that train the fault model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mastwatch.functions.rules import RULES, Rules
from mastwatch.models.faults import (
    compare_with_limits,
    build_fault_examples,
    train_fault_model,
    with_fault_score,
)
from mastwatch.models.logistic import is_held_out
from mastwatch.sources.storage import stage

log = logging.getLogger(__name__)


def train_and_assess(
    readings: DataFrame, model_path: str, rules: Rules = RULES
) -> DataFrame:
    """Train and save a model without the held-out towers, log its metrics on them, and score all towers."""
    examples = stage(build_fault_examples(readings, "tower_id", rules=rules)).select(
        "*", is_held_out()
    )
    model = train_fault_model(examples.filter(~col("held_out")))
    model.save(model_path)
    scored = with_fault_score(examples, model)
    for name, metrics in compare_with_limits(scored.filter("held_out"), rules).items():
        log.info("Finding faults at held-out towers, %s: %s", name, metrics)
    return scored.select("reading_id", "tower_id", "held_out", "is_anomaly", "score")


def train_for_live_use(
    readings: DataFrame, model_path: str, rules: Rules = RULES
) -> None:
    """Train a model on all labelled readings and save it. ``model_path`` must not already exist."""
    train_fault_model(build_fault_examples(readings, "is_anomaly", rules=rules)).save(
        model_path
    )
