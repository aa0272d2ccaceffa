"""Score the event stream with a saved fault model."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mastwatch.models.faults import with_fault_score
from mastwatch.sources.progress import StreamOptions
from mastwatch.sources.tables import Table
from mastwatch.streaming.runner import start


def start_fault_scoring(
    events: DataFrame, model_path: str, scores: Table, options: StreamOptions
) -> StreamingQuery:
    """Append the fault probability of each valid event to ``scores``. The model is loaded once, at startup."""
    model = LogisticRegressionModel.load(model_path)
    scored = with_fault_score(events, model).select(
        "message_id", "tower_id", "is_anomaly", "score"
    )
    scores.create(scored.schema)
    return start(scored, options, scores.append)
