"""Plans that train and apply models on the archive. Held-out evaluation metrics are logged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastwatch.analytics.messages import valid_events
from mastwatch.jobs.training import train_and_assess, train_for_live_use
from mastwatch.models import segments
from mastwatch.models.attenuation import fit_signal_attenuation
from mastwatch.models.early_warning import predict_early_warnings
from mastwatch.models.load import compute_forecast_errors, forecast_load
from mastwatch.models.logistic import evaluate_scores
from mastwatch.models.outliers import find_outlier_readings
from mastwatch.models.root_cause import infer_root_causes
from mastwatch.plans.replay import Replay
from mastwatch.sources.archive import has_table, read_table
from mastwatch.streaming.scoring import start_fault_scoring

log = logging.getLogger(__name__)


def anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reading's probability of a real fault, using a model trained without the held-out towers."""
    return train_and_assess(
        _load_readings(spark, data_dir), Replay(spark, data_dir).path("model")
    )


def live_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw feed as a stream, using a fault model trained on the archived readings."""
    replay = Replay(spark, data_dir)
    train_for_live_use(_load_readings(spark, data_dir), replay.path("model"))
    events = valid_events(replay.stream("tower_messages"))
    scores = replay.table("scores")
    start_fault_scoring(
        events, replay.path("model"), scores, replay.options()
    ).awaitTermination()
    return scores.read()


def early_warning_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of an alert in the next ten minutes for each alert-free tower window."""
    predictions = predict_early_warnings(_load_readings(spark, data_dir))
    log.info(
        "Early warning at held-out towers: %s",
        evaluate_scores(predictions.filter("held_out"), col("score"), "alerts_next"),
    )
    return predictions


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tower's hourly user count with a forecast for the next hour."""
    forecasts = forecast_load(_load_readings(spark, data_dir))
    log.info(
        "Mean absolute error at held-out towers: %s",
        compute_forecast_errors(forecasts.filter("held_out")),
    )
    return forecasts


def tower_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster towers into four segments by their typical signal, latency, load and drop rate."""
    return segments.segment_towers(_load_readings(spark, data_dir))


def reading_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are multivariate outliers."""
    return find_outlier_readings(_load_readings(spark, data_dir))


def weather_signal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the signal attenuation in decibels due to rain, wind, cloud and peak hours."""
    return fit_signal_attenuation(
        _load_readings(spark, data_dir),
        read_table(spark, data_dir, "weather_observations"),
    )


def root_cause_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each alert's most likely root cause: weather, congestion, a regional failure or a local fault."""
    return infer_root_causes(
        _load_readings(spark, data_dir),
        read_table(spark, data_dir, "weather_observations"),
        read_table(spark, data_dir, "tower_inventory"),
        (
            read_table(spark, data_dir, "fault_tickets")
            if has_table(spark, data_dir, "fault_tickets")
            else None
        ),
    )


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tower_readings")
