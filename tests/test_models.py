"""Tests for the models against NumPy reference results, injected root causes, and held-out towers."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from mastwatch.jobs.training import train_and_assess
from mastwatch.models.attenuation import TERMS, fit_signal_attenuation
from mastwatch.models.diagnoses import with_diagnoses
from mastwatch.models.early_warning import build_alert_free_windows
from mastwatch.models.logistic import evaluate_scores
from mastwatch.models.outliers import OUTLIER_THRESHOLD, find_outlier_readings
from mastwatch.models.root_cause import CAUSES, infer_root_causes
from mastwatch.models.segments import PROFILE_MEASURES, segment_towers
from mastwatch.plans import learning
from mastwatch.schemas import MEASURES
from mastwatch.sources.archive import read_table
from tests.support import (
    time_at,
    collect_column,
    make_df,
    make_inferred_df,
    make_observation,
    query_archive,
    make_reading,
    collect_dicts,
    roc_auc,
    collect_tuples,
)


def held_out(rows):
    return [row for row in rows if row["held_out"]]


def assert_probabilities(rows):
    assert rows and all(0 <= row["score"] <= 1 for row in rows)


def test_anomaly_classifier_generalizes_to_held_out_towers(spark, sample_archive):
    predictions = collect_dicts(learning.anomaly_classifier(spark, sample_archive))
    assert_probabilities(predictions)
    assert all(row["held_out"] == (row["tower_id"] % 5 == 0) for row in predictions)
    assert roc_auc(held_out(predictions), "is_anomaly") >= 0.95


def test_scores_every_reading_without_leaking_held_out_labels(
    spark, awkward_archive, tmp_path
):
    readings_df = read_table(spark, awkward_archive, "tower_readings")
    flipped_df = readings_df.withColumn(
        "is_anomaly", col("is_anomaly") != (col("tower_id") % 5 == 0)
    )
    original_scores, flipped_scores = (
        dict(
            collect_tuples(
                train_and_assess(df, str(tmp_path / name)), "reading_id", "score"
            )
        )
        for name, df in {"one": readings_df, "other": flipped_df}.items()
    )
    valid_rows = query_archive(
        awkward_archive,
        "SELECT reading_id FROM valid_readings WHERE tower_id IS NOT NULL",
    )
    assert set(original_scores) == {row["reading_id"] for row in valid_rows}
    assert all(0 <= score <= 1 for score in original_scores.values())
    assert original_scores == pytest.approx(flipped_scores, abs=1e-6)


def test_saved_model_scores_live_feed(spark, sample_archive):
    predictions = collect_dicts(learning.live_anomaly_scoring(spark, sample_archive))
    valid_rows = query_archive(
        sample_archive, "SELECT message_id FROM valid_messages ORDER BY 1"
    )
    assert sorted(row["message_id"] for row in predictions) == [
        row["message_id"] for row in valid_rows
    ]
    assert_probabilities(predictions)
    assert roc_auc(predictions, "is_anomaly") >= 0.95


def test_evaluation_metrics_match_exact_precision_and_roc_auc(spark):
    rng = random.Random(1)
    rows = [
        {"score": (score := rng.random()), "label": rng.random() < score}
        for _ in range(2_000)
    ]
    rows += [{"score": 0.0, "label": True}, {"score": 1.0, "label": None}]
    metrics = evaluate_scores(make_inferred_df(spark, rows), col("score"), "label")
    flagged_labels = [row["label"] for row in rows[:-1] if row["score"] >= 0.5]
    assert metrics.examples == 2_001 and metrics.precision == pytest.approx(
        sum(flagged_labels) / len(flagged_labels)
    )
    assert metrics.roc_auc == pytest.approx(roc_auc(rows, "label"), abs=1e-3)


def test_early_warning_model_generalizes_to_held_out_towers(spark, sample_archive):
    predictions = collect_dicts(learning.early_warning_model(spark, sample_archive))
    assert_probabilities(predictions)
    assert roc_auc(held_out(predictions), "alerts_next") >= 0.6


def test_alert_free_windows_have_correct_labels_and_no_lookahead_leakage(
    spark, awkward_archive
):
    readings_df = read_table(spark, awkward_archive, "tower_readings")
    expected = query_archive(
        awkward_archive,
        """WITH windows AS (
            SELECT tower_id, window_start, bool_or(alerting) AS alerted FROM valid_readings GROUP BY ALL
        )
        SELECT w.tower_id, w.window_start, n.alerted FROM windows w
        LEFT JOIN windows n ON n.tower_id = w.tower_id AND n.window_start = w.window_start + INTERVAL 10 MINUTE
        WHERE NOT w.alerted AND w.tower_id IS NOT NULL AND w.window_start IS NOT NULL
        ORDER BY ALL""",
    )
    windows_df = build_alert_free_windows(readings_df)
    assert collect_tuples(windows_df, "tower_id", "window_start", "alerts_next") == [
        tuple(row.values()) for row in expected
    ]
    cutoff = time_at(12 * 60)
    features_at_cutoff_df = build_alert_free_windows(
        readings_df.where(col("event_time") < cutoff)
    ).drop("alerts_next")
    assert collect_tuples(features_at_cutoff_df) == collect_tuples(
        windows_df.where(col("window_start") < cutoff).drop("alerts_next")
    )


def test_load_forecast_beats_naive_baseline(spark, sample_archive):
    hourly_pdf = pd.DataFrame(
        held_out(collect_dicts(learning.load_forecast(spark, sample_archive)))
    ).dropna()
    mae = (
        hourly_pdf[["forecast", "avg_users"]]
        .sub(hourly_pdf["next_users"], axis=0)
        .abs()
        .mean()
    )
    assert len(hourly_pdf) >= 100 and mae["forecast"] <= 0.75 * mae["avg_users"]


def test_every_tower_hour_has_finite_non_negative_forecast(spark, awkward_archive):
    expected = query_archive(
        awkward_archive,
        """WITH hours AS (
            SELECT tower_id, hour_start, sum(connected_users) / count(*) AS users
            FROM (SELECT DISTINCT * FROM valid_readings WHERE tower_id IS NOT NULL AND event_time IS NOT NULL)
            GROUP BY ALL
        )
        SELECT h.*, n.users AS next_users FROM hours h
        LEFT JOIN hours n ON n.tower_id = h.tower_id AND n.hour_start = h.hour_start + INTERVAL 1 HOUR
        ORDER BY ALL""",
    )
    actual = collect_tuples(
        learning.load_forecast(spark, awkward_archive),
        "tower_id",
        "hour_start",
        "avg_users",
        "next_users",
        "forecast",
    )
    assert [row[:-1] for row in actual] == [tuple(row.values()) for row in expected]
    assert all(0 <= row[-1] < math.inf for row in actual)


def test_segments_explain_at_least_half_of_variance(spark, sample_archive):
    towers_pdf = pd.DataFrame(
        collect_dicts(learning.tower_segments(spark, sample_archive))
    )
    profiles = towers_pdf[list(PROFILE_MEASURES)]
    scaled = (profiles - profiles.mean()) / profiles.std(ddof=0)
    residuals = scaled - scaled.groupby(towers_pdf["segment"]).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.5 * (scaled**2).to_numpy().sum()
    assert towers_pdf.sort_values("tower_id")["segment"].unique().tolist() == [
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize(
    ("users", "expected"),
    [
        ([], []),
        ([5, 5], [1, 1]),
        ([9, 5, 9], [1, 2, 1]),
        ([7] * 60 + [8, 9, 900], [1] * 60 + [2, 3, 4]),
    ],
    ids=["none", "one profile", "two profiles", "four profiles"],
)
def test_few_distinct_profiles_each_get_a_segment(spark, users, expected):
    readings = [
        make_reading(tower_id=tower_id, connected_users=count)
        for tower_id, count in enumerate(users)
    ]
    segments_df = segment_towers(make_df(spark, "tower_readings", readings))
    assert collect_tuples(segments_df, "tower_id", "segment") == list(
        enumerate(expected)
    )


def test_outlier_scores_are_squared_mahalanobis_distances(spark, awkward_archive):
    readings_sql = "SELECT DISTINCT * FROM valid_readings WHERE is_peak_hour IS NOT NULL AND call_drop_rate BETWEEN 0 AND 1"
    expected = {}
    for _, group in pd.DataFrame(query_archive(awkward_archive, readings_sql)).groupby(
        "is_peak_hour"
    ):
        centered = (group[MEASURES.names] - group[MEASURES.names].mean()).to_numpy(
            float
        )
        scores = (
            centered * np.linalg.solve(np.cov(centered.T, bias=True), centered.T).T
        ).sum(axis=1)
        expected |= {
            reading_id: score
            for reading_id, score in zip(group["reading_id"], scores)
            if score > OUTLIER_THRESHOLD
        }
    actual = collect_tuples(
        learning.reading_outlier_scores(spark, awkward_archive), "reading_id", "score"
    )
    assert len(actual) == len(expected) > 0 and dict(actual) == pytest.approx(
        expected, rel=1e-7
    )


def test_group_with_singular_covariance_has_no_outliers(spark):
    readings = [
        make_reading(latency_ms=1.0 + n, connected_users=n**3, signal_strength=-n / 2)
        for n in range(50)
    ]
    assert find_outlier_readings(
        make_df(spark, "tower_readings", readings), min_score=0
    ).isEmpty()


def test_attenuation_matches_least_squares_fit(spark, awkward_archive, small_floods):
    asof_join_sql = """SELECT r.signal_strength, r.is_peak_hour, w.rain, w.wind_speed, w.cloud_cover
        FROM (SELECT DISTINCT * FROM valid_readings) r
        ASOF JOIN (SELECT * FROM graded_observations WHERE last_of_instant) w
            ON w.tower_id = r.tower_id AND w.fetched_at <= r.event_time
        WHERE w.fetched_at >= r.event_time - INTERVAL 2 HOUR"""
    examples_pdf = (
        pd.DataFrame(query_archive(awkward_archive, asof_join_sql))
        .dropna()
        .astype(float)
        .assign(intercept=1.0)
    )
    terms = ["intercept", *TERMS]
    signal = examples_pdf["signal_strength"]
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        examples_pdf[terms], signal
    )
    actual = collect_dicts(learning.weather_signal_model(spark, awkward_archive))
    assert {row["term"]: row["coefficient"] for row in actual} == pytest.approx(
        dict(zip(terms, coefficients))
    )
    assert actual[0]["examples"] == len(examples_pdf)
    assert actual[0]["r_squared"] == pytest.approx(
        1 - residual_sum_squares / (signal.var(ddof=0) * len(signal))
    )


@pytest.mark.parametrize("count", [0, 20])
def test_attenuation_is_null_when_weather_is_constant(spark, count):
    readings = [
        make_reading(time_at(n), signal_strength=-70.0 - n, is_peak_hour=n > 9)
        for n in range(count)
    ]
    weather_df = make_df(spark, "weather_observations", [make_observation()])
    fit_df = fit_signal_attenuation(
        make_df(spark, "tower_readings", readings), weather_df
    )
    assert (
        collect_tuples(fit_df, "coefficient", "examples", "r_squared")
        == [(None, count, None)] * 5
    )


def test_recovers_injected_root_causes_and_ignores_non_causal_wind(spark):
    rng = random.Random(2)
    readings, observations, true_causes = [], [], {}
    for hour in range(40):
        failed_area, stormy_area = rng.sample(range(20), 2)
        for tower_id in range(120):
            rain = 8.0 * (tower_id // 20 == stormy_area)
            users = rng.choices([100, 900], [19, 1])[0]
            risks = {
                "regional": 0.9 * (tower_id // 20 == failed_area),
                "weather": 0.08 * rain,
            }
            risks |= {"congestion": 0.5 * (users > 100), "local": 0.02}
            cause = next(
                (name for name, risk in risks.items() if rng.random() < risk), None
            )
            measures = {
                "connected_users": users,
                "call_drop_rate": 0.2 if cause else 0.01,
            }
            readings.append(
                make_reading(
                    time_at(60 * hour + 1),
                    tower_id=tower_id,
                    area=tower_id // 20,
                    **measures,
                )
            )
            wind = rng.choice([5.0, 70.0]) if hour < 4 and not rain else 5.0
            observations.append(
                make_observation(
                    time_at(60 * hour), tower_id=tower_id, rain=rain, wind_speed=wind
                )
            )
            true_causes |= {readings[-1]["reading_id"]: cause} if cause else {}
    tables = {
        "tower_readings": readings,
        "weather_observations": observations,
        "tower_inventory": [],
    }
    inferred_causes = dict(
        collect_tuples(
            infer_root_causes(*(make_df(spark, *table) for table in tables.items())),
            "reading_id",
            "cause",
        )
    )
    assert set(inferred_causes) == set(true_causes)
    correct_counts = Counter(
        cause
        for reading_id, cause in true_causes.items()
        if inferred_causes[reading_id] == cause
    )
    total_counts = Counter(true_causes.values())
    assert all(
        correct_counts[cause] >= 0.8 * total_counts[cause] for cause in CAUSES
    ), (correct_counts, total_counts)


def test_cause_shares_sum_to_one_for_every_alert(spark, awkward_archive, small_floods):
    alerts = query_archive(
        awkward_archive,
        "SELECT DISTINCT reading_id FROM valid_readings WHERE alerting ORDER BY 1",
    )
    attributed_df = learning.root_cause_model(spark, awkward_archive)
    assert collect_column(attributed_df, "reading_id") == [
        row["reading_id"] for row in alerts
    ]
    assert all(
        sum(row[f"{cause}_share"] for cause in CAUSES) == pytest.approx(1)
        for row in collect_dicts(attributed_df)
    )


def make_ticket(ticket_id, tower_id, started_at, ended_at, cause):
    return {
        "ticket_id": ticket_id,
        "tower_id": tower_id,
        "started_at": started_at,
        "ended_at": ended_at,
        "cause": cause,
    }


def test_alert_gets_diagnosis_from_latest_ticket_for_its_fault_interval(spark):
    alerts_df = make_df(
        spark,
        "tower_readings",
        [
            make_reading(None),
            *(make_reading(time_at(minute)) for minute in (-1, 0, 9, 11, 30)),
        ],
    )
    fault_intervals = [
        (time_at(), time_at(10), "weather"),
        (time_at(), time_at(10), "local"),
        (time_at(20), None, "regional"),
    ]
    tickets_df = make_df(
        spark,
        "fault_tickets",
        [
            make_ticket(ticket_id, 1, *interval)
            for ticket_id, interval in enumerate(fault_intervals)
        ],
    )
    actual = collect_tuples(
        with_diagnoses(alerts_df, tickets_df), "event_time", "diagnosis"
    )
    assert [diagnosis for _, diagnosis in actual] == [
        None,
        None,
        "local",
        "local",
        None,
        None,
    ]


def test_root_cause_model_learns_from_tickets_without_bias_from_alert_bursts_or_held_out_towers(
    spark,
):
    symptoms = {"congestion": {"latency_ms": 300.0}, "local": {"call_drop_rate": 0.2}}
    true_causes = {
        tower_id: "congestion" if tower_id % 2 else "local" for tower_id in range(100)
    }
    readings = [
        make_reading(tower_id=tower_id, area=tower_id, **symptoms[cause])
        for tower_id, cause in true_causes.items()
    ]
    readings += [
        make_reading(time_at(0, second), area=1, latency_ms=300.0)
        for second in range(500)
    ]
    ticket_causes = {
        tower_id: "weather" if tower_id % 5 == 0 or tower_id == 1 else cause
        for tower_id, cause in true_causes.items()
    }
    tickets = [
        make_ticket(tower_id, tower_id, time_at(), time_at(10), cause)
        for tower_id, cause in ticket_causes.items()
    ]
    tables = {
        "tower_readings": readings,
        "weather_observations": [],
        "tower_inventory": [],
        "fault_tickets": tickets,
    }
    rows = collect_dicts(
        infer_root_causes(*(make_df(spark, *table) for table in tables.items()))
    )
    assert len(rows) == 600 and all(
        row["cause"] == true_causes[row["tower_id"]] for row in rows
    )
    assert max(row["weather_share"] for row in rows) < 0.1
