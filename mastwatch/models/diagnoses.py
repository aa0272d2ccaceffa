"""Calibrate root cause attribution against the operations team's fault tickets.

A multinomial logistic model uses each cause's attribution share as a prior and multiplies it by one factor per
categorical feature, such as the symptom or rain level. Without tickets every factor is 1. The features have low
cardinality, so the model is fitted on aggregated counts: at most about ten thousand rows, regardless of alert volume.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, when, zeroifnull

from mastwatch.analytics.readings import build_hot_tower_filter
from mastwatch.operators.keyed import lookup_join
from mastwatch.operators.ordered import as_of_join

# Added to every prior so that tickets can still support a cause whose share from the readings is zero.
_PRIOR_SMOOTHING = 0.1
_PENALTY, _STEPS = 0.5, 500


def with_diagnoses(alerts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``ticket_id`` and ``diagnosis`` from the tower's latest ticket as of each alert, if it covers the alert.

    Ties on start time go to the last ticket filed, which supersedes the others. Tickets with no end time never match.
    """
    is_hot = build_hot_tower_filter(alerts, tickets)
    matched = as_of_join(
        alerts,
        tickets,
        ["tower_id"],
        "event_time",
        ("started_at", "ticket_id"),
        "ticket",
        is_hot,
    )
    ticket = when(col("event_time") <= col("ticket.ended_at"), col("ticket"))
    return matched.select(
        *alerts.columns,
        ticket["ticket_id"].alias("ticket_id"),
        ticket["cause"].alias("diagnosis"),
    )


def calibrate_cause_weights(
    alerts: DataFrame, shares: Mapping[str, Column], cardinalities: Mapping[str, int]
) -> dict[str, Column]:
    """Return a weight per cause, calibrated on the alerts whose ``diagnosis`` is one of the causes.

    ``cardinalities`` maps each zero-indexed feature column to its number of values; ``shares`` must depend only on
    those columns. Tickets are weighted equally, so a tower with many alerts cannot dominate the fit.
    """
    priors = {
        cause: zeroifnull(share) + _PRIOR_SMOOTHING for cause, share in shares.items()
    }
    counts = (
        alerts.filter(col("diagnosis").isin(*shares))
        .groupBy("ticket_id", "diagnosis", *cardinalities)
        .count()
    )
    with_totals = lookup_join(
        counts,
        counts.groupBy("ticket_id").agg(F.sum("count").alias("size")),
        ["ticket_id"],
    )
    votes = (
        F.sum((col("diagnosis") == cause).cast("int") * col("count") / col("size"))
        for cause in shares
    )
    aggregated = with_totals.groupBy(*cardinalities).agg(array(*votes).alias("votes"))
    rows = aggregated.select(
        array(*cardinalities), array(*priors.values()), "votes"
    ).collect()
    if not rows:
        return dict(shares)

    values, prior_weights, ticket_counts = map(np.array, zip(*sorted(rows)))
    one_hot = np.hstack(
        [np.eye(size)[column] for size, column in zip(cardinalities.values(), values.T)]
    )
    log_factors = np.split(
        _fit_log_factors(one_hot, prior_weights, ticket_counts),
        np.cumsum(list(cardinalities.values()))[:-1],
    )
    return {
        cause: prior
        * exp(
            sum(
                lit(coefs[:, i].tolist())[col(name)]
                for name, coefs in zip(cardinalities, log_factors)
            )
        )
        for i, (cause, prior) in enumerate(priors.items())
    }


def _fit_log_factors(
    one_hot: np.ndarray, prior_weights: np.ndarray, ticket_counts: np.ndarray
) -> np.ndarray:
    """Fit log factors by Newton's method with a fixed Hessian bound, which prevents overshooting (Böhning, 1992)."""
    totals = ticket_counts.sum(axis=1, keepdims=True)
    inv_hessian_bound = np.linalg.inv(
        one_hot.T @ (one_hot * totals) / 2 + _PENALTY * np.eye(one_hot.shape[1])
    )
    log_factors = np.zeros((one_hot.shape[1], prior_weights.shape[1]))
    for _ in range(_STEPS):
        weights = prior_weights * np.exp(one_hot @ log_factors)
        expected = totals * weights / weights.sum(axis=1, keepdims=True)
        log_factors += inv_hessian_bound @ (
            one_hot.T @ (ticket_counts - expected) - _PENALTY * log_factors
        )
    return log_factors
