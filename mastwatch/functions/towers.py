"""Column expressions for operator names, tower scores and area risk levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from mastwatch.functions.values import as_column, map_values

# The mobile country code (MCC), operator names by mobile network code (MNC), and unassigned MNCs.
COUNTRY_CODE = 602
OPERATOR_NAMES = {1: "Orange", 2: "Vodafone", 3: "e&", 4: "WE"}
UNASSIGNED_NETS = (10, 11)

# The fixed display order of the operators, and the score per radio technology (unlisted ones score 1).
OPERATOR_RANKS = {"Vodafone": 1, "e&": 2, "Orange": 3, "WE": 4}
RADIO_SCORES = {"LTE": 4, "UMTS": 3, "GSM": 2}
HEALTH_PER_POINT = 25.0

# Minimum LTE percentages for an area to be classified as low or medium risk.
LOW_RISK_PCT = 70
MEDIUM_RISK_PCT = 40


def operator_name() -> Column:
    """Return the operator name for the ``net`` code, or null for an unknown code."""
    return map_values("net", OPERATOR_NAMES)


def operator_rank() -> Column:
    """Return the display position of ``operator``, or null for an unknown operator."""
    return map_values("operator", OPERATOR_RANKS)


def is_lte() -> Column:
    """Check whether ``radio`` is exactly LTE. Null evaluates to false."""
    return col("radio").eqNullSafe("LTE")


def radio_score() -> Column:
    """Score the tower's ``radio`` technology from 1 to 4."""
    return map_values("radio", RADIO_SCORES, default=1)


def health_score() -> Column:
    """Return the radio score scaled to a maximum of 100."""
    return radio_score() * HEALTH_PER_POINT


def risk_level(lte_pct: Column | str) -> Column:
    """Classify an area's risk as LOW, MEDIUM or HIGH. A lower LTE percentage means a higher risk."""
    pct = as_column(lte_pct)
    return (
        when(pct >= LOW_RISK_PCT, "LOW")
        .when(pct >= MEDIUM_RISK_PCT, "MEDIUM")
        .otherwise("HIGH")
    )


def risk_score(lte_pct: Column | str) -> Column:
    """Return the percentage of towers without LTE."""
    return F.round(100 - as_column(lte_pct), 2)
