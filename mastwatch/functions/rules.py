"""What makes a reading valid, an alert, or part of a regional outage."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from mastwatch.functions.times import DAY, to_micros, micros_between, period_start
from mastwatch.functions.values import exceeds, finite_or_null

ALERT_TYPES = ("OVERLOADED", "WEAK_SIGNAL", "HIGH_DROP_RATE", "HIGH_LATENCY")
OUTAGE_ALERT_TYPE = "REGIONAL_OUTAGE"

# The network's time zone and its morning and evening rush hours.
NETWORK_TIMEZONE = "Africa/Cairo"
PEAK_HOURS = (7, 8, 9, 17, 18, 19)


@dataclass(frozen=True)
class Rules:
    """The operating limits, and the conditions they put on a reading's measures.

    The conditions compare plain columns, so that they reach a Parquet scan as pushed filters.
    """

    signal_floor: float = -120.0
    signal_ceiling: float = 0.0
    weak_signal: float = -90.0
    overload_users: int = 800
    high_drop_rate: float = 0.05
    high_latency_ms: float = 200.0
    outage_towers: int = 3
    window: timedelta = timedelta(minutes=10)
    # How far a tower's clock may run ahead of the broker's and still close windows.
    clock_tolerance: timedelta = timedelta(minutes=1)

    def is_valid(self) -> Column:
        """Signal, latency and users are all present and possible. Nothing else is checked."""
        return (
            col("signal_strength").between(self.signal_floor, self.signal_ceiling)
            & exceeds("latency_ms", 0.0)
            & (col("connected_users") >= 0)
        )

    def range_faults(self) -> dict[str, Column]:
        """The ways in which a measure can hold an impossible value, by name."""
        signal = finite_or_null("signal_strength")
        return {
            "signal_low": signal < self.signal_floor,
            "signal_high": signal > self.signal_ceiling,
            "latency_not_positive": finite_or_null("latency_ms") <= 0,
            "users_negative": col("connected_users") < 0,
        }

    def faults(self) -> dict[str, Column]:
        """Every reason for which a reading is not valid, by name."""
        return self.range_faults() | {
            "signal_missing": finite_or_null("signal_strength").isNull(),
            "latency_missing": finite_or_null("latency_ms").isNull(),
            "users_missing": col("connected_users").isNull(),
        }

    def is_degraded(self) -> Column:
        """Weak signal or dropped calls: what counts towards an outage. Slowness alone does not."""
        return self._is_weak() | exceeds("call_drop_rate", self.high_drop_rate)

    def is_alerting(self) -> Column:
        """A valid reading breaks at least one alert limit."""
        return self.is_degraded() | exceeds("latency_ms", self.high_latency_ms)

    def broken_limits(self) -> list[Column]:
        """Whether the signal is weak, calls are dropped, and latency is high."""
        return [
            self._is_weak(),
            exceeds("call_drop_rate", self.high_drop_rate),
            exceeds("latency_ms", self.high_latency_ms),
        ]

    def alert_type(self, otherwise: str | None = None) -> Column:
        """The most serious alert that a valid reading raises, or ``otherwise`` if it raises none."""
        return (
            when(
                self._is_weak() & (col("connected_users") > self.overload_users),
                "OVERLOADED",
            )
            .when(self._is_weak(), "WEAK_SIGNAL")
            .when(exceeds("call_drop_rate", self.high_drop_rate), "HIGH_DROP_RATE")
            .when(exceeds("latency_ms", self.high_latency_ms), "HIGH_LATENCY")
            .otherwise(otherwise)
        )

    def window_start(self) -> Column:
        """The start of the outage window that holds the reading's ``event_time``."""
        return period_start("event_time", self.window).alias("window_start")

    def _is_weak(self) -> Column:
        return col("signal_strength") < self.weak_signal


RULES = Rules()


def has_plausible_clock(tolerance: timedelta = DAY) -> Column:
    """The tower's clock is near the broker's, which rules out clocks that were reset."""
    return F.abs(micros_between("event_time", "received_at")) <= to_micros(tolerance)


def has_plausible_drop_rate() -> Column:
    """The drop rate is a fraction. Validation lets any value through."""
    return col("call_drop_rate").between(0.0, 1.0)
