"""Weather impact classification and the resulting root-cause conclusion for an alert."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, when

from mastwatch.functions.values import exceeds, map_values

# Thresholds above which each impact level applies: rain in mm/h, wind in km/h, cloud cover in percent.
HIGH_IMPACT_THRESHOLDS = {"rain": 5, "wind_speed": 40}
MEDIUM_IMPACT_THRESHOLDS = {"rain": 1, "wind_speed": 20, "cloud_cover": 80}

# The message shown to the operations team for each impact level.
CONCLUSIONS = {
    "LOW": "Technical issue — not weather related",
    "MEDIUM": "Weather may be a partial cause",
    "HIGH": "Weather is the main cause of the issue",
}


def weather_impact(struct_name: str | None = None) -> Column:
    """Classify the impact as HIGH, MEDIUM or LOW from the weather columns, or from the fields of ``struct_name``.

    A missing value never exceeds a threshold, so unknown weather is classified as LOW.
    """
    prefix = f"{struct_name}." if struct_name else ""

    def any_exceeded(thresholds: dict[str, int]) -> Column:
        return greatest(
            *(
                exceeds(prefix + name, threshold)
                for name, threshold in thresholds.items()
            )
        )

    return (
        when(any_exceeded(HIGH_IMPACT_THRESHOLDS), "HIGH")
        .when(any_exceeded(MEDIUM_IMPACT_THRESHOLDS), "MEDIUM")
        .otherwise("LOW")
    )


def impact_conclusion(impact: Column | str) -> Column:
    """Return the human-readable conclusion for an impact level."""
    return map_values(impact, CONCLUSIONS)
