"""Cell network telemetry on Spark: validation, alerting, weather context and network analytics."""

__version__ = "0.1.0"
