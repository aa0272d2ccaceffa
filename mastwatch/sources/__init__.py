"""Data sources and sinks: feeds, tables, CSV files and the weather service."""
