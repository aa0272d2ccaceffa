"""Streaming jobs. Each takes an input stream and its sinks, and restarts without losing or duplicating rows."""
