"""Batch jobs that connect the analytics transformations to their sources and sinks."""
