"""Predefined plans that run on an archive directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A report reads the tables it needs. A job is replayed over the archive, writing its outputs to a new
working directory from which the result is read back.
"""
