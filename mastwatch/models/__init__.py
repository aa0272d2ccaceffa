"""Models trained on the readings. Spark aggregates the data for fitting and scores with column expressions."""
