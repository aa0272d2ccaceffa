"""Column expressions built from native Spark functions, shared by batch and streaming jobs."""
