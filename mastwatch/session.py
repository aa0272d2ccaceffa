"""SparkSession setup with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from mastwatch.sources.storage import is_local

# Static settings that cannot be changed after the session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing every expression's call site doubles the time to build a plan in each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together, the streaming stages use more compiled plans than the default codegen cache holds, and can share them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this encoding has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "mastwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override all module settings; ``spark-submit`` overrides the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    explicit_conf = spark.sparkContext.getConf()
    for key, value in (DEFAULT_SETTINGS | local_settings(spark)).items():
        if not explicit_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def local_settings(spark: SparkSession) -> dict[str, str]:
    """Return config overrides for local mode, or an empty dict on a cluster."""
    if not is_local(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Without Hadoop's native library, the default checkpoint file manager spawns a process for every rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


@contextmanager
def applied_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
