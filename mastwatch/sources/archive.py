"""Readers for the archive, a directory with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.schemas import ARCHIVE_TABLES
from mastwatch.sources import storage
from mastwatch.sources.feeds import FolderFeed
from mastwatch.sources.progress import StreamOptions

# Spark's minimum input split size, and the amount of compressed text needed to keep one task busy.
_MIN_SPLIT_BYTES = 4 * 2**20
_TEXT_BYTES_PER_TASK = 128 * 2**10


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an archived table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists in the archive."""
    return storage.exists(spark, table_path(data_dir, table_name))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archived table with its declared schema."""
    path = table_path(data_dir, table_name)
    return _repartition_small_text_table(
        spark.read.schema(ARCHIVE_TABLES[table_name]).parquet(path), path
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, options: StreamOptions
) -> DataFrame:
    """Read an archived table as a stream without copying its files."""
    path = table_path(data_dir, table_name)
    # Fail fast, since a stream would otherwise wait for the missing table to appear.
    if not has_table(spark, data_dir, table_name):
        raise FileNotFoundError(f"no table at {path}")
    return _repartition_small_text_table(
        FolderFeed(path, "parquet").stream(spark, ARCHIVE_TABLES[table_name], options),
        path,
    )


def _repartition_small_text_table(df: DataFrame, path: str) -> DataFrame:
    """Repartition small raw-text tables so parsing does not leave cores idle. Large tables are not shuffled."""
    if not {"payload", "line_text"} & set(df.columns):
        return df
    spark = df.sparkSession
    table_bytes = storage.size_in_bytes(spark, path)
    cores = spark.sparkContext.defaultParallelism
    num_partitions = min(cores, table_bytes // _TEXT_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, df.columns[0])
        if table_bytes // _MIN_SPLIT_BYTES < num_partitions // 2
        else df
    )
