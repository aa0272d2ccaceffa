"""Helpers for replaying a job over the archive in isolation from live outputs."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mastwatch.sources.archive import has_table, read_table, stream_table, table_path
from mastwatch.sources.feeds import FolderFeed
from mastwatch.sources.progress import StreamOptions
from mastwatch.sources.storage import (
    make_dirs,
    atomic_rename,
    size_in_bytes,
    list_subdirs,
    new_work_dir,
)
from mastwatch.sources.tables import Table, dated_table

BATCH_BYTES_SETTING = "spark.mastwatch.replayBatchBytes"
_BATCH_BYTES_PER_CORE = 128 * 2**20
_BATCH_BYTES_PER_PARTITION = 32 * 2**20


def files_per_batch(spark: SparkSession, data_dir: str, table_name: str) -> int | None:
    """Return the file limit that keeps a micro-batch small enough to cache, or None if the whole table fits."""
    cores = spark.sparkContext.defaultParallelism
    max_batch_bytes = int(
        spark.conf.get(BATCH_BYTES_SETTING, None) or _BATCH_BYTES_PER_CORE * cores
    )
    table_bytes = (
        size_in_bytes(spark, table_path(data_dir, table_name))
        if has_table(spark, data_dir, table_name)
        else 0
    )
    if table_bytes <= max_batch_bytes:
        return None
    return max(
        1,
        len(read_table(spark, data_dir, table_name).inputFiles())
        * max_batch_bytes
        // table_bytes,
    )


def partitions_for_batch(spark: SparkSession, batch_bytes: int) -> int:
    """Return the shuffle partition count for micro-batches of ``batch_bytes`` on disk.

    The count exceeds the number of cores only for large batches. The session setting is sized for full tables,
    whereas in a stream each partition adds several tasks to every micro-batch, all of which report metrics.
    """
    min_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(min_partitions, math.ceil(batch_bytes / _BATCH_BYTES_PER_PARTITION))


class Replay:
    """The inputs of one replay run, plus a new directory in the shared work area for its outputs and checkpoints.

    Set ``batch_limit`` only for jobs whose result does not depend on the order of the archive's files.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, batch_limit: int | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.batch_limit = batch_limit
        self.folder = new_work_dir(spark, "replay")

    def path(self, name: str) -> str:
        """Return an output path in this run's directory."""
        return f"{self.folder}/{name}"

    def feed(self, name: str) -> FolderFeed:
        """Return a JSON feed in this run's directory."""
        return FolderFeed(self.path(name))

    def table(self, name: str) -> Table:
        """Return a table in this run's directory."""
        return Table(self.spark, self.path(name))

    def dated_table(self, name: str) -> Table:
        """Return a date-partitioned table in this run's directory."""
        return dated_table(self.spark, self.path(name))

    def options(self, stage: str = "job") -> StreamOptions:
        """Return options for a streaming query that processes all available input and then stops."""
        return StreamOptions(self.path("progress"), batch_limit=self.batch_limit).stage(
            stage
        )

    def stream(self, table_name: str) -> DataFrame:
        """Read an archived table as a stream."""
        return stream_table(self.spark, self.data_dir, table_name, self.options())

    def deliver_in_turn(
        self,
        table_name: str,
        batch_key: Column,
        input_feed: FolderFeed,
        start_query: Callable[[StreamOptions], StreamingQuery],
    ) -> StreamOptions:
        """Start a query, feed it an archived table in one micro-batch per integer ``batch_key``, and stop it.

        Shuffle partitions are sized for the largest batch. Returns the options needed to resume the query.
        """
        staging_path = self.path("waiting")
        df = read_table(self.spark, self.data_dir, table_name).withColumn(
            "turn", batch_key
        )
        df.hint("rebalance", "turn").write.parquet(staging_path, partitionBy="turn")
        batch_numbers = sorted(
            int(name.removeprefix("turn="))
            for name in list_subdirs(self.spark, staging_path)
        )
        max_batch_bytes = max(
            (
                size_in_bytes(self.spark, f"{staging_path}/turn={number}")
                for number in batch_numbers
            ),
            default=0,
        )
        options = replace(
            self.options(), partitions=partitions_for_batch(self.spark, max_batch_bytes)
        )
        make_dirs(self.spark, input_feed.path)
        query = start_query(replace(options, interval="0 seconds"))
        try:
            for number in batch_numbers:
                atomic_rename(
                    self.spark,
                    f"{staging_path}/turn={number}",
                    f"{input_feed.path}/{number}",
                )
                query.processAllAvailable()
        finally:
            query.stop()
        return options
