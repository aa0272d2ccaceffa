"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mastwatch.session import applied_settings, local_settings
from mastwatch.sources.progress import MicroBatchId, StreamOptions

log = logging.getLogger(__name__)

# Query defaults, applied unless already set on the session: keep state on disk (RocksDB) instead of the heap,
# and merge each tower's session windows locally in every task before the shuffle.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def start(
    stream: DataFrame,
    options: StreamOptions,
    write: Callable[[DataFrame, MicroBatchId], None],
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write`` with each micro-batch and its ID."""
    spark = stream.sparkSession
    job_id = options.job_id(spark)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.queryName(options.checkpoint).trigger(**trigger)
    writer = writer.foreachBatch(
        lambda rows, batch_number: write(rows, MicroBatchId(job_id, batch_number))
    )
    defaults = STATE_STORE_CONFIG | local_settings(spark)
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if options.partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.partitions)
    # A query copies the session config on start, so the settings only need to apply during this call.
    with applied_settings(spark, settings):
        return writer.start(outputMode=mode, checkpointLocation=options.query_folder)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, logging their progress. If one fails, stop them all and raise its error."""
    last_batch_ids = dict.fromkeys(queries, -1)
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
            if log.isEnabledFor(logging.INFO):
                last_batch_ids = {
                    query: _log_new_progress(query, last_batch_id)
                    for query, last_batch_id in last_batch_ids.items()
                }
    finally:
        for query in queries:
            query.stop()


def _log_new_progress(query: StreamingQuery, last_batch_id: int) -> int:
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and "addBatch" in progress.durationMs:
            last_batch_id = progress.batchId
            log.info(
                "%s: batch %d read %d rows in %d ms; %d rows in state",
                query.name,
                last_batch_id,
                progress.numInputRows,
                progress.durationMs["triggerExecution"],
                sum(operator.numRowsTotal for operator in progress.stateOperators),
            )
    return last_batch_id


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the ``with`` block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
