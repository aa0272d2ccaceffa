"""Source options and checkpoint tracking for streaming jobs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import SparkSession

from mastwatch.sources import storage

STARTING_OFFSETS = ("earliest", "latest")


class MicroBatchId(NamedTuple):
    """Identifies one micro-batch of one job. Sinks use it to detect replayed batches."""

    job_id: str
    number: int


@dataclass(frozen=True)
class StreamOptions:
    """Settings for a streaming job.

    ``checkpoint`` is the checkpoint directory: reusing it resumes the job, and a new one starts from
    scratch. With a trigger ``interval`` such as ``"5 seconds"`` the job runs indefinitely; without one it
    processes the available input and stops. ``first_position`` is the starting offset, which decides whether
    a new job reads existing input. ``batch_limit`` caps the files or Kafka records per micro-batch.
    ``partitions`` is the number of shuffle partitions and defaults to the session's setting. The state store
    keeps the partition count from the first run.
    """

    checkpoint: str
    interval: str | None = None
    first_position: str = "earliest"
    batch_limit: int | None = None
    partitions: int | None = None

    def __post_init__(self) -> None:
        if self.first_position not in STARTING_OFFSETS:
            raise ValueError(
                f"first_position must be one of {STARTING_OFFSETS}, not {self.first_position!r}"
            )

    def stage(self, name: str) -> StreamOptions:
        """Return a copy of these settings with a separate checkpoint directory for the named stage."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    @property
    def query_folder(self) -> str:
        """The checkpoint location where Spark stores the query's offsets and state."""
        return f"{self.checkpoint}/query"

    def is_fresh(self, spark: SparkSession) -> bool:
        """Return whether the job has never been started with this checkpoint."""
        return not storage.exists(spark, self.query_folder)

    def job_id(self, spark: SparkSession) -> str:
        """Get or create a job ID that is stable across restarts and unique to this checkpoint."""
        path = f"{self.checkpoint}/job_id"
        if not storage.exists(spark, path):
            storage.create_text(spark, path, uuid.uuid4().hex)
        return storage.read_text(spark, path)
