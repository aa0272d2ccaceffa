"""Feeds: the append-only logs of JSON records that connect the streaming stages.

A feed is backed by a directory or a Kafka topic. It supports any number of producers and consumers, and
each consumer tracks its own offset.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    shiftleft,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from mastwatch import schemas
from mastwatch.functions.times import ISO_TIMESTAMP_OPTIONS
from mastwatch.operators.columns import with_column_evaluated_once, create_empty_df
from mastwatch.sources import storage
from mastwatch.sources.progress import MicroBatchId, StreamOptions

_WRITE_OPTIONS = {**ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
_READ_OPTIONS = {"timeZone": "UTC"}
_OFFSET_BITS = 48
# By default, Spark ignores new files whose modification time is over a week older than the latest file's.
_UNBOUNDED_FILE_AGE = "36500d"

FILE_COLUMN = "file"
_FILE_NAME_SCHEMA = schemas.build_schema(**{FILE_COLUMN: schemas.STRING})


class Feed(Protocol):
    """The source and sink interface used by the streaming jobs."""

    def stream(
        self, spark: SparkSession, schema: StructType, options: StreamOptions
    ) -> DataFrame:
        """Read the records as a stream. Missing fields are null."""

    def messages(self, spark: SparkSession, options: StreamOptions) -> DataFrame:
        """Read the raw messages as a stream, each with its ID and arrival time."""

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all records published so far as a static DataFrame."""

    def publish(self, records_df: DataFrame, batch_id: MicroBatchId) -> None:
        """Append the records of a micro-batch, including null fields."""


@dataclass(frozen=True)
class FolderFeed:
    """A file-based feed with one subdirectory per published batch.

    Each batch is written to a hidden staging directory and then renamed, so readers see it atomically and exactly
    once. This requires storage with atomic directory renames, such as HDFS or a hierarchical object store.

    In ``text`` format, each line is a message payload with no envelope. Its arrival time is the processing time,
    ``file`` holds its source path, and its ID is shared only by duplicate lines in the same file.
    """

    path: str
    file_format: str = "json"

    def stream(
        self, spark: SparkSession, schema: StructType, options: StreamOptions
    ) -> DataFrame:
        return self._arriving(spark, schema, options).select(*schema.names)

    def messages(self, spark: SparkSession, options: StreamOptions) -> DataFrame:
        if self.file_format != "text":
            return self.stream(spark, schemas.MESSAGE, options)
        envelope = {
            "message_id": xxhash64(FILE_COLUMN, "payload"),
            "received_at": current_timestamp(),
        }
        lines_df = self._arriving(
            spark, schemas.build_schema(payload=schemas.STRING), options
        )
        return lines_df.withColumns(envelope).select(
            *schemas.MESSAGE.names, FILE_COLUMN
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        if not storage.exists(spark, self.path):
            return create_empty_df(spark, schema)
        return spark.read.load(
            self.path,
            self.file_format,
            schema,
            recursiveFileLookup=True,
            **_READ_OPTIONS,
        )

    def publish(self, records_df: DataFrame, batch_id: MicroBatchId) -> None:
        spark = records_df.sparkSession
        batch_dir = f"{self.path}/{batch_id.job_id}-{batch_id.number:010d}"
        if storage.exists(spark, batch_dir):
            evaluate_without_writing(records_df)
            return
        staging_dir = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        records_df.write.save(staging_dir, self.file_format, **_WRITE_OPTIONS)
        # Publishing an empty file would trigger a micro-batch in every consumer.
        if storage.size_in_bytes(spark, staging_dir):
            storage.atomic_rename(spark, staging_dir, batch_dir)

    def _arriving(
        self, spark: SparkSession, schema: StructType, options: StreamOptions
    ) -> DataFrame:
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge=_UNBOUNDED_FILE_AGE, **_READ_OPTIONS
        )
        if options.batch_limit:
            reader = reader.option("maxFilesPerTrigger", options.batch_limit)
        # Use a glob so the path can also be a single file or a directory that does not exist yet.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        records_df = reader.load(
            f"{parent}{separator}{{{name}}}", self.file_format
        ).select("*", _file_path_column())
        if options.first_position == "earliest":
            return records_df
        return records_df.join(
            self._files_at_first_start(spark, options), FILE_COLUMN, "left_anti"
        )

    def _files_at_first_start(
        self, spark: SparkSession, options: StreamOptions
    ) -> DataFrame:
        """Return the paths of the files that existed when the job first started.

        Files are tracked by path because a newly delivered file may keep an old modification time.
        """
        skip_list_dir = f"{options.checkpoint}/skipped/{hashlib.sha256(self.path.encode()).hexdigest()}"
        if not storage.exists(spark, skip_list_dir):
            files_df = create_empty_df(spark, _FILE_NAME_SCHEMA)
            staging_dir = f"{skip_list_dir}-{uuid.uuid4().hex}"
            if storage.exists(spark, self.path):
                files_df = spark.read.load(
                    self.path, "binaryFile", recursiveFileLookup=True
                ).select(_file_path_column())
            files_df.write.parquet(staging_dir)
            storage.atomic_rename(spark, staging_dir, skip_list_dir)
        return spark.read.schema(_FILE_NAME_SCHEMA).parquet(skip_list_dir)


@dataclass(frozen=True)
class KafkaFeed:
    """A feed backed by a Kafka topic. Spark's Kafka connector must be on the classpath.

    Writes are at-least-once: a retried batch publishes duplicate records with the same IDs.
    """

    servers: str
    topic: str

    def stream(
        self, spark: SparkSession, schema: StructType, options: StreamOptions
    ) -> DataFrame:
        return decode_records(self.messages(spark, options), schema)

    def messages(self, spark: SparkSession, options: StreamOptions) -> DataFrame:
        return from_kafka(
            spark.readStream.load(format="kafka", **self.reader_options(options))
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        kafka_df = spark.read.load(
            format="kafka", subscribe=self.topic, **self._connection()
        )
        return decode_records(from_kafka(kafka_df), schema)

    def publish(self, records_df: DataFrame, batch_id: MicroBatchId) -> None:
        to_kafka(records_df).write.save(
            format="kafka", topic=self.topic, **self._connection()
        )

    def reader_options(self, options: StreamOptions) -> dict[str, str]:
        """Build the Kafka source options from a job's stream settings."""
        subscription = {
            "subscribe": self.topic,
            "startingOffsets": options.first_position,
        }
        rate_limit = (
            {"maxOffsetsPerTrigger": str(options.batch_limit)}
            if options.batch_limit
            else {}
        )
        return self._connection() | subscription | rate_limit

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers}


def open_feed(uri: str) -> Feed:
    """Return the feed for ``kafka://servers/topic`` or a directory path.

    A directory holds Parquet if its name ends in ``.parquet``, and JSON otherwise.
    ``lines:<directory>`` is a raw feed of plain JSON readings, one per line.
    """
    if uri.startswith("lines:"):
        return FolderFeed(uri.removeprefix("lines:"), "text")
    if uri.startswith("kafka://"):
        servers, _, topic = uri.removeprefix("kafka://").partition("/")
        if not servers or not topic:
            raise ValueError(f"expected kafka://servers/topic, not {uri!r}")
        return KafkaFeed(servers, topic)
    return FolderFeed(
        uri, "parquet" if uri.rstrip("/").endswith(".parquet") else "json"
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving the message ID from the partition and offset."""
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return kafka_df.select(
        (partition_bits + col("offset")).alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Serialize records as JSON Kafka values. No key is set, so a flooding tower cannot create a hot partition."""
    return records_df.select(to_json(struct("*"), _WRITE_OPTIONS).alias("value"))


def decode_records(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize message payloads into the records published by an upstream stage."""
    return with_column_evaluated_once(
        messages_df, "record", from_json("payload", schema, _READ_OPTIONS)
    ).select("record.*")


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias(FILE_COLUMN)


def evaluate_without_writing(df: DataFrame) -> None:
    """Write a replayed micro-batch to the noop sink, since Spark only commits state as the rows are consumed."""
    df.write.save(format="noop", mode="append")
