"""Tests for folder feeds, Kafka record serialization, and the shared checkpoint directory."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, sha2, spark_partition_id

from mastwatch import schemas
from mastwatch.sources import storage
from mastwatch.sources.archive import read_table, stream_table
from mastwatch.sources.feeds import (
    FolderFeed,
    KafkaFeed,
    decode_records,
    from_kafka,
    open_feed,
    to_kafka,
)
from mastwatch.sources.progress import MicroBatchId, StreamOptions
from mastwatch.sources.tables import Table
from mastwatch.streaming.runner import start
from tests.support import (
    time_at,
    collect_column,
    make_df,
    make_inferred_df,
    raw_message,
    collect_dicts,
    collect_tuples,
    write_archive,
)


def test_folder_feed_publish_is_idempotent_and_preserves_nulls_and_microseconds(
    spark, tmp_path
):
    feed = FolderFeed(str(tmp_path / "feed"))
    assert feed.read(spark, schemas.MESSAGE).isEmpty()
    message = raw_message(None, time_at(microseconds=123_456))
    for batch_id in (MicroBatchId("a", 0), MicroBatchId("a", 0), MicroBatchId("b", 0)):
        feed.publish(make_df(spark, "tower_messages", [message]), batch_id)
    assert collect_dicts(feed.read(spark, schemas.MESSAGE)) == [message, message]
    lines = [
        line
        for path in tmp_path.rglob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line)["payload"] for line in lines] == [None, None]


def test_empty_batch_publishes_no_data_files(spark, tmp_path):
    feed = FolderFeed(str(tmp_path))
    feed.publish(make_df(spark, "tower_messages", []), MicroBatchId("a", 0))
    assert feed.read(spark, schemas.MESSAGE).inputFiles() == []


@pytest.mark.parametrize(
    ("position", "expected"), [("earliest", ["new", "old"]), ("latest", ["new"])]
)
def test_stream_respects_starting_position(spark, inbox, position, expected):
    inbox.options = StreamOptions(inbox.path("progress"), first_position=position)
    output = Table(spark, inbox.path("output"))
    for payload, mtime in (("old", 1.7e9), ("new", 1.6e9)):
        inbox.deliver("tower_messages", [raw_message(payload)])
        # Simulate files being moved into place, which preserves their modification times.
        for file in inbox.folder.glob("tower_messages.parquet/*"):
            os.utime(file, (mtime, mtime))
        start(
            inbox.stream("tower_messages"), inbox.options, output.append
        ).awaitTermination()
    assert collect_column(output.read(), "payload") == expected


def test_parses_feed_uris_and_rejects_invalid_config():
    assert open_feed("kafka://a:9092,b:9092/events") == KafkaFeed(
        "a:9092,b:9092", "events"
    )
    assert open_feed("/feeds/raw.parquet/").file_format == "parquet"
    assert open_feed("/feeds/alerts").file_format == "json"
    with pytest.raises(ValueError):
        open_feed("kafka://a:9092")
    with pytest.raises(ValueError):
        StreamOptions("/progress", first_position="middle")


def test_stream_options_map_to_kafka_reader_options():
    options = StreamOptions("/progress", first_position="latest", batch_limit=100)
    assert KafkaFeed("a:9092", "events").reader_options(options) == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "100",
    }


def test_kafka_serialization_round_trip(spark):
    messages = [raw_message("é\n", time_at(microseconds=1)), raw_message(None)]
    kafka_df = to_kafka(make_df(spark, "tower_messages", messages)).selectExpr(
        "binary(value) AS value", "0 AS partition", "0L AS offset", "now() AS timestamp"
    )
    assert (
        collect_dicts(decode_records(from_kafka(kafka_df), schemas.MESSAGE)) == messages
    )


def test_message_ids_are_unique_across_kafka_partitions(spark):
    records = [
        {"partition": p, "offset": o, "timestamp": time_at(), "value": b"{}"}
        for p in (0, 1)
        for o in (0, 2**40)
    ]
    assert (
        len(
            set(
                collect_column(
                    from_kafka(make_inferred_df(spark, records)), "message_id"
                )
            )
        )
        == 4
    )


def test_missing_archive_table_raises(spark, inbox):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, inbox.path("nowhere"), "tower_messages", inbox.options)


def test_small_message_file_is_read_into_multiple_partitions(spark, tmp_path):
    payloads = collect_dicts(
        spark.range(12_000).select(sha2(col("id").cast("string"), 512).alias("text"))
    )
    archive = write_archive(
        tmp_path, tower_messages=[raw_message(row["text"]) for row in payloads]
    )
    partition_counts_df = (
        read_table(spark, archive, "tower_messages")
        .groupBy(spark_partition_id())
        .count()
    )
    assert sum(collect_column(partition_counts_df, "count")) == 12_000
    assert partition_counts_df.count() >= min(4, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("keep", [storage.materialize, storage.stage])
def test_intermediate_results_are_materialized_in_configured_checkpoint_dir(
    spark, keep
):
    checkpoint_dir = Path(spark.conf.get(storage.CHECKPOINT_DIR_KEY))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    df = keep(
        spark.range(5).selectExpr("java_method('java.lang.Math', 'random') AS draw")
    )
    assert set(checkpoint_dir.rglob("part-*")) - existing_files
    assert collect_tuples(df) == collect_tuples(df.select("draw"))


def test_cluster_without_checkpoint_dir_raises():
    class FakeClusterSession:
        master = "spark://master.invalid:7077"
        conf = {}

        @property
        def sparkContext(self):
            return self

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(FakeClusterSession())
