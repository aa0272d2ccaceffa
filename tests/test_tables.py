"""Tests for table storage, including atomic commits and exactly-once writes."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from mastwatch.schemas import BIGINT, DATE, INT, STRING, build_schema
from mastwatch.sources import storage
from mastwatch.sources.external import CatalogTable, JdbcTable, serving_table
from mastwatch.sources.progress import MicroBatchId
from mastwatch.sources.tables import (
    CSV_MAX_ROWS_PER_FILE,
    KeyedTable,
    Table,
    dated_table,
    open_table,
)
from tests.support import collect_column, make_inferred_df, collect_tuples

MONDAY = date(2026, 2, 9)
TUESDAY = date(2026, 2, 10)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def dated(spark, tmp_path):
    table = dated_table(spark, str(tmp_path / "dated"))
    table.append(make_dated_df(spark, {1: MONDAY, 2: TUESDAY, 3: None}))
    return table


def make_dated_df(spark, dates_by_id):
    return make_inferred_df(
        spark,
        [
            {"id": row_id, "event_date": event_date}
            for row_id, event_date in dates_by_id.items()
        ],
    )


def get_data_file_mtimes(table):
    return {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")
    }


def test_previous_versions_are_immutable(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.append(spark.range(0))
    table.append(spark.range(2, 3))
    table.replace(table.read().filter("id > 0"))
    assert [collect_column(table.read(version), "id") for version in (1, 2, 3, 4)] == [
        [0, 1],
        [0, 1],
        [0, 1, 2],
        [1, 2],
    ]
    assert collect_column(snapshot_df, "id") == [0, 1]
    with pytest.raises(ValueError, match="no version 5"):
        table.read(5)


def test_missing_table_raises_file_not_found(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(FileNotFoundError):
        open_table(spark, table.path)


def test_read_ignores_uncommitted_files(spark, table, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is down")

    table.append(spark.range(2))
    mtimes_before = get_data_file_mtimes(table)
    monkeypatch.setattr(storage, "create_text", raise_storage_error)
    with pytest.raises(OSError):
        table.append(spark.range(2, 9))
    assert len(get_data_file_mtimes(table)) > len(mtimes_before)
    assert collect_column(table.read(), "id") == [0, 1]


def test_append_is_idempotent_per_job_and_batch(spark, table):
    for batch_id in (
        MicroBatchId("a", 0),
        MicroBatchId("a", 0),
        MicroBatchId("b", 0),
        MicroBatchId("a", 1),
        MicroBatchId("a", 0),
    ):
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 3


def test_both_writers_commit_after_version_conflict(spark, table, monkeypatch):
    original_create_text = storage.create_text

    def create_text_after_concurrent_append(*args):
        monkeypatch.undo()
        table.append(spark.range(1, 2))
        original_create_text(*args)

    monkeypatch.setattr(storage, "create_text", create_text_after_concurrent_append)
    table.append(spark.range(1))
    assert collect_column(table.read(), "id") == [0, 1]


def test_concurrent_commits_do_not_lose_updates(table):
    def commit_folder(folder):
        table._commit(
            build_schema(id=BIGINT),
            lambda current_version: [*current_version.folders, folder],
        )

    folders = [f"write=w{i}" for i in range(200)]
    with ThreadPoolExecutor(4) as executor:
        list(executor.map(commit_folder, folders))
    assert sorted(table.version().folders) == sorted(folders)


def test_folder_count_grows_logarithmically_with_appends(spark, table):
    table = replace(table, fold_after=3)
    folder_counts = []
    for batch_number in range(28):
        table.append(
            spark.range(batch_number, batch_number + 1, numPartitions=1),
            MicroBatchId("job", batch_number),
        )
        folder_counts.append(len(table.version().folders))
    assert collect_column(table.read(), "id") == list(range(28)) and (
        max(folder_counts),
        folder_counts[-1],
    ) == (6, 2)


def test_rewrite_succeeds_despite_concurrent_compaction(spark, dated):
    def transform(df):
        for row_id in (8, 9):
            replace(dated, fold_after=2).append(make_dated_df(spark, {row_id: MONDAY}))
        return df.withColumn("id", -col("id"))

    dated.rewrite(transform)
    assert collect_column(dated.read(), "id") == [-3, -2, -1, 8, 9]


def test_schema_evolution_adds_and_widens_columns_without_rewriting_files(spark, table):
    table.append(spark.range(1).select(col("id").cast("int")))
    mtimes_before = get_data_file_mtimes(table)
    widened_df = spark.range(2**40, 2**40 + 1).withColumn("note", lit("new"))
    with pytest.raises(ValueError, match="does not fit"):
        table.append(widened_df)
    table.evolve(build_schema(id=BIGINT, note=STRING))
    table.append(widened_df)
    assert collect_tuples(table.read()) == [(0, None), (2**40, "new")]
    assert table.read(1).dtypes == [("id", "int")]
    assert mtimes_before.items() <= get_data_file_mtimes(table).items()
    with pytest.raises(ValueError, match="does not fit"):
        table.evolve(build_schema(id=INT, note=STRING))


def test_read_prunes_partitions(dated):
    assert all(
        "event_date=2026-02-09" in path
        for path in dated.read(partitions=[MONDAY]).inputFiles()
    )
    assert collect_tuples(dated.read(partitions=[MONDAY, None])) == [
        (1, MONDAY),
        (3, None),
    ]


def test_replace_partitions_overwrites_only_given_dates(spark, dated):
    dated.replace_partitions(make_dated_df(spark, {4: MONDAY}))
    assert collect_column(dated.read(), "id") == [2, 3, 4]
    dated.replace_partitions(make_dated_df(spark, {5: MONDAY}), emptied=[TUESDAY])
    assert collect_column(open_table(spark, dated.path).read(), "id") == [3, 5]


def test_rewrite_preserves_concurrently_appended_rows(spark, dated):
    def transform(df):
        dated.append(make_dated_df(spark, {9: MONDAY}))
        return df.withColumn("id", -col("id"))

    dated.rewrite(transform, [MONDAY])
    assert collect_column(dated.read(), "id") == [-1, 2, 3, 9]


def test_conflicting_rewrite_fails_without_duplicating_rows(dated):
    def transform(df):
        dated.rewrite(lambda current_df: current_df)
        return df

    with pytest.raises(RuntimeError, match="another job"):
        dated.rewrite(transform)
    assert collect_column(dated.read(), "id") == [1, 2, 3]


def test_append_rejects_layout_mismatch(spark, dated):
    with pytest.raises(ValueError, match="layout"):
        Table(spark, dated.path).append(make_dated_df(spark, {4: MONDAY}))


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], fold_after=2)
    upserts = [
        [(key, "a", False) for key in (1, 2, 3)],
        [(1, "b", False)],
        [(2, "b", True)],
        [(4, "a", False)],
    ]
    for batch_number, rows in [*enumerate(upserts), (0, upserts[0])]:
        changes_df = make_inferred_df(
            spark, [dict(zip(("key", "text", "removed"), row)) for row in rows]
        )
        keyed_table.upsert(changes_df, MicroBatchId("job", batch_number))
    assert collect_tuples(open_table(spark, str(tmp_path)).read()) == [
        (1, "b"),
        (3, "a"),
        (4, "a"),
    ]


def test_catalog_table_create_and_append_are_idempotent(spark):
    events_table = CatalogTable(
        spark, "network.events", "event_date", provider="parquet"
    )
    for batch_number in (0, 0, 1):
        events_table.create(build_schema(id=BIGINT, event_date=DATE))
        events_table.append(
            make_dated_df(spark, {batch_number: MONDAY}),
            MicroBatchId("job", batch_number),
        )
    assert collect_tuples(events_table.read()) == [(0, MONDAY), (1, MONDAY)]


def test_serving_table_accepts_path_or_jdbc_url(spark):
    # The URL and password are dummy values; no connection is opened.
    jdbc_url = "jdbc:postgresql://db.invalid/network?password=made-up"
    jdbc_table = serving_table(spark, jdbc_url, "alerts")
    assert isinstance(jdbc_table, JdbcTable) and "made-up" not in repr(jdbc_table)
    assert jdbc_table.options() == {
        "url": jdbc_url,
        "dbtable": "alerts",
        "numPartitions": "8",
    }
    assert serving_table(spark, "/serving", "alerts").path == "/serving/alerts"


def test_large_partition_is_split_into_multiple_csv_files(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), file_format="csv")
    table.replace(spark.range(0, CSV_MAX_ROWS_PER_FILE + 1, numPartitions=1))
    assert (len(table.read().inputFiles()), table.read().count()) == (
        2,
        CSV_MAX_ROWS_PER_FILE + 1,
    )
