"""Shared helpers for building test data and comparing results."""

import itertools
import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from mastwatch.plans.sql import with_views
from mastwatch.schemas import ARCHIVE_TABLES
from mastwatch.sources.feeds import FolderFeed
from mastwatch.sources.progress import StreamOptions
from mastwatch.sources.tables import Table

START_TIME = datetime(2026, 2, 10, 12, tzinfo=timezone.utc)

_DEFAULT_TOWER = {
    "tower_id": 1,
    "operator": "Orange",
    "radio": "LTE",
    "lat": 30.0,
    "lon": 31.0,
    "area": 7,
}
_HEALTHY_METRICS = {
    "signal_strength": -70.0,
    "latency_ms": 40.0,
    "connected_users": 100,
    "call_drop_rate": 0.01,
}
_DEFAULT_FLAGS = {"is_peak_hour": False, "is_anomaly": False}
_id_counter = itertools.count(1)


def time_at(minutes=0, seconds=0, microseconds=0):
    return START_TIME + timedelta(
        minutes=minutes, seconds=seconds, microseconds=microseconds
    )


def make_reading(time=START_TIME, **overrides):
    metadata = {
        "reading_id": next(_id_counter),
        "event_time": time,
        "received_at": time or START_TIME,
    }
    return metadata | _DEFAULT_TOWER | _HEALTHY_METRICS | _DEFAULT_FLAGS | overrides


def make_message(time=START_TIME, **overrides):
    return raw_message(
        json.dumps(
            _DEFAULT_TOWER
            | {"ts": time.isoformat()}
            | _HEALTHY_METRICS
            | _DEFAULT_FLAGS
            | overrides
        ),
        time,
    )


def raw_message(payload, time=START_TIME):
    return {"message_id": next(_id_counter), "received_at": time, "payload": payload}


def make_tower(tower_id, **overrides):
    return (
        _DEFAULT_TOWER
        | {
            "entry_id": next(_id_counter),
            "tower_id": tower_id,
            "net": 1,
            "range_m": 1000,
        }
        | overrides
    )


def make_cell(cell_id, **overrides):
    defaults = {
        "radio": "LTE",
        "mcc": 602,
        "net": 1,
        "area": 7,
        "lat": 30.0,
        "lon": 31.0,
        "range_m": 1000,
    }
    return (
        {"record_id": next(_id_counter), "cell": cell_id, "updated": 100}
        | defaults
        | overrides
    )


def make_observation(time=START_TIME, **overrides):
    weather_fields = {
        "temperature": 20.0,
        "wind_speed": 5.0,
        "rain": 0.0,
        "cloud_cover": 10,
    }
    tower_fields = {"tower_id": 1, "operator": "Orange", "lat": 30.0, "lon": 31.0}
    return (
        {"observation_id": next(_id_counter), "fetched_at": time}
        | tower_fields
        | weather_fields
        | overrides
    )


def make_response(time=START_TIME, lat=30.0, lon=31.0, status=200, **current):
    request_fields = {
        "response_id": next(_id_counter),
        "lat": lat,
        "lon": lon,
        "fetched_at": time,
    }
    return request_fields | {
        "http_status": status,
        "payload": json.dumps({"current": current}),
    }


def make_arrow_table(table_name, records):
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(ARCHIVE_TABLES[table_name])
    )


def make_df(spark, table_name, records):
    return spark.createDataFrame(make_arrow_table(table_name, records))


def make_inferred_df(spark, records):
    return spark.createDataFrame(pa.Table.from_pylist(list(records)))


def write_archive(data_dir, **tables):
    for name in ARCHIVE_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def query_archive(data_dir, sql):
    """Run a DuckDB query against an archive, with the shared views available."""
    return run_statement(data_dir, with_views(sql)).to_pylist()


def run_statement(data_dir, statement):
    with duckdb.connect() as connection:
        for name in ARCHIVE_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df, column):
    return [value for (value,) in collect_tuples(df, column)]


def assert_same_table(actual, expected):
    """Assert that schemas and rows match, ignoring row order and comparing floats within a tolerance."""

    def normalize_schema(table):
        return [
            (
                field.name,
                "timestamp" if pa.types.is_timestamp(field.type) else field.type,
            )
            for field in table.schema
        ]

    def sort_rows(table):
        fields_floats_last = sorted(
            table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        return table.sort_by(
            [(field.name, "ascending") for field in fields_floats_last]
        ).to_pylist()

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
        return left == right

    assert normalize_schema(actual) == normalize_schema(
        expected
    ), f"{normalize_schema(actual)} != {normalize_schema(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def haversine(point_a, point_b):
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(point_b[axis] - point_a[axis]) / 2)
        for axis in ("lat", "lon")
    )
    cos_lat_product = math.cos(math.radians(point_a["lat"])) * math.cos(
        math.radians(point_b["lat"])
    )
    return (
        2
        * 6_371_000
        * math.asin(
            math.sqrt(min(1.0, sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
        )
    )


def roc_auc(rows, label_col):
    """Compute the exact ROC AUC of ``score`` from the ranks of the labelled rows."""
    labelled_pdf = pd.DataFrame([row for row in rows if row[label_col] is not None])
    is_positive = labelled_pdf[label_col].astype(bool)
    rank_sum = labelled_pdf["score"].rank()[is_positive].sum()
    return (rank_sum - is_positive.sum() * (is_positive.sum() + 1) / 2) / (
        is_positive.sum() * (~is_positive).sum()
    )


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def table_traffic():
    """Count the rows written to tables and the rows in the data directories opened for reading."""
    row_counts = Counter()
    original_scan = Table._scan
    original_write = Table._write

    def count_rows(operation, table, folders):
        files = (
            file
            for folder in folders
            for file in Path(table.path, "data", folder).glob("*.parquet")
        )
        row_counts[operation] += sum(pq.read_metadata(file).num_rows for file in files)
        return folders

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Table,
            "_scan",
            lambda table, schema, folders: original_scan(
                table, schema, count_rows("read", table, folders)
            ),
        )
        patch.setattr(
            Table,
            "_write",
            lambda table, *args, **kwargs: count_rows(
                "written", table, original_write(table, *args, **kwargs)
            ),
        )
        yield row_counts


class Crash(Exception):
    """A failure injected by a test."""


@contextmanager
def crashing(owner, method, call=1):
    """Simulate a process crash by raising right after the method's ``call``-th invocation completes."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == call:
            raise Crash
        return result

    setattr(owner, method, wrapper)
    try:
        with pytest.raises(Exception) as exc_info:
            yield
        assert exc_info.type is Crash or "Crash" in str(exc_info.value)
    finally:
        setattr(owner, method, original)


class StreamHarness:
    """Manage a streaming test's input directories, filled batch by batch, and its checkpoint and output paths."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.options = StreamOptions(self.path("progress"))

    def path(self, name):
        return str(self.folder / name)

    def feed(self, table_name):
        return FolderFeed(self.path(f"{table_name}.parquet"), "parquet")

    def stream(self, table_name):
        return self.feed(table_name).stream(
            self.spark, ARCHIVE_TABLES[table_name], self.options
        )

    def deliver(self, table_name, records):
        input_dir = self.folder / f"{table_name}.parquet"
        input_dir.mkdir(exist_ok=True)
        staging_path = input_dir / "_draft"
        pq.write_table(make_arrow_table(table_name, records), staging_path)
        staging_path.rename(input_dir / f"{next(_id_counter)}.parquet")
