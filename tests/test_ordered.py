"""Compare the time-sliced operators with plain Python references. Results must not depend on which keys are hot."""

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    spark_partition_id,
    unix_micros,
    when,
)

from mastwatch.operators.keyed import latest_per_key, top_per_key
from mastwatch.operators.ordered import (
    as_of_join,
    maximum,
    minimum,
    with_running_aggregates,
    with_global_running_aggregates,
    find_consecutive_runs,
    time_slice,
    total,
    with_trailing_aggregates,
)
from mastwatch.operators.skew import hot_key_condition
from tests.support import (
    time_at,
    collect_column,
    make_inferred_df,
    settings,
    collect_tuples,
)

SPAN = timedelta(seconds=40)


@pytest.fixture(
    params=["false", "key <=> 1", "true"], ids=["no key is hot", "one is", "all are"]
)
def hot(spark, request, small_floods):
    return expr(request.param)


def make_events(count=400, seed=1):
    """Rows with equal times, a pile at one instant, times on the edges of slices, and null keys and values."""
    rng = random.Random(seed)
    rows = [
        {
            "id": event_id,
            "key": rng.choice([1, 1, 1, 2, 3, None]),
            "time": time_at(
                seconds=rng.randrange(-60, 120) * 2.5,
                microseconds=rng.choice([0, 0, 1, -1]),
            ),
            "value": rng.choice([5, 5, 5, 5, 5, -3, None]),
        }
        for event_id in rng.sample(range(count), count)
    ]
    return [
        row | {"time": time_at(seconds=15)} if row["id"] % 4 == 0 else row
        for row in rows
    ]


def values_in_frame(rows, row, in_frame):
    frame_rows = (
        other
        for other in rows
        if other["key"] == row["key"] and in_frame(row["time"] - other["time"])
    )
    return [other["value"] for other in frame_rows if other["value"] is not None]


def expected_aggregates(row, values):
    return (row["id"], sum(values), min(values)) if values else (row["id"], None, None)


@pytest.mark.parametrize(
    ("inclusive", "ties"), [(True, True), (False, True), (True, False), (False, False)]
)
def test_running_aggregates(spark, hot, inclusive, ties):
    rows = make_events()
    order_levels = [time_slice("time", hot), unix_micros("time")]
    aggregates = {"sum": total("value"), "least": minimum("value")}
    result_df = with_running_aggregates(
        make_inferred_df(spark, rows),
        ["key"],
        order_levels,
        aggregates,
        inclusive,
        ties,
    )
    min_age = timedelta(microseconds=0 if inclusive else 1)
    expected = [
        expected_aggregates(row, values_in_frame(rows, row, lambda age: age >= min_age))
        for row in rows
    ]
    assert collect_tuples(result_df, "id", *aggregates) == sorted(expected)


def test_global_running_aggregates(spark):
    df = spark.range(1, 5001, numPartitions=7)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_global_running_aggregates(
            df, [desc("id")], {"place": total(lit(1)), "top": maximum("id")}
        )
        assert collect_tuples(result_df) == [
            (i, 5001 - i, 5000) for i in range(1, 5001)
        ]


def test_trailing_aggregates(spark, hot):
    rows = make_events()
    aggregates = {"sum": total("value"), "least": minimum("value")}
    result_df = with_trailing_aggregates(
        make_inferred_df(spark, rows), ["key"], "time", SPAN, aggregates, hot
    )
    expected = [
        expected_aggregates(
            row, values_in_frame(rows, row, lambda age: timedelta(0) < age <= SPAN)
        )
        for row in rows
    ]
    assert collect_tuples(result_df, "id", *aggregates) == sorted(expected)


@pytest.mark.parametrize("max_age", [None, timedelta(seconds=10)])
def test_as_of_join(spark, hot, max_age):
    rows = make_events() + [
        {"id": -key, "key": key, "time": None, "value": 0} for key in (1, 2)
    ]
    history = make_events(80, seed=2)

    def find_latest_match_id(row):
        if row["key"] is None or row["time"] is None:
            return None
        candidates = [
            (row["time"] - entry["time"], -entry["id"])
            for entry in history
            if entry["key"] == row["key"]
        ]
        eligible = [
            pair
            for pair in candidates
            if timedelta(0) <= pair[0] <= (max_age or timedelta.max)
        ]
        return -min(eligible)[1] if eligible else None

    input_dfs = make_inferred_df(spark, rows), make_inferred_df(spark, history)
    result_df = as_of_join(
        *input_dfs, ["key"], "time", ["time", "id"], "entry", hot, max_age
    )
    assert collect_tuples(result_df, "id", col("entry.id").alias("match")) == sorted(
        (row["id"], find_latest_match_id(row)) for row in rows
    )


@pytest.mark.parametrize("min_length", [1, 4])
def test_consecutive_runs(spark, hot, min_length):
    rows = make_events()
    expected = []
    for key in (1, 2, 3, None):
        sorted_rows = sorted(
            (row for row in rows if row["key"] == key),
            key=lambda row: (row["time"], row["id"]),
        )
        groups = [
            list(group)
            for _, group in itertools.groupby(sorted_rows, lambda row: row["value"])
        ]
        for run, (next_row, *_) in zip(
            groups, [*groups[1:], [{"time": None, "value": None}]]
        ):
            summary = (key, run[0]["value"], run[0]["time"], run[-1]["time"], len(run))
            expected += [(*summary, next_row["time"], next_row["value"])] * (
                len(run) >= min_length
            )
    result_df = find_consecutive_runs(
        make_inferred_df(spark, rows),
        ["key"],
        ["time", "id"],
        time_slice("time", hot),
        ["value"],
        min_length,
    )
    next_run_cols = col("next.first").alias("next_first"), col("next.value").alias(
        "next_value"
    )
    actual = collect_tuples(
        result_df, "key", "value", "first", "last", "length", *next_run_cols
    )
    assert len(actual) == len(expected) and set(actual) == set(expected)


@pytest.mark.parametrize("flood_time", ["id", "0"], ids=["over time", "at one instant"])
def test_hot_key_is_spread_evenly_across_partitions(spark, small_floods, flood_time):
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id div 9) AS key",
        f"timestamp_seconds(if(id % 3 = 0, {flood_time}, id)) AS time",
    )
    order_levels = [
        time_slice("time", hot_key_condition(["key"], df)),
        unix_micros("time"),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_running_aggregates(
            df, ["key"], order_levels, {"place": total(lit(1))}, ties=True
        )
        partition_stats = collect_tuples(
            ranked_df.groupBy(spark_partition_id()).agg(F.count("*"), F.max("place"))
        )
    assert max(rank for _, _, rank in partition_stats) == 10_000
    assert max(size for _, size, _ in partition_stats) < 1.2 * 30_000 / 8


def test_key_is_hot_only_above_share_threshold_in_large_table(spark):
    df = spark.range(3_000_000).select(
        when(col("id") % 3 > 0, col("id") % 20).alias("key")
    )
    assert collect_column(
        df.filter(hot_key_condition(["key"], df)).distinct(), "key"
    ) == [None]


def test_hot_keys_are_counted_across_all_tables(spark, small_floods):
    left_df = make_inferred_df(
        spark, [{"key": key} for key in [1] * 7 + [2] * 12 + [None] * 13]
    )
    right_df = make_inferred_df(spark, [{"key": 1}] * 7)
    assert collect_column(
        left_df.filter(hot_key_condition(["key"], left_df)).distinct(), "key"
    ) == [None]
    assert collect_column(
        left_df.filter(hot_key_condition(["key"], left_df, right_df)).distinct(), "key"
    ) == [None, 1]
    assert left_df.filter(hot_key_condition(["key"], right_df)).isEmpty()


def test_latest_and_top_rows_per_key(spark):
    versions = [
        (1, None, 9, "undated"),
        (1, 5, 1, "old"),
        (1, 5, 2, None),
        (None, 1, 3, "keyless"),
    ]
    df = make_inferred_df(
        spark,
        [dict(zip(("key", "time", "id", "text"), version)) for version in versions],
    )
    assert collect_tuples(
        latest_per_key(df, ["key"], ["time", "id"]), "key", "text"
    ) == [(None, "keyless"), (1, None)]
    assert collect_tuples(
        top_per_key(df, ["key"], ["id"], 2, "place"), "id", "place"
    ) == [(1, 1), (2, 2), (3, 1)]
