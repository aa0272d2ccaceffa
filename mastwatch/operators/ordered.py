"""Order-dependent operators that avoid sorting a hot key in a single task.

A window partitioned by ``tower_id`` sends a hot tower's entire history to one task, and an unpartitioned
window sends it the entire table. These operators split the ordered rows into slices, process the slices
in parallel, and combine the per-slice aggregates in a second, small window. Non-hot keys are not
sliced and cost the same as a plain window; ``skew.hot_key_condition`` identifies the hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from mastwatch.functions.times import DAY, SECOND, to_micros, period_number
from mastwatch.functions.values import as_column, floor_div
from mastwatch.operators.columns import filter_not_null, union_by_name
from mastwatch.operators.skew import (
    find_hot_keys,
    get_hot_key_threshold,
    hot_key_condition,
)
from mastwatch.sources.storage import materialize

# The time range of a hot key that one task sorts. One day of data is spread over 8,640 slices.
TIME_SLICE = timedelta(seconds=10)

_ROWS_PER_SLICE = 2**20
_SLICES_PER_SPAN = 400
_MIN_TIME_SENTINEL_US = -(2**62)


class Fold(NamedTuple):
    """A mergeable aggregate: its input column, aggregate function, and function to merge two partial results."""

    value: Column
    across_rows: Callable[[str], Column]
    across_parts: Callable[[Column, Column], Column]


def total(value: Column | str) -> Fold:
    """Return an aggregate for the sum of the non-null values."""
    return Fold(
        as_column(value), F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def minimum(value: Column | str) -> Fold:
    """Return an aggregate for the minimum non-null value."""
    return Fold(as_column(value), F.min, least)


def maximum(value: Column | str) -> Fold:
    """Return an aggregate for the maximum non-null value."""
    return Fold(as_column(value), F.max, greatest)


def time_slice(time_col: Column | str, hot: Column) -> Column:
    """Return the time slice number for hot-key rows, or null for other keys, which are not sliced."""
    return when(hot, period_number(time_col, TIME_SLICE))


def time_and_id_slice(
    rows: DataFrame, keys: Sequence[str], time_col: str, id_col: str, hot: Column
) -> Column:
    """Like ``time_slice``, for ordering by time and id. Oversized slices (e.g. a frozen clock) are split by both."""
    period = period_number(time_col, TIME_SLICE)
    is_hot_slice = hot_key_condition([*keys, period], rows.filter(hot))
    sub_slice = struct(
        time_col, floor_div(col(id_col), get_hot_key_threshold(rows.sparkSession))
    )
    return when(hot, struct(period, when(is_hot_slice, sub_slice)))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_levels: Sequence[Column],
    folds: Mapping[str, Fold],
    inclusive: bool = True,
    ties: bool = False,
) -> DataFrame:
    """Add running sums, minima or maxima per key, with one column for each entry in ``folds``.

    ``order_levels`` gives a row's sort position from coarse to fine, such as hour, second and timestamp.
    A task sorts only rows that share all but the last level. The coarse levels are null for unsliced keys;
    the last is never null. Each aggregate covers all preceding rows and, if ``inclusive``, those at the same
    position; otherwise the last level must be an integer. Set ``ties`` if many rows may share a position.
    """
    level_cols = {f"_step{index}": level for index, level in enumerate(order_levels)}
    prepared_df = rows.withColumns(
        level_cols | {name: fold.value for name, fold in folds.items()}
    )
    end = Window.currentRow if inclusive else -1

    def scan(df: DataFrame) -> DataFrame:
        return _scan(
            df,
            keys,
            list(level_cols),
            folds,
            lambda w: w.rangeBetween(Window.unboundedPreceding, end),
        )

    is_sliced = col("_step0").isNotNull()
    return (
        _scan_with_collapsed_ties(
            prepared_df, [*keys, *level_cols], is_sliced, folds, scan
        )
        if ties
        else scan(prepared_df)
    ).drop(*level_cols)


def with_global_running_aggregates(
    rows: DataFrame, order_by: Sequence[Column | str], folds: Mapping[str, Fold]
) -> DataFrame:
    """Add running aggregates over all rows in any total order, using a distributed sort to assign slices."""
    numbered_df = materialize(
        rows.orderBy(*order_by).withColumn("_row", monotonically_increasing_id())
    )
    order_levels = [floor_div(col("_row"), _ROWS_PER_SLICE), col("_row")]
    return with_running_aggregates(numbered_df, [], order_levels, folds).drop("_row")


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    level_cols: list[str],
    folds: Mapping[str, Fold],
    apply_frame: Callable[[WindowSpec], WindowSpec],
) -> DataFrame:
    *slice_cols, order_col = level_cols
    window = apply_frame(Window.partitionBy(*keys, *slice_cols).orderBy(order_col))
    running_aggs = {
        name: fold.across_rows(name).over(window) for name, fold in folds.items()
    }
    if not slice_cols:
        return rows.withColumns(running_aggs)
    slice_aggs_df = _summarise(
        filter_not_null(rows, *slice_cols), [*keys, *slice_cols], folds
    )
    prefix_df = _scan(
        slice_aggs_df,
        keys,
        slice_cols,
        folds,
        lambda w: w.rowsBetween(Window.unboundedPreceding, -1),
    )
    # Seed each slice with one row that aggregates all preceding slices. Its order column is null, so it sorts first.
    return filter_not_null(
        union_by_name(rows, prefix_df).withColumns(running_aggs), order_col
    )


def _scan_with_collapsed_ties(
    rows: DataFrame,
    position_cols: Sequence[str],
    hot: Column,
    folds: Mapping[str, Fold],
    scan: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``scan`` after pre-aggregating each large group of tied rows, such as duplicates, into one row.

    Slicing cannot split tied rows, but they all get the same result, which is joined back to them.
    """
    is_hot_position = find_hot_keys(position_cols, rows.filter(hot))
    if is_hot_position is None:
        return scan(rows)
    tied_df = rows.filter(is_hot_position).withColumn("_pile", struct(*position_cols))
    scanned_df = scan(
        union_by_name(
            rows.filter(~is_hot_position),
            _summarise(tied_df, [*position_cols, "_pile"], folds),
        )
    )
    # Safe to broadcast: one row per group, and ``find_hot_keys`` finds fewer groups than shuffle partitions.
    tied_results_df = tied_df.drop(*folds).join(
        broadcast(filter_not_null(scanned_df, "_pile").select("_pile", *folds)), "_pile"
    )
    return union_by_name(
        scanned_df.filter(col("_pile").isNull()), tied_results_df
    ).drop("_pile")


def _summarise(
    rows: DataFrame, group_cols: Sequence[str], folds: Mapping[str, Fold]
) -> DataFrame:
    return rows.groupBy(*group_cols).agg(
        *(fold.across_rows(name).alias(name) for name, fold in folds.items())
    )


def with_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    folds: Mapping[str, Fold],
    hot: Column,
) -> DataFrame:
    """Add per-key aggregates over the trailing window ``[time_col - duration, time_col)`` of each row.

    A sliding frame is recomputed for every row, which is quadratic for a hot key. Instead, the window is
    split into running aggregates: a prefix of the row's own slice, a suffix of the slice ``duration``
    earlier, and the full slices in between. A non-hot key's slices are as long as the window, so it has
    none in between. ``time_col`` must not be null.
    """
    if duration < SECOND or duration % SECOND:
        raise ValueError(f"the span must last whole seconds, not {duration}")
    prepared_df = rows.withColumns(
        {"_at": unix_micros(time_col)}
        | {name: fold.value for name, fold in folds.items()}
    )
    scan = partial(
        _compute_trailing_aggregates,
        keys=keys,
        span=to_micros(duration),
        folds=folds,
        hot=hot,
    )
    return _scan_with_collapsed_ties(
        prepared_df, [*keys, "_at"], hot, folds, scan
    ).select(*rows.columns, *folds)


def _compute_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    span: int,
    folds: Mapping[str, Fold],
    hot: Column,
) -> DataFrame:
    slice_number = floor_div(
        col("_at"), when(hot, span // _SLICES_PER_SPAN).otherwise(span)
    )
    original_df = rows.withColumn("_own", lit(True))
    # Shift a copy of each row forward by one span, into the slice where it leaves the trailing window.
    shifted_df = original_df.select(
        *keys,
        (col("_at") + span).alias("_at"),
        *(col(n).alias(f"_echo_{n}") for n in folds),
    )
    full_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rangeBetween(1 - _SLICES_PER_SPAN, -1)
    )
    full_slices_df = _summarise(
        original_df.filter(hot).withColumn("_slice", slice_number),
        [*keys, "_slice"],
        folds,
    ).withColumns(
        {
            name: fold.across_rows(name).over(full_slices_window)
            for name, fold in folds.items()
        }
    )
    slice_window = Window.partitionBy(*keys, "_slice")
    prefix_window = slice_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = slice_window.orderBy(desc("_at"))
    trailing_aggs = {
        name: fold.across_parts(
            fold.across_rows(name).over(prefix_window),
            fold.across_rows(f"_echo_{name}").over(suffix_window),
        )
        for name, fold in folds.items()
    }
    sliced_df = union_by_name(
        union_by_name(original_df, shifted_df).withColumn("_slice", slice_number),
        full_slices_df,
    )
    return sliced_df.withColumns(trailing_aggs).filter("_own").select(*rows.columns)


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: Column | str,
    order_by: Sequence[str],
    output_col: str,
    hot: Column,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Join each row to its key's latest history entry at or before ``time_col``, as the struct ``output_col``.

    ``order_by`` is the history's time column followed by tie-breakers. The struct is null if there is no
    entry, or none within ``max_age``. Both sides are unioned and sorted instead of joined pairwise,
    so the work stays linear when a key has many rows on both sides.
    """
    fields = [
        *order_by,
        *(column for column in history.columns if column not in (*keys, *order_by)),
    ]
    right_df = filter_not_null(history, *keys, order_by[0]).select(
        *keys, unix_micros(order_by[0]).alias("_at"), struct(*fields).alias(output_col)
    )
    # Salt null timestamps across the slices of a sentinel day that precedes every history entry.
    salted_time = _MIN_TIME_SENTINEL_US + pmod(
        xxhash64(*rows.columns), lit(to_micros(DAY))
    )
    left_df = rows.withColumns(
        {"_at": coalesce(unix_micros(time_col), salted_time), "_own": lit(True)}
    )
    time_us = col("_at")
    order_levels = [when(hot, floor_div(time_us, to_micros(TIME_SLICE))), time_us]
    matched_df = with_running_aggregates(
        union_by_name(left_df, right_df),
        keys,
        order_levels,
        {output_col: maximum(output_col)},
        ties=True,
    ).filter("_own")
    entry = col(output_col)
    if max_age is not None:
        entry = when(
            unix_micros(entry[order_by[0]]) >= time_us - to_micros(max_age), entry
        )
    return matched_df.select(*rows.columns, entry.alias(output_col))


def find_consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_number: Column,
    state_cols: Sequence[str],
    min_length: int = 1,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal ``state_cols`` (null-safe).

    Besides the key and state columns, each run has its ``length``, the ``first`` and ``last`` value of the
    first ``order_by`` column, and the struct ``next`` with the following run's ``first`` value and state.
    ``slice_number`` must be non-decreasing in sort order, and is null for unsliced keys. Only the
    first and last run of each slice are brought into one partition to be merged across slices.
    """
    partial_runs_df = _find_runs_within_slices(
        rows.withColumn("_slice", slice_number), keys, order_by, state_cols
    )
    state = struct(*state_cols)
    is_first_run = col("length") == col("_row")
    is_interior = ~is_first_run & col("next").isNotNull()
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("_slice", "_row")
    is_continuation = is_first_run & state.eqNullSafe(lag(state).over(merge_window))
    next_run = coalesce("next", lead(struct("first", *state_cols)).over(merge_window))
    return (
        partial_runs_df.filter(~is_interior | (col("length") >= min_length))
        .withColumn("_lane", when(is_interior, col("_slice")))
        .withColumns({"_begins": ~is_continuation, "next": next_run})
        .withColumn("_run", count_if("_begins").over(merge_window))
        .groupBy(*keys, "_lane", "_run", *state_cols)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            max_by("next", struct("_slice")).alias("next"),
        )
        .filter(col("length") >= min_length)
        .drop("_lane", "_run")
    )


def _find_runs_within_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
) -> DataFrame:
    """Return the last row of each run, numbered within its slice as ``_row``. Interior rows are dropped early."""
    state = struct(*state_cols)
    time_col = col(order_by[0])
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    window_cols = {
        "_row": row_number().over(slice_window),
        "_begins": ~state.eqNullSafe(lag(state).over(slice_window)),
        "next": lead(struct(time_col.alias("first"), *state_cols)).over(slice_window),
    }
    is_run_start = col("_begins")
    is_run_end = ~state.eqNullSafe(col("next").dropFields("first"))

    def get_run_start_value(column: Column) -> Column:
        return when(is_run_start, column).otherwise(lag(column).over(slice_window))

    return (
        rows.withColumns(window_cols)
        .filter(is_run_start | is_run_end)
        .withColumns(
            {
                "first": get_run_start_value(time_col),
                "last": time_col,
                "length": col("_row") - get_run_start_value(col("_row")) + 1,
            }
        )
        .filter(is_run_end)
    )
