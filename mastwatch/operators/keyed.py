"""Per-key selection and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls sorting lowest.

    Uses an aggregation, so each task shuffles only one row per key and streaming DataFrames are supported.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max(
        struct(*order_by, *(name for name in value_columns if name not in order_by))
    ).alias("newest")
    return (
        df.groupBy(*keys)
        .agg(latest)
        .select(*keys, *(f"newest.{name}" for name in value_columns))
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_column``.

    Spark applies the limit within each task before the shuffle, which reduces skew from hot keys.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= limit)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution broadcasts the lookup table if it is small and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, which is not the case if the lookup table
    was just grouped by the join keys. The rebalance hint forces the join to shuffle it again.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)
