"""Repartitioning so that each partition fits in one task's memory, regardless of table size.

A plain ``distinct`` first builds a hash table of a whole input split, which is many times the split's size
and saves nothing when duplicates are rare. Repartitioning first limits the hash table to one partition.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, struct, xxhash64

from mastwatch.functions.values import as_column, floor_div

SHARE_ROWS = 750_000
# Partitions shrink to keep all cores busy, but not below this row count.
_MIN_ROWS_PER_PARTITION = 50_000


def choose_partition_count(spark: SparkSession, rows: int) -> int:
    """Return the number of partitions to use for the given row count."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_PARTITION
    )
    return max(1, parallelism, math.ceil(rows / SHARE_ROWS))


def count_rows_per_group(rows: DataFrame, group_col: Column | str) -> dict[Any, int]:
    """Return the row count for each value, including null, of a low-cardinality date or numeric column."""
    return dict(rows.groupBy(group_col).count().collect())


def repartition_and_deduplicate(
    rows: DataFrame, group_col: Column | str, group_counts: Mapping[Any, int]
) -> DataFrame:
    """Deduplicate rows with a single shuffle that keeps each small group in one partition and splits large groups.

    Writing the result partitioned by ``group_col`` gives few, large files. ``group_counts`` comes from calling
    ``count_rows_per_group`` on these rows or a superset of them. It affects only the partitioning.
    """
    if not group_counts:
        return rows.distinct()
    spark = rows.sparkSession
    *start_offsets, total_rows = accumulate(group_counts.values(), initial=0)
    num_partitions = choose_partition_count(spark, total_rows)
    rows_per_partition = math.ceil(total_rows / num_partitions)
    # Groups get consecutive offset ranges. A large group is hashed across its range; a small one uses its start offset.
    widths = [
        count if count > rows_per_partition else 1 for count in group_counts.values()
    ]
    ranges_df = spark.createDataFrame(
        pa.table({"value": list(group_counts), "first": start_offsets, "width": widths})
    )
    ranges_df = broadcast(ranges_df.select(struct("*").alias("_stretch")))
    offset = col("_stretch.first") + pmod(
        xxhash64(*rows.columns), col("_stretch.width")
    )
    partition_id = coalesce(
        floor_div(offset, rows_per_partition).cast("int"), lit(0)
    ).alias("_share")
    joined_df = rows.join(
        ranges_df, as_column(group_col).eqNullSafe(col("_stretch.value")), "left"
    )
    return (
        joined_df.select(*rows.columns, partition_id)
        .repartitionById(num_partitions, "_share")
        .distinct()
        .drop("_share")
    )
