"""Detection of hot keys, which have too many rows for one task.

Hot-key detection affects only how work is partitioned. Every row is processed with the same
result either way, so estimated row counts per key are sufficient.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, xxhash64

from mastwatch.operators.columns import union_by_name

# The session config key for a fixed row count above which a key is split.
HOT_KEY_SETTING = "spark.mastwatch.hotKeyRows"
# If it is unset, a key is split when its row count exceeds both this and the average shuffle partition's.
HOT_KEY_ROWS = 50_000

# Expected sample size for a key at the threshold, which estimates its row count to within a few percent.
_HOT_KEY_SAMPLE_HITS = 500


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a key is not split."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))


def find_hot_keys(keys: Sequence[Column | str], *dfs: DataFrame) -> Column | None:
    """Return a predicate matching the hot keys of the given DataFrames, or None if there are none.

    By default there are fewer hot keys than shuffle partitions, regardless of input size.
    """
    spark = dfs[0].sparkSession
    fraction = _HOT_KEY_SAMPLE_HITS / max(
        get_hot_key_threshold(spark), _HOT_KEY_SAMPLE_HITS
    )
    key_hash = xxhash64(*keys)
    sample_df = union_by_name(*(df.select(key_hash.alias("key")) for df in dfs)).sample(
        fraction, seed=0
    )
    candidates_df = (
        sample_df.groupBy("key")
        .count()
        .filter(col("count") > get_hot_key_threshold(spark) * fraction)
    )
    if spark.conf.get(HOT_KEY_SETTING, None):
        hot_key_counts = candidates_df.collect()
    else:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        top_key_counts = candidates_df.orderBy(desc("count")).take(num_partitions)
        samples_per_partition = (
            sample_df.count() / num_partitions if top_key_counts else 0
        )
        hot_key_counts = [
            row for row in top_key_counts if row["count"] > samples_per_partition
        ]
    return (
        key_hash.isin([row.key for row in hot_key_counts]) if hot_key_counts else None
    )


def hot_key_condition(keys: Sequence[Column | str], *dfs: DataFrame) -> Column:
    """Like ``find_hot_keys``, but return a false literal instead of None so Catalyst prunes the hot-key branches."""
    condition = find_hot_keys(keys, *dfs)
    return lit(False) if condition is None else condition
