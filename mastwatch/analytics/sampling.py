"""Sampling of towers to fetch weather for. Rows are ranked by a seeded hash, so samples are reproducible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, shiftright, struct, when, xxhash64

from mastwatch.analytics.inventory import get_current_towers
from mastwatch.functions.geo import has_coordinates
from mastwatch.functions.values import floor_div
from mastwatch.operators.columns import nullify_non_finite, filter_not_null
from mastwatch.operators.keyed import lookup_join
from mastwatch.operators.ordered import with_running_aggregates, total
from mastwatch.operators.skew import hot_key_condition

# To limit skew, a hot area's towers are ranked across up to 2 ** _BUCKET_BITS tasks.
_BUCKET_BITS = 13


def sample_entries(towers: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` tower list entries uniformly without replacement, or return all if there are fewer."""
    entries = towers.select("entry_id", "tower_id", "operator", "lat", "lon")
    return nullify_non_finite(
        entries.orderBy(_sampling_hash("entry_id", seed), "entry_id").limit(size)
    )


def sample_stratified_by_area(
    inventory: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Sample ``1 / one_in`` of each area's towers, rounded up, weighting each by the number it represents."""
    towers = filter_not_null(
        get_current_towers(inventory, "area", "lat", "lon"), "area"
    ).filter(has_coordinates())
    area_counts = towers.groupBy("area").agg(count("*").alias("area_towers"))
    tower_hash = _sampling_hash("tower_id", seed)
    sort_keys = [
        when(
            hot_key_condition(["area"], inventory),
            shiftright(tower_hash, 64 - _BUCKET_BITS),
        ),
        struct(tower_hash, "tower_id"),
    ]
    sample_size = floor_div(col("area_towers") + (one_in - 1), one_in)
    return (
        lookup_join(
            with_running_aggregates(
                towers, ["area"], sort_keys, {"place": total(lit(1))}
            ),
            area_counts,
            ["area"],
            "inner",
        )
        .filter(col("place") <= sample_size)
        .select(
            "tower_id",
            "area",
            "lat",
            "lon",
            "area_towers",
            (col("area_towers") / sample_size).alias("weight"),
        )
    )


def _sampling_hash(id_column: str, seed: int) -> Column:
    return xxhash64(lit(seed).cast("bigint"), id_column)
