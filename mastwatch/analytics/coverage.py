"""Geospatial coverage analysis: tower connectivity, LTE gaps and upgrade site selection.

Towers on the same mast share coordinates. Where the result is unaffected, they are collapsed to one point
before a distance join. This avoids skew even when a third of the inventory shares a default location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, floor, lit, xxhash64

from mastwatch.analytics.inventory import get_current_towers
from mastwatch.analytics.readings import filter_degraded_readings
from mastwatch.analytics.weather import WEATHER_COLUMNS, get_latest_observations
from mastwatch.functions.geo import has_valid_coordinates
from mastwatch.functions.rules import RULES, Rules
from mastwatch.functions.towers import is_lte
from mastwatch.operators.columns import filter_not_null, union_by_name
from mastwatch.operators.graphs import connected_components, find_nearest_sources
from mastwatch.operators.keyed import lookup_join, top_per_key
from mastwatch.operators.proximity import (
    find_k_nearest,
    with_point_ids,
    find_within_radius,
)
from mastwatch.sources.storage import materialize

_COORDINATE_COLUMNS = ("lat", "lon")
# Grid cell size for partitioning the handover graph. One task traverses each cell: about 50 km, or roughly 50 hops.
_REGION_DEGREES = 0.5


def find_fallback_neighbours(
    inventory: DataFrame, k: int = 3, radius_m: float = 2_000.0
) -> DataFrame:
    """Return each tower's ``k`` nearest same-operator neighbours within ``radius_m``."""
    towers = _materialize_points(
        filter_not_null(
            _get_geolocated_towers(inventory, "operator", "radio"), "operator"
        )
    )
    # Request k + 1 neighbours because each tower also matches itself.
    candidates = top_per_key(
        towers, ["operator", *_COORDINATE_COLUMNS], ["point"], k + 1, "place"
    )
    matches = find_k_nearest(
        towers.withColumn("reach_m", lit(radius_m)), candidates, k + 1, ["operator"]
    )
    neighbours = matches.filter(col("probe") != col("target"))
    nearest = top_per_key(
        neighbours, ["probe"], ["distance_m", "target"], k, "neighbour_no"
    )
    return nearest.join(
        towers.select(col("point").alias("target"), "radio"), "target"
    ).select(
        col("probe").alias("tower_id"),
        "neighbour_no",
        col("target").alias("neighbour_id"),
        col("radio").alias("neighbour_radio"),
        "distance_m",
    )


def join_nearest_weather(
    inventory: DataFrame, observations: DataFrame, radius_m: float = 10_000.0
) -> DataFrame:
    """Join each tower to the latest observation from the nearest tower with weather data."""
    towers = _materialize_points(_get_geolocated_towers(inventory))
    latest_observations = get_latest_observations(observations.drop("operator")).filter(
        has_valid_coordinates()
    )
    stations = _materialize_points(
        top_per_key(latest_observations, _COORDINATE_COLUMNS, ["tower_id"], 1, "place")
    )
    masts = towers.groupBy(*_COORDINATE_COLUMNS).agg(F.min("point").alias("point"))
    nearest = find_k_nearest(masts.withColumn("reach_m", lit(radius_m)), stations, 1)
    weather = stations.select(
        col("point").alias("station_id"), "fetched_at", *WEATHER_COLUMNS
    )
    mast_weather = masts.join(
        nearest.toDF("point", "station_id", "distance_m"), "point"
    ).join(weather, "station_id")
    return towers.join(mast_weather, list(_COORDINATE_COLUMNS), "left").drop(
        "point", *_COORDINATE_COLUMNS
    )


def find_lte_gaps(inventory: DataFrame) -> DataFrame:
    """Count the same-operator LTE towers covering each non-LTE tower and find the distance to the nearest."""
    mast_keys = ["operator", *_COORDINATE_COLUMNS]
    towers = _materialize_points(
        filter_not_null(
            _get_geolocated_towers(inventory, "operator", "area", "radio", "range_m"),
            "operator",
        )
    )
    legacy = towers.filter(~is_lte())
    lte = _with_coverage_radius(towers.filter(is_lte()))
    masts = legacy.groupBy(*mast_keys).agg(F.min("point").alias("point"))
    matches = find_within_radius(masts, lte, ["operator"])
    lte_matches = matches.pairs.select("probe", "distance_m", lit(1).alias("count"))
    if matches.has_blocks:
        # Block matches give the number of towers covering a mast, but the nearest needs a separate search.
        block_counts = lookup_join(
            matches.covered,
            matches.members.groupBy("block").count(),
            ["block"],
            "inner",
        )
        block_masts = masts.join(
            matches.covered.select(col("probe").alias("point")), "point", "left_semi"
        )
        lte_matches = union_by_name(
            lte_matches,
            block_counts.select("probe", "count"),
            find_k_nearest(materialize(block_masts), lte, 1, ["operator"]),
        )
    coverage = lte_matches.groupBy(col("probe").alias("point")).agg(
        F.sum("count").alias("covering_towers"), F.min("distance_m").alias("distance_m")
    )
    return (
        legacy.join(masts.join(coverage, "point"), mast_keys, "left")
        .select(
            "tower_id", "operator", "area", "radio", "covering_towers", "distance_m"
        )
        .fillna({"covering_towers": 0})
    )


def coverage_islands(inventory: DataFrame) -> DataFrame:
    """Label towers with their per-operator connected component (island) and its total and LTE tower counts."""
    towers = _get_linkable_towers(inventory)
    islands = _with_connected_components(
        towers,
        "operator",
        "island_id",
        island_towers=lit(True),
        island_lte_towers=is_lte(),
    )
    return islands.select(
        "tower_id", "operator", "island_id", "island_towers", "island_lte_towers"
    )


def find_outage_clusters(
    readings: DataFrame,
    inventory: DataFrame,
    radius_m: float = 1_500.0,
    rules: Rules = RULES,
) -> DataFrame:
    """Cluster degraded towers by proximity within each window, across areas and operators."""
    degraded = (
        filter_degraded_readings(readings, "tower_id", rules=rules)
        .select("window_start", "tower_id")
        .distinct()
    )
    towers = materialize(
        degraded.join(_get_geolocated_towers(inventory), "tower_id")
    ).withColumn("reach_m", lit(radius_m))
    return (
        _with_connected_components(
            towers, "window_start", "cluster_id", cluster_towers=lit(True)
        )
        .filter(col("cluster_towers") >= rules.outage_towers)
        .select("window_start", "tower_id", "cluster_id", "cluster_towers")
    )


def hops_to_lte(inventory: DataFrame) -> DataFrame:
    """Return each tower's minimum handover count to a same-operator LTE tower, and that LTE tower's id."""
    towers = with_point_ids(_get_linkable_towers(inventory))
    grid_cell = (floor(col(axis) / _REGION_DEGREES) for axis in _COORDINATE_COLUMNS)
    regions = towers.select("point", xxhash64("operator", *grid_cell).alias("region"))
    edges = (
        find_within_radius(towers.filter(~is_lte()), towers, ["operator"])
        .steps()
        .join(regions, "point")
    )
    nearest_lte = find_nearest_sources(
        towers.filter(is_lte()).select("point", col("tower_id").alias("value")), edges
    )
    return towers.join(nearest_lte, "point", "left").select(
        "tower_id", "operator", "radio", "hops", col("value").alias("lte_tower_id")
    )


def select_upgrade_sites(inventory: DataFrame, max_sites: int = 3) -> DataFrame:
    """Select LTE upgrade sites per area and operator by greedy maximum coverage of non-LTE towers."""
    group_keys = ["area", "operator"]
    towers = _materialize_points(
        filter_not_null(_get_linkable_towers(inventory, "area"), "area").filter(
            ~is_lte()
        )
    )
    per_mast = towers.groupBy(*group_keys, *_COORDINATE_COLUMNS)
    masts = uncovered = materialize(
        per_mast.agg(F.min("point").alias("point"), count("*").alias("value"))
    )
    matches = find_within_radius(towers, masts, group_keys).stored()
    selected_sites = []
    for pick_no in range(1, max_sites + 1):
        marginal_gains = matches.gather(uncovered, F.sum).join(
            towers.select("point", *group_keys), "point"
        )
        best_sites = top_per_key(
            marginal_gains, group_keys, [desc("value"), "point"], 1, "position"
        )
        selected_sites.append(
            materialize(best_sites.withColumn("pick_no", lit(pick_no)))
        )
        uncovered = masts.join(
            matches.targets_of(union_by_name(*selected_sites)), "point", "left_anti"
        )
    cumulative_covered = F.sum("value").over(
        Window.partitionBy(*group_keys).orderBy("pick_no")
    )
    return (
        union_by_name(*selected_sites)
        .join(towers.groupBy(*group_keys).count(), group_keys)
        .select(
            *group_keys,
            "pick_no",
            col("point").alias("tower_id"),
            col("value").alias("newly_reached"),
            (col("count") - cumulative_covered).alias("still_unreached"),
        )
    )


def _with_connected_components(
    towers: DataFrame, partition_col: str, id_col: str, **conditions: Column
) -> DataFrame:
    """Add each tower's component id (the minimum tower id) and the component's tower count for each condition."""
    mast_keys = [partition_col, *_COORDINATE_COLUMNS]
    aggs = [
        F.min("tower_id").alias(id_col),
        *(count_if(cond).alias(name) for name, cond in conditions.items()),
    ]
    masts = with_point_ids(
        towers.groupBy(*mast_keys).agg(F.max("reach_m").alias("reach_m"), *aggs)
    )
    labelled = materialize(
        connected_components(
            masts, find_within_radius(masts, masts, [partition_col]).links()
        )
    )
    components = labelled.groupBy("component").agg(
        F.min(id_col).alias(id_col), *(F.sum(n).alias(n) for n in conditions)
    )
    return towers.join(
        lookup_join(
            labelled.select(*mast_keys, "component"), components, ["component"], "inner"
        ),
        mast_keys,
    )


def _get_geolocated_towers(inventory: DataFrame, *attributes: str) -> DataFrame:
    return get_current_towers(inventory, *_COORDINATE_COLUMNS, *attributes).filter(
        has_valid_coordinates()
    )


def _get_linkable_towers(inventory: DataFrame, *attributes: str) -> DataFrame:
    towers = _get_geolocated_towers(
        inventory, "operator", "radio", "range_m", *attributes
    )
    return _with_coverage_radius(filter_not_null(towers, "operator"))


def _with_coverage_radius(towers: DataFrame) -> DataFrame:
    return towers.filter(col("range_m") > 0).withColumnRenamed("range_m", "reach_m")


def _materialize_points(towers: DataFrame) -> DataFrame:
    return materialize(towers.withColumn("point", col("tower_id")))
