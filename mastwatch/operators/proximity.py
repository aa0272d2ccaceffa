"""Exact distance joins between geographic points.

Both sides have the columns ``point`` (a unique bigint), ``lat`` and ``lon``, and at least one has a
positive radius, ``reach_m``. A probe matches a target if their join keys are equal and their distance
is within the radius of each side that has one.

Points are joined on the cubes of a grid sized to their radius, so one long-range tower does not
coarsen the grid for the others. A cube is compared pairwise only if it has few probes or few targets,
which keeps the comparisons linear in the number of points. A dense cube is handled as a block instead:
probes in range of all of it match the whole block, probes entirely out of range are pruned, and for
the remaining probes it is split into smaller cubes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    sqrt,
    struct,
    when,
)

from mastwatch.functions.geo import (
    EARTH_RADIUS_M,
    chord_m,
    distance_m,
    ecef_coordinates,
)
from mastwatch.functions.values import map_values
from mastwatch.operators.columns import create_empty_df, union_by_name
from mastwatch.operators.keyed import lookup_join, top_per_key
from mastwatch.schemas import BIGINT, DOUBLE, build_schema
from mastwatch.sources.storage import materialize, stage

# A cube is dense when both its probe and target counts exceed this. It affects performance, not results.
DENSE_CUBE_THRESHOLD = 256

_AXES = ("x", "y", "z")
_SPLIT_AXES = (*_AXES, "reach")
_SPLIT_FANOUT = 4
_UNLIMITED_M = 2 * math.pi * EARTH_RADIUS_M
_FINEST_REACH_M = 128.0
# Tolerance for bounding-box checks; borderline cases fall back to the exact distance.
_MARGIN_M = 1e-3
# Block ids are negative, so they never collide with point ids, and each depth has its own id range.
_BLOCK_IDS_PER_DEPTH = 2**53


@dataclass(frozen=True)
class Matches:
    """The result of a distance join, with each probe-target match represented exactly once.

    ``pairs`` (probe, target, distance_m) lists individual matches. ``covered`` (probe, block, distance_m)
    lists probes that match all ``members`` (block, target) of a block; the distance is null unless
    the members share one location.
    """

    pairs: DataFrame
    covered: DataFrame
    members: DataFrame
    has_blocks: bool

    def stored(self) -> Matches:
        """Return the same matches, materialized for reuse."""
        block_dfs = [
            stage(df) if self.has_blocks else df for df in (self.covered, self.members)
        ]
        return Matches(stage(self.pairs), *block_dfs, self.has_blocks)

    def gather(self, values: DataFrame, agg_func: Callable[[str], Column]) -> DataFrame:
        """Return the sum, minimum or maximum of each probe's target values, as (point, value)."""
        target_values = values.select(col("point").alias("target"), "value")
        block_values = (
            self.members.join(target_values, "target")
            .groupBy("block")
            .agg(agg_func("value").alias("value"))
        )
        probe_values = union_by_name(
            self.pairs.join(target_values, "target").select("probe", "value"),
            lookup_join(self.covered, block_values, ["block"], "inner").select(
                "probe", "value"
            ),
        )
        return probe_values.groupBy(col("probe").alias("point")).agg(
            agg_func("value").alias("value")
        )

    def targets_of(self, probes: DataFrame) -> DataFrame:
        """Return the ``point`` of every target matched by the given probes, possibly with duplicates."""
        probe_ids = probes.select(col("point").alias("probe"))
        blocks = self.covered.join(probe_ids, "probe", "left_semi")
        matched_targets = union_by_name(
            self.pairs.join(probe_ids, "probe", "left_semi"),
            self.members.join(blocks, "block", "left_semi"),
        )
        return matched_targets.select(col("target").alias("point"))

    def steps(self) -> DataFrame:
        """Return directed edges (point, start, end, hops) that lead from each target to its probes in one hop.

        A block is a hub node with zero-cost edges from its members. ``point`` is a non-hub endpoint.
        """
        edge_dfs = [
            self.pairs.select("probe", "target", "probe", lit(1)),
            self.members.select("target", "target", "block", lit(0)),
            self.covered.select("probe", "block", "probe", lit(1)),
        ]
        return union_by_name(
            *(df.toDF("point", "start", "end", "hops") for df in edge_dfs)
        )

    def links(self) -> DataFrame:
        """Return edges (one, other) with the same connectivity as the matches; a block is a hub node."""
        matched_members = self.members.join(
            self.covered.select("block").distinct(), "block", "left_semi"
        )
        edge_dfs = [
            self.pairs.select("probe", "target"),
            self.covered.select("probe", "block"),
            matched_members.select("block", "target"),
        ]
        return union_by_name(*(df.toDF("one", "other") for df in edge_dfs))


def with_point_ids(locations: DataFrame) -> DataFrame:
    """Add a non-negative ``point`` id, materializing the result so that the ids are stable across reads."""
    return materialize(locations.withColumn("point", monotonically_increasing_id()))


def find_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    join_keys: Sequence[str] = (),
    dense_threshold: int = DENSE_CUBE_THRESHOLD,
) -> Matches:
    """Return all matches between probes and targets that are in range and have equal ``join_keys``."""
    return _search_grid(probes, targets, join_keys, dense_threshold, wanted=None)


def find_k_nearest(
    probes: DataFrame,
    targets: DataFrame,
    k: int,
    join_keys: Sequence[str] = (),
    dense_threshold: int = DENSE_CUBE_THRESHOLD,
) -> DataFrame:
    """Return each probe's ``k`` nearest matches as (probe, target, distance_m); ties go to the lower target id."""
    matches = _search_grid(probes, targets, join_keys, dense_threshold, wanted=k)
    top_block_members = top_per_key(
        matches.members, ["block"], ["target"], k, "position"
    )
    candidates = union_by_name(
        matches.pairs,
        lookup_join(matches.covered, top_block_members, ["block"], "inner"),
    )
    ranked = top_per_key(candidates, ["probe"], ["distance_m", "target"], k, "position")
    return ranked.select("probe", "target", "distance_m")


def _search_grid(
    probes: DataFrame,
    targets: DataFrame,
    join_keys: Sequence[str],
    dense_threshold: int,
    wanted: int | None,
) -> Matches:
    spark = probes.sparkSession
    pairs = []
    covered = [
        create_empty_df(
            spark, build_schema(probe=BIGINT, block=BIGINT, distance_m=DOUBLE)
        )
    ]
    members = [create_empty_df(spark, build_schema(block=BIGINT, target=BIGINT))]
    # Probes are small in bytes but generate many comparisons, so adaptive execution would give them too few tasks.
    probes, targets = _assign_to_grid(
        probes.repartition(spark.sparkContext.defaultParallelism, "point"),
        targets,
        join_keys,
    )
    for depth in itertools.count():
        dense_cubes = _find_dense_cubes(probes, targets, dense_threshold)
        blocks = (
            None
            if dense_cubes.isEmpty()
            else stage(
                _build_blocks(targets.join(dense_cubes, "cube", "left_semi"), depth)
            )
        )
        if blocks is None or blocks.isEmpty():
            pairs.append(_match_within_cubes(probes, targets))
            return Matches(
                union_by_name(*pairs),
                union_by_name(*covered),
                union_by_name(*members),
                has_blocks=depth > 0,
            )
        pairs.append(
            _match_within_cubes(probes, targets.join(blocks, "cube", "left_anti"))
        )
        block_targets = targets.join(blocks, "cube")
        block_probes = probes.join(blocks, "cube")
        # A k-nearest search can match a whole block only if its members are equidistant from the probe.
        is_covered = (
            _all_within_radius()
            if wanted is None
            else _all_within_radius() & _is_single_location()
        )
        distance = when(
            _is_single_location(), distance_m(col("probe"), col("low"))
        ).alias("distance_m")
        covered.append(
            block_probes.filter(is_covered).select(
                col("probe.point").alias("probe"), "block", distance
            )
        )
        members.append(
            block_targets.select("block", col("target.point").alias("target"))
        )
        probes, targets = _split_blocks(
            block_probes.filter(~is_covered & _any_possibly_within_radius()),
            block_targets,
            wanted,
        )


def _assign_to_grid(
    probes: DataFrame, targets: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return both sides as (cube, point), with one grid per radius bucket. Each bucket spans a factor of 4.

    Points on the side whose radius sizes the grids are replicated to the cubes in range (at most 8) in their
    own grid; points on the other side get one cube in every grid. A pair therefore shares at most one cube.
    """
    sized_by_probes = "reach_m" in probes.columns
    radius_side = probes if sized_by_probes else targets
    radius = _capped_radius(radius_side)
    radius_bucket = ceil(log(4.0, greatest(radius / _FINEST_REACH_M, lit(1.0))))
    max_radii = radius_side.groupBy(radius_bucket).agg(F.max(radius)).collect()
    widths = {
        bucket: 2 * (max_radius + 2 * _MARGIN_M) for bucket, max_radius in max_radii
    } or {0: 1.0}

    def assign_cubes(
        points: DataFrame, output_col: str, expand_by_radius: bool
    ) -> DataFrame:
        grid_points = points.withColumns(
            ecef_coordinates() | {"reach": _capped_radius(points)}
        )
        if expand_by_radius:
            grid_points = grid_points.withColumn(
                "width", map_values(radius_bucket, widths)
            )
            padded_radius = col("reach") + _MARGIN_M
            for axis in _AXES:
                first, last = (
                    floor((col(axis) + offset) / col("width"))
                    for offset in (-padded_radius, padded_radius)
                )
                grid_points = grid_points.withColumn(
                    f"cube_{axis}", explode(sequence(first, last))
                )
        else:
            grid_points = grid_points.withColumn(
                "width", explode(lit(list(widths.values())))
            ).withColumns(
                {f"cube_{axis}": floor(col(axis) / col("width")) for axis in _AXES}
            )
        cube = struct(*join_keys, "width", *(f"cube_{axis}" for axis in _AXES))
        return grid_points.select(
            cube.alias("cube"),
            struct("point", "lat", "lon", *_SPLIT_AXES).alias(output_col),
        )

    return assign_cubes(probes, "probe", sized_by_probes), assign_cubes(
        targets, "target", not sized_by_probes
    )


def _capped_radius(points: DataFrame) -> Column:
    if "reach_m" not in points.columns:
        return lit(_UNLIMITED_M)
    return least(col("reach_m").cast("double"), lit(_UNLIMITED_M))


def _match_within_cubes(probes: DataFrame, targets: DataFrame) -> DataFrame:
    probe, target = col("probe"), col("target")
    radius = least(probe["reach"], target["reach"])
    # Pre-filter on the chord length, which never exceeds the arc length and needs no trigonometry.
    is_close = (
        _euclidean_norm([probe[axis] - target[axis] for axis in _AXES])
        <= radius + _MARGIN_M
    )
    distance = distance_m(probe, target)
    return (
        probes.join(targets, "cube")
        .filter(is_close & (distance <= radius))
        .select(
            distance.alias("distance_m"),
            probe["point"].alias("probe"),
            target["point"].alias("target"),
        )
    )


def _compute_bounding_boxes(targets: DataFrame) -> DataFrame:
    """Return each cube's target count and the ``low`` and ``high`` corners of its targets' bounding box."""

    def build_corner(agg_func: Callable[[str], Column]) -> Column:
        return struct(
            *(
                agg_func(f"target.{name}").alias(name)
                for name in ("lat", "lon", *_SPLIT_AXES)
            )
        )

    return targets.groupBy("cube").agg(
        count("*").alias("targets"),
        build_corner(F.min).alias("low"),
        build_corner(F.max).alias("high"),
    )


def _find_dense_cubes(
    probes: DataFrame, targets: DataFrame, dense_threshold: int
) -> DataFrame:
    tagged_points = union_by_name(
        probes.selectExpr("cube", "true AS is_probe"),
        targets.selectExpr("cube", "false AS is_probe"),
    )
    smaller_side_count = least(count_if("is_probe"), count_if(~col("is_probe"))).alias(
        "smaller_side"
    )
    return (
        tagged_points.groupBy("cube")
        .agg(smaller_side_count)
        .filter(col("smaller_side") > dense_threshold)
    )


def _build_blocks(targets: DataFrame, depth: int) -> DataFrame:
    """Assign block ids to dense cubes' bounding boxes, skipping any that can be neither matched whole nor split."""
    return (
        _compute_bounding_boxes(targets)
        .filter(_is_single_location() | (_longest_side() > 0))
        .withColumn(
            "block", -1 - depth * _BLOCK_IDS_PER_DEPTH - monotonically_increasing_id()
        )
    )


def _split_blocks(
    probes: DataFrame, targets: DataFrame, wanted: int | None
) -> tuple[DataFrame, DataFrame]:
    """Split each block into smaller cubes and assign its unresolved probes to those that may be in range."""
    cube_width = _longest_side() / _SPLIT_FANOUT
    cube_indices = [
        floor((col("target")[a] - col("low")[a]) / cube_width).alias(a)
        for a in _SPLIT_AXES
    ]
    cube = struct("block", *cube_indices).alias("cube")
    targets = stage(targets.filter(_longest_side() > 0).select(cube, "target"))
    child_boxes = _compute_bounding_boxes(targets).withColumn(
        "block", col("cube.block")
    )
    candidates = lookup_join(
        probes.select("probe", "block"), child_boxes, ["block"], "inner"
    ).filter(_any_possibly_within_radius())
    if wanted is not None:
        # If a cube is guaranteed to supply enough matches, prune every cube that lies entirely beyond it.
        upper_bound = when(
            (col("targets") >= wanted) & _all_within_radius(), _max_distance_to_box()
        )
        pruning_distance = F.min(upper_bound).over(Window.partitionBy("probe.point"))
        candidates = candidates.withColumn(
            "horizon", coalesce(pruning_distance, lit(math.inf))
        )
        candidates = candidates.filter(
            _min_distance_to_box() <= col("horizon") + _MARGIN_M
        )
    return stage(candidates.select("cube", "probe")), targets


def _all_within_radius() -> Column:
    radius = least("probe.reach", "low.reach")
    exact_check = distance_m(col("probe"), col("low")) <= radius
    return when(_is_single_location(), exact_check).otherwise(
        _max_distance_to_box() + _MARGIN_M <= chord_m(radius)
    )


def _any_possibly_within_radius() -> Column:
    radius = least("probe.reach", "high.reach")
    exact_check = distance_m(col("probe"), col("low")) <= radius
    return when(_is_single_location(), exact_check).otherwise(
        _min_distance_to_box() - _MARGIN_M <= chord_m(radius)
    )


def _is_single_location() -> Column:
    return (col("low.lat") == col("high.lat")) & (col("low.lon") == col("high.lon"))


def _longest_side() -> Column:
    return greatest(*(col("high")[axis] - col("low")[axis] for axis in _SPLIT_AXES))


def _min_distance_to_box() -> Column:
    probe = col("probe")
    low = col("low")
    high = col("high")
    return _euclidean_norm(
        [greatest(low[a] - probe[a], probe[a] - high[a], lit(0.0)) for a in _AXES]
    )


def _max_distance_to_box() -> Column:
    probe = col("probe")
    low = col("low")
    high = col("high")
    return _euclidean_norm(
        [greatest(probe[a] - low[a], high[a] - probe[a]) for a in _AXES]
    )


def _euclidean_norm(components: Sequence[Column]) -> Column:
    x, y, z = components
    return sqrt(x * x + y * y + z * z)
