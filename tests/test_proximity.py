"""Check distance joins and graph searches against brute-force results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, sort_array

from mastwatch.analytics.coverage import hops_to_lte
from mastwatch.operators import graphs
from mastwatch.operators.graphs import (
    MAX_EDGES_IN_MEMORY,
    connected_components,
    find_nearest_sources,
)
from mastwatch.operators.proximity import (
    DENSE_CUBE_THRESHOLD,
    find_k_nearest,
    find_within_radius,
)
from tests.support import (
    make_df,
    haversine,
    make_inferred_df,
    settings,
    make_tower,
    collect_tuples,
)

PARAMETRIZE_DENSITY_THRESHOLD = pytest.mark.parametrize(
    "crowd", [DENSE_CUBE_THRESHOLD, 12], ids=["point by point", "in blocks"]
)


def make_points(count, seed):
    """Generate points: about a third at one location, the rest near it, the antimeridian or the North Pole."""
    rng = random.Random(seed)
    points = []
    for point_id in range(count):
        lat, lon, spread = rng.choice(
            [(30, 31, 0), (30, 31, 0), (30, 31, 0.01), (30, 31, 0.2), (5, 180, 0.01)]
        )
        lat = lat + rng.uniform(-spread, spread)
        lon = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
        if point_id % 20 == 0:
            lat, lon = 89.996, rng.uniform(-180, 180)
        radius_m = rng.choice([50, 700, 1000, 1000, 35_000])
        points.append(
            {
                "point": point_id,
                "lat": lat,
                "lon": lon,
                "reach_m": radius_m,
                "side": rng.choice("aaab"),
            }
        )
    return points


def brute_force_distances(probes, targets):
    return {
        (probe["point"], target["point"]): haversine(probe, target)
        for probe in probes
        for target in targets
        if probe["side"] == target["side"]
        and haversine(probe, target) <= min(probe["reach_m"], target["reach_m"])
    }


@PARAMETRIZE_DENSITY_THRESHOLD
def test_radius_join_returns_each_match_once(spark, crowd):
    probes = make_points(150, seed=1)
    targets = make_points(150, seed=2)
    matches = find_within_radius(
        make_inferred_df(spark, probes),
        make_inferred_df(spark, targets),
        ["side"],
        crowd,
    )
    block_pairs_df = matches.covered.join(matches.members, "block")
    actual = collect_tuples(matches.pairs, "probe", "target") + collect_tuples(
        block_pairs_df, "probe", "target"
    )
    assert matches.has_blocks == (crowd < DENSE_CUBE_THRESHOLD)
    assert sorted(actual) == sorted(brute_force_distances(probes, targets))


@PARAMETRIZE_DENSITY_THRESHOLD
def test_k_nearest_with_ties(spark, crowd):
    probes = make_points(150, seed=3)
    targets = make_points(150, seed=4)
    distances = brute_force_distances(probes, targets)
    expected = []
    for probe in probes:
        probe_pairs = [pair for pair in distances if pair[0] == probe["point"]]
        expected += sorted(probe_pairs, key=lambda pair: (distances[pair], pair))[:3]
    result_df = find_k_nearest(
        make_inferred_df(spark, probes),
        make_inferred_df(spark, targets),
        3,
        ["side"],
        crowd,
    )
    assert collect_tuples(result_df, "probe", "target") == sorted(expected)


def test_colocated_points_are_not_expanded_into_pairs(spark):
    points_df = spark.range(20_000).selectExpr(
        "id AS point", "30.0d AS lat", "31.0d AS lon", "1000 AS reach_m"
    )
    matches = find_within_radius(points_df, points_df)
    assert (
        matches.pairs.count(),
        matches.covered.count(),
        matches.members.count(),
    ) == (0, 20_000, 20_000)
    neighbour_counts_df = matches.gather(points_df.withColumn("value", lit(1)), F.sum)
    assert collect_tuples(neighbour_counts_df.groupBy("value").count()) == [
        (20_000, 20_000)
    ]


@pytest.mark.parametrize(
    "in_memory", [MAX_EDGES_IN_MEMORY, 3], ids=["in memory", "by joins"]
)
def test_connected_components_of_long_chains(spark, in_memory):
    vertices = random.Random(5).sample(range(400), 400)
    chains = [vertices[:300], vertices[300:398], vertices[398:399], vertices[399:]]
    edges = [
        {"one": src, "other": dst}
        for chain in chains
        for src, dst in zip(chain, [*chain[1:], chain[-1]])
    ]
    edges_df = make_inferred_df(spark, edges * 2).repartition(16)
    labelled_df = connected_components(
        spark.range(400).toDF("point"), edges_df, in_memory
    )
    components_df = labelled_df.groupBy("component").agg(
        sort_array(collect_list("point")).alias("points")
    )
    assert [points for (points,) in collect_tuples(components_df, "points")] == sorted(
        sorted(chain) for chain in chains
    )


def test_nearest_source_is_chosen_even_if_found_in_later_iteration(spark):
    # Points 0-7 share a region, so source 0 reaches them all in the first iteration. From source 10, each hop takes one iteration.
    endpoints = [
        (point, point + step)
        for point in range(11)
        for step in (-1, 1)
        if 0 <= point + step <= 10
    ]
    edges = [
        {"region": max(start - 7, 0), "start": start, "end": end, "hops": 1}
        for start, end in endpoints
    ]
    sources_df = make_inferred_df(
        spark, [{"point": 0, "value": 7}, {"point": 10, "value": -1}]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_tuples(
            find_nearest_sources(sources_df, make_inferred_df(spark, edges))
        )
    assert actual == [
        (point, min(point, 10 - point), 7 if point < 5 else -1) for point in range(11)
    ]


def test_500_hop_chain_converges_in_few_iterations(spark, monkeypatch):
    iterations = []
    original_followed = graphs._followed
    monkeypatch.setattr(
        graphs,
        "_followed",
        lambda *args: iterations.append(1) or original_followed(*args),
    )
    towers = [
        make_tower(i, lat=25 + 0.008 * i, radio="GSM" if i else "LTE")
        for i in range(501)
    ]
    result_df = hops_to_lte(make_df(spark, "tower_inventory", towers))
    assert collect_tuples(result_df, "tower_id", "hops", "lte_tower_id") == [
        (i, i, 0) for i in range(501)
    ]
    assert len(iterations) <= 12
