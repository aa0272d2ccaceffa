"""Graph algorithms built on iterative joins. Each iteration is staged, so executor loss costs at most one iteration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when, xxhash64

from mastwatch.functions.values import explode_records
from mastwatch.operators.columns import union_by_name
from mastwatch.operators.keyed import lookup_join
from mastwatch.sources.storage import ScratchSpace, stage

# Maximum number of edges a task holds in memory (4 MB). Affects performance, not results.
MAX_EDGES_IN_MEMORY = 250_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    nodes: DataFrame, edges: DataFrame, in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Add a ``component`` label shared by all nodes connected through ``edges`` (one, other).

    Each task first contracts its edges locally, which shrinks dense subgraphs before any shuffle. Each iteration
    then merges every node into whichever of itself and its neighbours ranks first in a new pseudo-random
    order (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Even a long chain
    shrinks by a constant factor per iteration. Once at most ``in_memory`` edges remain, a single task resolves them.
    """
    with ScratchSpace(nodes.sparkSession, "components") as scratch:
        mappings, edges = [], scratch.stage(_contract_to_stars(edges, in_memory))
        while edges.count() > in_memory:
            mappings.append(
                scratch.stage(_choose_representatives(edges, seed=len(mappings)))
            )
            contracted = _relabel_nodes(
                _relabel_nodes(edges, "one", mappings[-1]), "other", mappings[-1]
            ).filter("one <> other")
            canonical_edges = contracted.selectExpr(
                "least(one, other) AS one", "greatest(one, other) AS other"
            )
            edges = scratch.stage(canonical_edges.distinct())
        labels = _contract_to_stars(edges.coalesce(1), in_memory).toDF("node", "leader")
        # Propagate labels back from the smallest graph so that only the last few joins are large.
        for mapping in reversed(mappings):
            labels = _relabel_nodes(mapping, "leader", labels)
        labels = stage(labels)
    return _relabel_nodes(
        nodes.withColumn("component", col("point")), "component", labels
    )


def _contract_to_stars(edges: DataFrame, in_memory: int) -> DataFrame:
    """Replace each chunk of ``in_memory`` edges with one edge from each node to its component's smallest node."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in ("one", "other") for batch in chunk]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (is_unmerged := src != dst).any():
            src, dst = src[is_unmerged], dst[is_unmerged]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
            src, dst = root[src], root[dst]
        is_leaf = nodes != nodes[root]
        return pa.record_batch({"one": nodes[is_leaf], "other": nodes[root[is_leaf]]})

    return edges.select("one", "other").mapInArrow(
        _make_chunked_mapper(contract_chunk, in_memory), "one bigint, other bigint"
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    src, dst = col("one"), col("other")
    representative = when(
        xxhash64(lit(seed), src) < xxhash64(lit(seed), dst), src
    ).otherwise(dst)
    candidates = edges.select(
        explode_records(
            {"node": endpoint, "leader": representative} for endpoint in (src, dst)
        )
    )
    return candidates.groupBy("node").agg(
        min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
    )


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup_df = mapping.select(col("node").alias(column), col("leader").alias("_new"))
    return (
        rows.join(lookup_df, column, "left")
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )


def find_nearest_sources(
    sources: DataFrame, steps: DataFrame, in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return (point, hops, value) for every node reachable from ``sources`` (point, value) at any distance.

    Each node gets its shortest-path distance and the smallest value among the sources at that distance. ``steps``
    holds directed edges (region, start, end, hops) of weight 0 or 1. In each iteration, tasks relax their regions'
    edges to convergence, so the iteration count depends on how many regions a path crosses, not on its length.
    Regions with no updates are skipped.
    """
    with ScratchSpace(sources.sparkSession, "hops") as scratch:
        steps = scratch.stage(steps)
        distances = frontier = sources.select("point", lit(0).alias("hops"), "value")
        while not frontier.isEmpty():
            start_labels = frontier.select(
                col("point").alias("start"), col("hops").alias("so_far"), "value"
            )
            active_regions = (
                steps.join(start_labels, "start", "left_semi")
                .select("region")
                .distinct()
            )
            active_edges = lookup_join(steps, active_regions, ["region"], "inner").join(
                start_labels, "start", "left"
            )
            partitioned = active_edges.repartitionByRange(
                "region", "start"
            ).sortWithinPartitions("region")
            candidates = union_by_name(
                distances,
                _followed(partitioned, in_memory).withColumn("new", lit(True)),
            )
            shortest = candidates.groupBy("point").agg(
                F.min(struct("hops", "value", "new")).alias("winner")
            )
            labels = scratch.stage(shortest.select("point", "winner.*"))
            distances, frontier = labels.drop("new"), labels.filter("new")
        return stage(distances)


def _followed(steps: DataFrame, in_memory: int) -> DataFrame:
    """Relax each chunk of edges from nodes with a ``so_far`` distance and return improved (point, hops, value) rows."""

    def relax_edges(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        src, dst, hops, src_distance, value = (
            table[name].fill_null(-1).to_numpy() for name in table.column_names
        )
        nodes, node_indices = np.unique(np.append(src, dst), return_inverse=True)
        values, ranks = np.unique(value, return_inverse=True)
        # Pack distance and value rank into one integer so that the minimum orders by distance, then by value.
        (src, dst), infinity = node_indices.reshape(2, -1), 2**62
        labels = np.full(len(nodes), infinity)
        labels[src] = np.where(
            src_distance < 0,
            infinity,
            src_distance.astype(np.int64) * len(values) + ranks,
        )
        initial = labels.copy()
        is_updated = labels < infinity
        while is_updated.any():
            active = np.flatnonzero(is_updated[src])
            previous = labels.copy()
            np.minimum.at(
                labels,
                dst[active],
                previous[src[active]] + hops[active].astype(np.int64) * len(values),
            )
            is_updated = labels < previous
        distance, rank = np.divmod(labels[labels < initial], len(values))
        return pa.record_batch(
            [nodes[labels < initial], distance.astype(np.int32), values[rank]],
            output_columns,
        )

    output_columns = ["point", "hops", "value"]
    edges = steps.select("start", "end", "hops", "so_far", "value")
    return edges.mapInArrow(
        _make_chunked_mapper(relax_edges, in_memory),
        "point bigint, hops int, value bigint",
    )


def _make_chunked_mapper(
    process_chunk: Callable[[list[pa.RecordBatch]], pa.RecordBatch], rows: int
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that applies ``process_chunk`` to chunks of about ``rows`` rows.

    The result is a closure, so executors do not need this package installed.
    """

    def map_batches(batches: Batches) -> Batches:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            if chunk and sum(map(len, chunk)) + len(batch) > rows:
                yield process_chunk(chunk)
                chunk = []
            chunk.append(batch)
        if chunk:
            yield process_chunk(chunk)

    return map_batches
