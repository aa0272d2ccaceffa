"""Approximate maximum inner product search along shifted Hilbert curves.

Rows and queries are range-partitioned and sorted together by their keys on several curves, and each ordering is
split into *windows* of equal row count. A query is scored against its own window and those within the search
radius (``reach``) on either side, and its shortlists from all curves are merged. Duplicate vectors simply span
multiple windows.

The distance between neighbours along a curve depends on the data, so the search radius is calibrated: it is the
smallest radius at which a sample of the queries meets the target recall against brute-force ground truth.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from mastwatch.functions.values import floor_div
from mastwatch.llm.curves import Curves
from mastwatch.llm.ranking import (
    SHORTLIST_SCHEMA,
    as_matrix,
    top_k_in_block,
    merge_shortlists,
)
from mastwatch.llm.tasks import Batches, map_batches
from mastwatch.operators.columns import create_empty_df
from mastwatch.sources.storage import ScratchSpace, stage

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_QUERIES_PER_BLOCK = 256
_ROWS_PER_BLOCK = 4096


@dataclass(frozen=True)
class CurveSearchConfig:
    """``sample_rows`` caps the rows used to fit the curves; ``sample_queries`` caps the queries used for calibration."""

    curves: int = 4
    window_rows: int = 1024
    recall: float = 0.96
    sample_rows: int = 4096
    sample_queries: int = 256
    seed: int = 0


@dataclass(frozen=True)
class NeighbourSearchResult:
    """Result rows (query_id, rank, vec_id, score), the search radius (``reach``) and its recall on the query sample."""

    rows: DataFrame
    windows: int
    reach: int
    sample_recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> NeighbourSearchResult:
    """Find the approximate top ``k`` rows by inner product for each query. Both inputs have (vec_id, embedding).

    A query never matches its own id. Scores are exact in double precision, ties resolve to the smaller id, and all
    candidates are returned if there are fewer than ``k``. A row or query is skipped if its id is null or its vector
    is null, zero or has non-finite values. Shorter vectors are zero-padded, duplicate ids count once with their
    best score, and other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    num_rows, max_norm, dim = rows.agg(
        count("*"), sqrt(F.max(squared_norm)), F.max(size("vector"))
    ).first()
    query_sample = _collect_sample(queries, config.sample_queries) if num_rows else None
    if not query_sample:
        return NeighbourSearchResult(
            create_empty_df(spark, StructType.fromDDL(_RESULT_SCHEMA)), 0, 0, 1.0
        )

    dim = max(dim, queries.agg(F.max(size("vector"))).first()[0])
    training_sample = as_matrix(
        _collect_sample(rows, config.sample_rows)["vector"], dim
    )
    curves = Curves.fit(training_sample, max_norm, config.curves, config.seed)
    window_rows = max(k + 1, min(config.window_rows, num_rows // 32))
    num_windows = math.ceil(num_rows / window_rows)
    with ScratchSpace(spark, "neighbours") as scratch:
        index = _assign_windows(
            stage(_sort_along_curves(rows, queries, curves, dim)),
            window_rows,
            num_windows,
        )
        search_radius, recall = _calibrate_search_radius(
            index,
            scratch.stage(_search_brute_force(rows, query_sample, dim, k)),
            config.recall,
        )
    return NeighbourSearchResult(
        _search_index(index, search_radius, dim, k), num_windows, search_radius, recall
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint").alias("id"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _collect_sample(rows: DataFrame, limit: int) -> pa.RecordBatch | None:
    sample = rows.orderBy(xxhash64("id")).limit(limit).toArrow()
    return sample.combine_chunks().to_batches()[0] if len(sample) else None


def _sort_along_curves(
    rows: DataFrame, queries: DataFrame, curves: Curves, dim: int
) -> DataFrame:
    """Emit each row and query once per curve, with its partition (``part``) and the row and query offsets within it."""

    def add_curve_keys(batches: Batches) -> Batches:
        for batch in batches:
            keys = curves.keys(
                as_matrix(batch["vector"], dim),
                batch["is_query"].to_numpy(zero_copy_only=False),
            )
            for curve, curve_keys in enumerate(keys):
                yield batch.append_column(
                    "curve", np.full(len(batch), curve)
                ).append_column("key", curve_keys)

    def add_partition_offsets(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        rows_seen = 0
        queries_seen = 0
        for batch in batches:
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            batch = batch.append_column("part", np.full(len(batch), partition_id))
            batch = batch.append_column(
                "rows_before", rows_seen + np.cumsum(~is_query) - ~is_query
            )
            yield batch.append_column(
                "queries_before", queries_seen + np.cumsum(is_query) - is_query
            )
            rows_seen = rows_seen + (~is_query).sum()
            queries_seen = queries_seen + is_query.sum()

    points = rows.withColumn("is_query", lit(False)).union(
        queries.withColumn("is_query", lit(True))
    )
    schema = f"id bigint, vector {dict(points.dtypes)['vector']}, is_query boolean, curve bigint, key bigint"
    # Sort a query before the rows with the same key, placing it next to the smallest ids, which win ties.
    sort_keys = ("curve", "key", desc("is_query"), "id")
    sorted_df = (
        map_batches(points, add_curve_keys, schema)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return map_batches(
        sorted_df,
        add_partition_offsets,
        f"{schema}, part bigint, rows_before bigint, queries_before bigint",
    )


def _assign_windows(
    sorted_df: DataFrame, window_rows: int, num_windows: int
) -> DataFrame:
    """Add the ``window`` column. The broadcast table of global offsets has one row per curve and partition."""
    row_count = count_if(~col("is_query"))
    first_offset = F.min("rows_before")
    partition_stats = sorted_df.groupBy("curve", "part").agg(
        row_count.alias("rows"), first_offset.alias("first")
    )
    running_total = F.sum("rows").over(Window.partitionBy("curve").orderBy("part"))
    global_offsets = partition_stats.select(
        "curve", "part", (running_total - col("rows") - col("first")).alias("origin")
    )
    window = least(
        floor_div(col("origin") + col("rows_before"), window_rows), lit(num_windows - 1)
    )
    return sorted_df.join(broadcast(global_offsets), ["curve", "part"]).withColumn(
        "window", window
    )


def _search_brute_force(
    rows: DataFrame, query_sample: pa.RecordBatch, dim: int, k: int
) -> DataFrame:
    """Find the exact neighbours of a bounded query sample by sending it to every block of rows."""

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BLOCK):
                yield top_k_in_block(
                    query_sample, batch[start : start + _ROWS_PER_BLOCK], dim, k
                )

    return merge_shortlists(map_batches(rows, score_batches, SHORTLIST_SCHEMA), k)


def _calibrate_search_radius(
    index: DataFrame, ground_truth: DataFrame, target_recall: float
) -> tuple[int, float]:
    """Return the smallest radius (at least 1) at which the curves together meet the target recall, and the recall achieved."""
    positions = index.select("id", "curve", "window", "is_query")
    query_windows = (
        positions.filter("is_query").drop("is_query").toDF("query_id", "curve", "home")
    )
    vector_windows = (
        positions.filter("NOT is_query")
        .drop("is_query")
        .toDF("vec_id", "curve", "window")
    )
    pairs = vector_windows.join(broadcast(ground_truth), "vec_id").join(
        query_windows, ["query_id", "curve"]
    )
    distances_df = pairs.groupBy("query_id", "vec_id").agg(
        F.min(F.abs(col("window") - col("home"))).alias("stray")
    )
    distances = np.sort(distances_df.toArrow()["stray"].to_numpy())
    if not len(distances):
        return 1, 1.0
    search_radius = max(
        1, int(distances[math.ceil(target_recall * len(distances)) - 1])
    )
    return search_radius, float(np.mean(distances <= search_radius))


def _search_index(index: DataFrame, search_radius: int, dim: int, k: int) -> DataFrame:
    """Score query blocks against the windows within the search radius. Both are bounded in size to avoid task skew."""
    block = collect_list(struct("id", "vector"))
    vector_blocks = (
        index.filter("NOT is_query").groupBy("curve", "window").agg(block.alias("rows"))
    )
    block_id = floor_div(col("queries_before"), _QUERIES_PER_BLOCK)
    query_blocks = (
        index.filter("is_query")
        .groupBy("curve", "window", "part", block_id)
        .agg(block.alias("queries"))
    )
    probes = query_blocks.withColumn(
        "window",
        explode(sequence(col("window") - search_radius, col("window") + search_radius)),
    )

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            for pair in zip(batch["queries"], batch["rows"]):
                yield top_k_in_block(
                    *(pa.RecordBatch.from_struct_array(side.values) for side in pair),
                    dim,
                    k,
                )

    pairs = probes.join(vector_blocks, ["curve", "window"]).select("queries", "rows")
    return merge_shortlists(map_batches(pairs, score_batches, SHORTLIST_SCHEMA), k)
