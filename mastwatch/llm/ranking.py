"""Score blocks of vectors by inner product and merge each query's top-k results across blocks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode

from mastwatch.llm.arrays import (
    to_arrow_list,
    from_arrow_list,
    concat_ranges,
    lengths_to_row_indices,
    run_offsets,
    run_start_mask,
)
from mastwatch.llm.tasks import Batches, map_batches

SHORTLIST_SCHEMA = "query_id bigint, vec_id array<bigint>, score array<double>"


class ScoredPairs(NamedTuple):
    """Scored (query, candidate) pairs, stored as parallel arrays."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    @classmethod
    def of(cls, shortlists: pa.RecordBatch) -> ScoredPairs:
        vec_ids, offsets = from_arrow_list(shortlists["vec_id"])
        query_ids = np.repeat(shortlists["query_id"].to_numpy(), np.diff(offsets))
        return cls(query_ids, vec_ids, from_arrow_list(shortlists["score"])[0])

    def shortlists(self, k: int) -> pa.RecordBatch:
        """Return each query's top ``k`` distinct candidates by descending score, breaking ties by smaller id."""
        order = np.lexsort((-self.score, self.vec_id, self.query_id))
        order = order[run_start_mask(self.query_id[order], self.vec_id[order])]
        order = order[np.lexsort((-self.score[order], self.query_id[order]))]
        order = order[
            concat_ranges(0, np.diff(run_offsets(run_start_mask(self.query_id[order]))))
            < k
        ]
        query_ids, vec_ids, scores = (column[order] for column in self)
        offsets = run_offsets(run_start_mask(query_ids))
        return pa.record_batch(
            [
                query_ids[offsets[:-1]],
                to_arrow_list(vec_ids, offsets),
                to_arrow_list(scores, offsets),
            ],
            self._fields,
        )


def as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert Arrow lists to rows of a float64 matrix, zero-padding those shorter than ``dim``."""
    values, offsets = from_arrow_list(vectors)
    if len(values) == len(vectors) * dim:
        return values.reshape(-1, dim).astype(np.float64)
    matrix = np.zeros((len(vectors), dim))
    lengths = np.diff(offsets)
    matrix[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix


def top_k_in_block(
    queries: pa.RecordBatch, block: pa.RecordBatch, dim: int, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` vectors in ``block`` for each query (id, vector), excluding the query's own id.

    A matrix product selects the candidates. They are rescored by sequential summation, whose rounding does not
    depend on the block, so identical vectors get exactly the same score.
    """
    query_ids = queries["id"].to_numpy()
    vec_ids = block["id"].to_numpy()
    query_matrix = as_matrix(queries["vector"], dim)
    block_matrix = as_matrix(block["vector"], dim)
    not_self = query_ids[:, None] != vec_ids
    with np.errstate(over="ignore", invalid="ignore"):
        approx = np.where(not_self, query_matrix @ block_matrix.T, -np.inf)
        kth = max(len(block_matrix) - k, 0)
        tolerance = (
            1e-15 * dim * np.abs(query_matrix).sum(axis=1) * np.abs(block_matrix).max()
        )
        query_idx, vec_idx = np.nonzero(
            not_self
            & ~(approx < (np.partition(approx, kth)[:, kth] - tolerance)[:, None])
        )
        scores = np.zeros(len(query_idx))
        for query_column, block_column in zip(
            query_matrix.T.copy(), block_matrix.T.copy()
        ):
            scores += query_column[query_idx] * block_column[vec_idx]
    return ScoredPairs(query_ids[query_idx], vec_ids[vec_idx], scores).shortlists(k)


def merge_shortlists(shortlists: DataFrame, k: int) -> DataFrame:
    """Incrementally merge each query's shortlists into its top ``k`` rows (query_id, rank, vec_id, score)."""

    def merge_partition(batches: Batches) -> Batches:
        pending: list[ScoredPairs] = []
        for batch in batches:
            merged = ScoredPairs(
                *map(np.concatenate, zip(*pending, ScoredPairs.of(batch)))
            ).shortlists(k)
            yield merged[:-1]
            pending = [ScoredPairs.of(merged[-1:])]
        yield from (pairs.shortlists(k) for pairs in pending)

    top_k = map_batches(
        shortlists.repartition("query_id").sortWithinPartitions("query_id"),
        merge_partition,
        SHORTLIST_SCHEMA,
    )
    exploded = top_k.select("query_id", posexplode(arrays_zip("vec_id", "score")))
    return exploded.select(
        "query_id", (col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )
