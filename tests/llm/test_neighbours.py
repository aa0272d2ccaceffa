"""Test Hilbert curve nearest-neighbour search against brute force."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from mastwatch.llm import plans
from mastwatch.llm.curves import hilbert_keys
from mastwatch.llm.neighbours import CurveSearchConfig, find_nearest_neighbours
from tests.llm.support import stored, with_conflicting_columns
from tests.support import collect_tuples


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(pa.float32()))}
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def recall(neighbours_df, vectors, query_stride, k):
    """Return mean recall@k, asserting that each neighbour list is complete, exactly scored and sorted."""
    neighbours_by_query = defaultdict(list)
    recalls = []
    for query_id, rank, vec_id, score in collect_tuples(neighbours_df):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    assert list(neighbours_by_query) == list(range(0, len(vectors), query_stride))
    vectors = np.array(vectors, np.float32).astype(np.float64)
    for query_id, neighbours in neighbours_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [
            i for i in np.argsort(-scores, kind="stable")[: k + 1] if i != query_id
        ][:k]
        ids = [vec_id for _, vec_id in neighbours]
        assert neighbours == sorted(neighbours) and len(set(ids) - {query_id}) == k
        assert [-score for score, _ in neighbours] == pytest.approx(
            scores[ids], abs=1e-12
        )
        recalls.append(len(set(ids) & set(expected_ids)) / k)
    return np.mean(recalls)


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes))).T
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0) == 1).all()


def test_clustered_vectors_are_found_within_a_few_windows(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 32))[
        rng.integers(200, size=8000)
    ] + 0.1 * rng.normal(size=(8000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = make_embeddings_df(spark, vectors)
    result = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 10 = 0"),
        10,
        CurveSearchConfig(window_rows=50),
    )
    assert recall(result.rows, vectors, 10, 10) >= 0.9 and result.sample_recall >= 0.96
    assert result.reach <= 2 and result.windows == 160


def test_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 12)) * rng.uniform(0.2, 3, size=(3000, 1))
    vectors[::3] = 2 * np.ones(12)
    embeddings_df = make_embeddings_df(spark, vectors)
    assert (
        recall(
            find_nearest_neighbours(
                embeddings_df, embeddings_df.filter("vec_id % 5 = 0"), 8
            ).rows,
            vectors,
            5,
            8,
        )
        >= 0.9
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    vectors = [[1, 0], [2, 5], [2], [2], [-1, 0], [9, 9], *invalid_vectors]
    embeddings_df = make_embeddings_df(
        spark, vectors, [0, 3, 2, 2, 1, None, *range(10, 16)]
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    ).rows
    assert collect_tuples(neighbours_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("vectors", [[], [[0.0]], [[1.0]]])
def test_returns_empty_result_without_candidates(spark, vectors):
    neighbours_df = find_nearest_neighbours(
        make_embeddings_df(spark, vectors), make_embeddings_df(spark, vectors), 3
    ).rows
    assert neighbours_df.collect() == [] and neighbours_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_recall_on_sample_corpus(spark, sample_archive):
    rows = sorted(stored(sample_archive, "embeddings"), key=lambda row: row["vec_id"])
    assert (
        recall(
            plans.embedding_neighbours(spark, sample_archive),
            [row["embedding"] for row in rows],
            20,
            20,
        )
        >= 0.9
    )
