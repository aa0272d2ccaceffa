"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastwatch.llm import near_duplicates, plans
from mastwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from mastwatch.llm.shingles import compute_shingle_sets
from mastwatch.llm.signatures import compute_signatures
from mastwatch.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_doc_id,
    conflicting_columns_preserved,
    make_documents_df,
    brute_force_groups,
    generate_text,
    shingles,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_dicts, collect_tuples

FRAGMENTS = st.sampled_from(
    ["a", "A", "b", "É", "é", " ", " ", "\n", "\x0b", "\xa0", "\0", "longerthan8bytes"]
)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"w{rng.randrange(40)}"] * rng.randint(0, 1)
    return " ".join(words)


@given(
    st.lists(st.lists(FRAGMENTS).map("".join), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    hashes, offsets = compute_shingle_sets(pa.array(texts), shingle_size)
    hash_sets = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, shingle_sets))
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 300),
    st.sampled_from([30, 50, 80, 90, 100]),
    st.booleans(),
)
def test_sets_at_threshold_share_signature_within_overlap_bound(
    seed, union_size, threshold_percent, differing_tokens_first
):
    rng = np.random.default_rng(seed)
    tokens = rng.integers(-(2**63), 2**63, union_size)
    frequencies = np.sort(rng.integers(seed % 9, 10, union_size))
    intersection_size = -(-union_size * threshold_percent // 100)
    differing_indices = (
        np.arange(union_size) if differing_tokens_first else rng.permutation(union_size)
    )[: union_size - intersection_size]
    signature_sets = []
    for missing_indices in np.split(
        rng.permutation(differing_indices), [rng.integers(len(differing_indices) + 1)]
    ):
        indices = np.delete(np.arange(union_size), missing_indices)
        signatures, max_overlaps = compute_signatures(
            tokens[indices],
            frequencies[indices],
            len(indices),
            threshold_percent,
            (3, 6),
        )
        signature_sets.append(set(signatures[max_overlaps >= intersection_size]))
    assert signature_sets[0] & signature_sets[1]


def test_signature_count_is_linear_in_set_size():
    tokens = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
    assert len(
        compute_signatures(
            tokens, np.full(len(tokens), 10**6), len(tokens), 80, (32, 1024)
        )[0]
    ) < 3 * len(tokens)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(3, 90, (2, 12)),
        SimilarityConfig(1, 50, (1, 4)),
    ],
)
def test_groups_match_brute_force(spark, similarity):
    rng = random.Random(1)
    edit_chain = [generate_text(50, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    variants = [
        apply_random_edits(
            generate_text(n % 6, 20 + 40 * (n % 6)), rng.randrange(7), rng
        )
        for n in range(200)
    ]
    long_text = generate_text(51, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  TWO",
        "one\ttwo",
        *variants,
        *edit_chain[::-1],
        long_text,
        apply_random_edits(long_text, 99, rng),
    ]
    grouped_df = group_near_duplicates(make_documents_df(spark, texts), similarity)
    assert column_by_doc_id(grouped_df, "component_id") == brute_force_groups(
        texts, similarity.words, similarity.percent
    )
    assert column_by_doc_id(grouped_df, "n_shingles") == [
        len(shingles(text, similarity.words)) for text in texts
    ]


@pytest.mark.parametrize("edits", [1, 3], ids=["all linked", "just too far apart"])
def test_large_cluster_of_similar_texts_avoids_quadratic_comparisons(
    spark, monkeypatch, edits
):
    rng = random.Random(0)
    words = generate_text(0, 150).split()
    pair_counts = []
    original_verify = near_duplicates._verified
    replacements_per_doc = [
        dict.fromkeys(rng.sample(range(150), edits), f"edit{n}") for n in range(700)
    ]
    texts = [
        " ".join(replacements.get(i, word) for i, word in enumerate(words))
        for replacements in replacements_per_doc
    ]

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    assert column_by_doc_id(
        group_near_duplicates(make_documents_df(spark, texts)), "component_id"
    ) == brute_force_groups(texts, 5, 80)
    assert sum(pair_counts) < 20 * len(texts)


def test_deduplication_keeps_one_row_per_group(spark):
    texts = [
        generate_text(1),
        generate_text(1),
        generate_text(2),
        generate_text(3),
        generate_text(3) + " more",
        generate_text(4),
        None,
        "",
        " ",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [5, 5, 5, 9, 8, None, 1, 2, 3])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (5,),
        (5,),
        (8,),
    ]
    assert deduplicated_df.columns == docs.columns and conflicting_columns_preserved(
        collect_dicts(deduplicated_df)
    )


def test_component_id_prefers_non_null_doc_id(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [generate_text(1), generate_text(1), generate_text(2)],
            [None, 4, None],
        )
    )
    assert collect_tuples(group_near_duplicates(docs), "doc_id", "component_id") == [
        (None, None),
        (None, 4),
        (4, 4),
    ]


def test_empty_input_has_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_corpus_groups_match_reference_sql(spark, sample_archive):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_archive}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_table(
        plans.near_duplicate_groups(spark, sample_archive).toArrow(), expected
    )
