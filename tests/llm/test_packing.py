"""Test sequence packing: each token is in exactly one chunk, sequences have no gaps, and padding stays low."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from mastwatch.llm import plans
from mastwatch.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    tokenize_and_chunk,
    pack_chunks,
    plan_sequences,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_dicts


def total(pattern):
    return sum(length * count for length, count in pattern.items())


def sequence_lengths(chunks):
    """Return each sequence's token count, asserting that sequence IDs and chunk offsets are contiguous from 0."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        sequences[chunk["sequence_id"]].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        assert [chunk["offset"] for chunk in sequence_chunks] == [
            0,
            *accumulate(chunk["length"] for chunk in sequence_chunks[:-1]),
        ]
    return [
        sum(chunk["length"] for chunk in sequence_chunks)
        for sequence_chunks in sequences.values()
    ]


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_solution_is_optimal(available, capacity):
    count_combinations = product(*(range(count + 1) for count in available.values()))
    best_total = max(
        subset_total
        for counts in count_combinations
        if (subset_total := total(dict(zip(available, counts)))) <= capacity
    )
    solution = solve_subset_sum(available, capacity)
    assert total(solution) == best_total and solution <= Counter(available)


def test_plan_uses_fewer_sequences_than_first_fit():
    assert (
        sum(repeats for _, repeats in plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == 2
    )


def test_plan_for_huge_histogram_is_compact_and_complete():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**10 // length) for length in range(1, 2049)}
    plan = list(plan_sequences(histogram, 2048))
    packed_counts = Counter()
    for pattern, repeats in plan:
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert (
        packed_counts == histogram
        and len(plan) < 10_000
        and all(total(pattern) <= 2048 for pattern, _ in plan)
    )
    assert total(histogram) / (2048 * sum(repeats for _, repeats in plan)) > 0.999


def test_documents_round_trip_through_packed_sequences(spark, byte_path, byte_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed * 7) for seed in range(30)),
        generate_text(99, 20_000),
    ]
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(make_documents_df(spark, texts)),
        byte_path,
        1,
        capacity=96,
    )
    chunks_by_doc = defaultdict(dict)
    for sequence in collect_dicts(
        assemble_sequences(pack_chunks(chunks_df, 96), pad_id=7, capacity=96)
    ):
        token_ids, offset = np.frombuffer(sequence["ids"], "<u4").tolist(), 0
        for chunk in sequence["pieces"]:
            assert chunk["offset"] == offset
            chunks_by_doc[chunk["doc_id"]][chunk["start"]] = token_ids[
                offset : (offset := offset + chunk["length"])
            ]
        assert (
            token_ids[offset:]
            == ([] if offset.bit_count() == 1 else [7] * (96 - offset))
            and offset == sequence["n_tokens"]
        )
    for doc_id, text in enumerate(texts):
        assert [
            token_id
            for _, token_ids in sorted(chunks_by_doc[doc_id].items())
            for token_id in token_ids
        ] == [*byte_ids(text), 1]


def test_skewed_chunk_length_is_ranked_in_shards(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "if(id % 3 > 0, 7, id % 63 + 1) AS length"
    )
    packed_chunks = collect_dicts(
        pack_chunks(chunks_df.withColumn("rank", lit("mine")), 64)
    )
    assert max(sequence_lengths(packed_chunks)) == 64 and {
        chunk["rank"] for chunk in packed_chunks
    } == {"mine"}
    assert sorted(chunk["doc_id"] for chunk in packed_chunks) == list(range(3000))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, byte_path):
    packed_chunks = collect_dicts(
        pack_chunks(
            tokenize_and_chunk(
                make_documents_df(spark, ["one two"] * 3, [7, 7, None]), byte_path, 1
            )
        )
    )
    assert Counter(chunk["doc_id"] for chunk in packed_chunks) == {
        7: 2,
        None: 1,
    } and sequence_lengths(packed_chunks) == [9]
    assert (
        pack_chunks(
            tokenize_and_chunk(make_documents_df(spark, []), byte_path, 1)
        ).collect()
        == []
    )


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_chunks(
            spark.range(1).selectExpr("id AS doc_id", "0L AS start", "9L AS length"), 8
        )


def test_packing_layout_on_small_corpus(spark, small_corpus, byte_ids):
    chunks = collect_dicts(plans.packing_layout(spark, small_corpus))
    token_ids_by_doc = {
        row["doc_id"]: np.array([*byte_ids(row["text"]), 1], "<u4")
        for row in stored(small_corpus)
    }
    for chunk in chunks:
        token_ids = token_ids_by_doc[chunk["doc_id"]]
        assert chunk["doc_tokens"] == len(token_ids)
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids[chunk["start"] :][: chunk["length"]]
        )
    lengths = sequence_lengths(chunks)
    assert (
        sum(lengths)
        == sum(map(len, token_ids_by_doc.values()))
        > 0.98 * 2048 * len(lengths)
        and max(lengths) == 2048
    )
