"""Test suffix sorting and substring deduplication against brute-force reference implementations."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastwatch.llm import plans, repeats
from mastwatch.llm.anchors import find_segments
from mastwatch.llm.repeats import find_repeats, remove_repeats
from mastwatch.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    brute_force_repeats,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples

BLOCKS = st.sampled_from(
    [b"\0", b"a", b"b", b"\xff", b" ", b"\0" * 70, b"a" * 90, b"ab" * 50, b"abc" * 45]
)
REPETITIVE_BYTES = st.lists(BLOCKS, min_size=1, max_size=12).map(b"".join)


def collect_repeats(docs_df, **options):
    return [
        (row["repeats"], row["kept"])
        for row in collect_dicts(find_repeats(docs_df, **options).orderBy("doc_id"))
    ]


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.one_of(REPETITIVE_BYTES, st.binary(min_size=1)), st.sampled_from([7, 64, 4096])
)
def test_buckets_respect_size_limit_and_form_suffix_array(text, max_bucket_size):
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
            np.arange(len(text)), max_bucket_size
        )
    )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    assert max(map(len, buckets)) <= max_bucket_size


@pytest.mark.parametrize("gram", [8, 13, 30])
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(gram):
    texts = [
        b"",
        b"short",
        b"x" * 500,
        *(generate_text(seed % 3, 2500)[seed:].encode() for seed in range(6)),
    ]
    anchors_by_window = defaultdict(set)
    positions = []
    for text_index, start, size, anchor, _ in zip(
        *find_segments(pa.array(texts), 30, gram)
    ):
        for offset in range(start, start + size - 29):
            anchors_by_window[texts[text_index][offset : offset + 30]].add(anchor)
            positions.append((text_index, offset))
    assert positions == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 29)
    ]
    assert max(map(len, anchors_by_window.values())) == 1


def test_find_repeats_matches_brute_force(spark):
    passage = generate_text(1, 200).replace("é", "e")
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        f"<{passage[300:500]}>",
        f"[{passage[300:500]}]",
        f"{passage[600:850]}|{generate_text(2)}/{passage[600:850]}",
        passage[900:1050],
        passage[1050:1200],
        passage[900:1200],
        "q" * 200,
        "r" * 201,
        "-" * 150_000,
        generate_text(3, 60_000) + generate_text(4, 50),
        generate_text(4, 50) + "é" * 90,
    ]
    assert collect_repeats(make_documents_df(spark, texts)) == brute_force_repeats(
        texts, 200
    )


def test_skewed_anchors_are_split_into_bounded_groups(spark, monkeypatch):
    rng = random.Random(0)
    passage = generate_text(0, 30)
    max_group_sizes = []
    original_sort = repeats._sorted_out
    texts = [
        generate_text(n, 9)
        + passage[rng.randrange(3) :]
        + generate_text(n % 150 + 1000, 9)
        for n in range(1, 300)
    ]

    def sort_spy(segments, window):
        max_group_sizes.append(
            max(
                count for _, count in collect_tuples(segments.groupBy("anchor").count())
            )
        )
        return original_sort(segments, window)

    monkeypatch.setattr(repeats, "_sorted_out", sort_spy)
    assert collect_repeats(
        make_documents_df(spark, texts), window=48, crowd=8
    ) == brute_force_repeats(texts, 48)
    assert max_group_sizes[0] <= 8


def test_remove_repeats_respects_character_boundaries_and_preserves_clean_rows(spark):
    passage = generate_text(1, 60)
    texts = [
        f"one ä{passage}ö two",
        f"three Ĥ{passage}ü four",
        None,
        "",
        generate_text(2),
        generate_text(3),
        generate_text(3),
        generate_text(5),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, [0, 1, 2, 3, None, 5, 5, 5])
    )
    cleaned_df = remove_repeats(docs_df)
    expected = [
        (None, generate_text(2)),
        (0, "one  two"),
        (1, "three  four"),
        (2, None),
        (3, ""),
        (5, generate_text(5)),
    ]
    assert collect_tuples(cleaned_df, "doc_id", "text") == expected
    assert cleaned_df.columns == docs_df.columns and conflicting_columns_preserved(
        collect_dicts(cleaned_df)
    )


def test_empty_input_has_no_repeats(spark):
    assert collect_repeats(make_documents_df(spark, [])) == []


def test_repeated_passages_report_matches_brute_force(spark, small_corpus):
    rows = sorted(stored(small_corpus), key=lambda row: row["doc_id"])
    expected = []
    for row, (spans, retained_bytes) in zip(
        rows, brute_force_repeats([row["text"] for row in rows], 200)
    ):
        n_bytes = len((row["text"] or "").encode())
        expected.append(
            (
                row["doc_id"],
                n_bytes,
                n_bytes - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert collect_tuples(plans.repeated_passages(spark, small_corpus)) == expected
