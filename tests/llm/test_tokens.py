"""Test token counts, SentencePiece IDs and byte-level IDs against the reference tokenizer libraries."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mastwatch.llm import plans
from mastwatch.llm.arrays import to_arrow_list
from mastwatch.llm.piece_codec import decode, encode, load_codec
from mastwatch.llm.token_counts import count_merges, count_tokens
from mastwatch.llm.token_ids import load_id_encoder
from mastwatch.llm.words import WordCache, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_doc_id,
    conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_dicts

TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 250_000), "z" * 20_000]
FRAGMENTS = st.sampled_from(
    [
        " ",
        " ",
        "the",
        "in",
        "s",
        "'s",
        "\n",
        "é",
        "梦",
        "🦩",
        "▁",
        "<|endoftext|>",
        "\xa0",
        "-",
    ]
)
BATCHES = st.lists(
    st.one_of(st.text(), st.lists(FRAGMENTS, max_size=40).map("".join)),
    min_size=1,
    max_size=6,
)


def test_merges_apply_by_rank_then_left_to_right():
    assert count_merges("abc", {"bc": 0, "ab": 1, "abc": 2}) == 2
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == count_merges("a", {"a": 0}) == 0


def test_edge_case_counts_and_ids_match_sentencepiece(spark, piece_path, piece_library):
    expected = piece_library.encode([text or "" for text in TEXTS])
    docs_df = make_documents_df(spark, TEXTS)
    assert column_by_doc_id(count_tokens(docs_df, piece_path), "n_tokens") == list(
        map(len, expected)
    )
    assert column_by_doc_id(encode(docs_df, piece_path), "ids") == expected


def test_round_trip_is_lossless_unless_text_contains_metaspace(spark, piece_path):
    encoded_df = encode(make_documents_df(spark, [*EDGE_CASE_TEXTS, "a▁b"]), piece_path)
    assert column_by_doc_id(decode(encoded_df, piece_path), "text") == [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "a b",
    ]
    assert column_by_doc_id(encoded_df, "lossless") == [True] * len(EDGE_CASE_TEXTS) + [
        False
    ]


def test_decode_handles_null_special_and_invalid_ids(spark, piece_path, piece_library):
    word_id = piece_library.piece_to_id("▁the")
    lead_byte_id = piece_library.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [lead_byte_id, lead_byte_id, word_id],
        [None],
        [-5, 10**6],
    ]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id bigint, ids array<int>"
    )
    expected = ["", "", "the the", *piece_library.decode([id_lists[3], [0], [0, 0]])]
    assert column_by_doc_id(decode(ids_df, piece_path), "text") == expected


@settings(deadline=None)
@given(texts=BATCHES)
def test_ids_match_reference_libraries_for_arbitrary_text(
    piece_path, piece_library, byte_path, byte_ids, texts
):
    assert load_codec(piece_path).encode(
        pa.array(texts)
    ).to_pylist() == piece_library.encode(texts)
    assert to_arrow_list(
        *load_id_encoder(byte_path).encode(pa.array(texts))
    ).to_pylist() == list(map(byte_ids, texts))


def test_normalizing_tokenizer_encodes_whole_texts():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        to_arrow_list(*load_id_encoder(path).encode(pa.array(texts))).to_pylist()
        == expected
    )


def test_full_cache_evicts_newer_words_and_returns_correct_values():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or [len(word) for word in words],
        capacity=4,
    )
    for length in range(2, 12):
        assert cache([b"a", b"b" * length]) == [1, length]
    cache([b"b" * 3])
    assert cache_misses.count(b"a") == 1 and cache_misses.count(b"b" * 3) == 2


@pytest.mark.parametrize("operator", [count_tokens, encode])
def test_handles_duplicate_rows_extra_columns_and_empty_input(
    spark, piece_path, operator
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["one two"] * 3, [7, 7, None])
    )
    rows = collect_dicts(
        operator(operator(docs_df, piece_path), piece_path).drop("doc_id")
    )
    assert rows == [rows[0]] * 3 and conflicting_columns_preserved(rows)
    assert operator(make_documents_df(spark, []), piece_path).collect() == []


def test_plans_match_sentencepiece_on_corpus(spark, small_corpus, piece_library):
    texts = [
        row["text"] or ""
        for row in sorted(stored(small_corpus), key=lambda row: row["doc_id"])
    ]
    expected = piece_library.encode(texts)
    counts_df = plans.document_token_counts(spark, small_corpus)
    assert (
        column_by_doc_id(plans.piece_encodings(spark, small_corpus), "ids") == expected
    )
    assert column_by_doc_id(counts_df, "n_tokens") == list(map(len, expected))
    assert column_by_doc_id(counts_df, "over_limit") == [
        len(ids) > 4096 for ids in expected
    ]
    assert column_by_doc_id(counts_df, "n_bytes") == [
        len(text.encode()) for text in texts
    ]
