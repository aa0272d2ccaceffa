"""Test cross-parsing against brute-force search, and language identification accuracy on held-out documents."""

import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from mastwatch.llm import plans
from mastwatch.llm.automata import PhraseParser
from mastwatch.llm.languages import fit_languages, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_doc_id,
    conflicting_columns_preserved,
    make_documents_df,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples

TRAINING_TEXTS = {
    "en": "The weather is fine today, and the children are playing with their friends in the garden.",
    "de": "Das Wetter ist heute schön, und die Kinder spielen mit ihren Freunden in dem Garten.",
    "ru": "Сегодня хорошая погода, и дети играют со своими друзьями в саду.",
    "zh": "今天天气很好，孩子们和朋友在花园里玩。",
}


def brute_force_phrase_count(text, sample):
    count = 0
    while text:
        match_length = max(
            size for size in range(len(text) + 1) if text[:size] in sample
        )
        text, count = text[max(match_length, 1) :], count + 1
    return count


def fit_small_model(spark):
    texts = [*TRAINING_TEXTS.values(), None, "123", "unlabelled"]
    langs = [*TRAINING_TEXTS, "xx", "yy", None]
    return fit_languages(
        with_conflicting_columns(make_documents_df(spark, texts, langs=langs))
    )


@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1, max_size=4),
)
def test_phrase_counts_match_brute_force(sample, texts):
    byte_matrix = np.array(
        [list(text.encode().ljust(40, b"\0")) for text in texts], np.uint8
    ).T
    phrase_counts = PhraseParser(sample.encode()).count_phrases(byte_matrix)
    assert phrase_counts.tolist() == [
        brute_force_phrase_count(text, sample) for text in texts
    ]


def test_identifies_language_from_full_text_in_any_script(spark):
    texts = [
        "THE CHILDREN ARE FINE",
        "die Kinder spielen heute",
        "дети в саду",
        "朋友很好",
    ]
    texts.append(TRAINING_TEXTS["en"] * 3_000 + TRAINING_TEXTS["de"] * 30_000)
    predictions_df = identify_languages(
        make_documents_df(spark, texts), fit_small_model(spark)
    )
    assert column_by_doc_id(predictions_df, "lang_pred") == [
        "en",
        "de",
        "ru",
        "zh",
        "de",
    ]


def test_texts_without_letters_are_undetermined(spark):
    model = fit_small_model(spark)
    texts = [*EDGE_CASE_TEXTS, "12 + 3", "́"]
    rows = collect_dicts(
        identify_languages(
            with_conflicting_columns(make_documents_df(spark, texts * 2, [None] * 30)),
            model,
        )
    )
    assert (
        model.languages == ("de", "en", "ru", "zh")
        and len(rows) == 30
        and conflicting_columns_preserved(rows, "score")
    )
    for row in rows:
        assert (
            (row["lang_pred"] != "und")
            == any(map(str.isalpha, row["text"] or ""))
            == (0 < row["score"] <= 1)
        )


def test_ties_are_broken_alphabetically(spark):
    docs = make_documents_df(spark, ["same text"] * 2, langs=["b", "a"])
    assert (
        collect_tuples(
            identify_languages(docs, fit_languages(docs)), "lang_pred", "score"
        )
        == [("a", 0.5)] * 2
    )


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = fit_languages(make_documents_df(spark, []))
    assert column_by_doc_id(
        identify_languages(make_documents_df(spark, ["words"]), model), "lang_pred"
    ) == ["und"]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_accuracy_on_held_out_documents(spark, sample_archive):
    expected_langs = {row["doc_id"]: row["lang"] for row in stored(sample_archive)}
    rows = plans.document_languages(spark, sample_archive).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert len(rows) == len(expected_langs)
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.95
    )
