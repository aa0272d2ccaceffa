"""Test CRF inference against brute force, and toxicity detection on held-out documents. The toxic words are made up."""

import math
import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mastwatch.llm import plans
from mastwatch.llm.crf import forward_backward
from mastwatch.llm.toxicity import drop_toxic, fit_tagger, fit_toxicity, score_toxicity
from mastwatch.llm.word_features import WordChain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_doc_id,
    conflicting_columns_preserved,
    make_documents_df,
    make_labels_table,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_dicts


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where every fifth text has two toxic words, and one has many near-duplicates with a rare benign word."""
    rng, texts = random.Random(0), [generate_text(seed, 40) for seed in range(400)]
    for doc_id in range(0, 400, 5):
        texts[
            doc_id
        ] += f" grumbo{rng.choice('aeiou')}{rng.choice('rst')} {generate_text(doc_id + 1000, 5)} zonk"
    texts += [f"{texts[0]} harmless copy{i}" for i in range(100)]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(500)
    ] + [(0, 0), (1, None), (None, 1), (999, 1)]
    return fit_toxicity(
        with_conflicting_columns(make_documents_df(spark, texts)),
        spark.createDataFrame(make_labels_table(labels)),
    )


@given(
    st.lists(st.one_of(st.floats(-12, 12), st.just(-math.inf)), min_size=1, max_size=9),
    st.floats(-6, 6),
)
def test_forward_backward_matches_brute_force(scores, transition_weight):
    tag_sequences = np.array(list(product([False, True], repeat=len(scores))))
    pair_counts = (tag_sequences[:, 1:] & tag_sequences[:, :-1]).sum(axis=1)
    weights = np.exp(
        np.where(tag_sequences, scores, 0).sum(axis=1) + transition_weight * pair_counts
    )
    marginals, mean_pair_count, log_partition = forward_backward(
        np.array(scores), transition_weight
    )
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert (mean_pair_count, log_partition) == pytest.approx(
        (weights @ pair_counts / weights.sum(), math.log(weights.sum()))
    )


def test_tagger_uses_neighbouring_words_as_context():
    chain = WordChain.of(pa.array(["you utter zonk there", "an utter joy there"] * 30))
    tags = np.tile([0, 1, 1, 0, 0, 0, 0, 0, 0, 0], 30).astype(bool)
    assert (
        (fit_tagger(chain, tags, np.tile([True, False], 30)).marginals(chain) > 0.5)
        == tags
    ).all()


def test_spans_locate_toxic_words_including_unseen_variants(spark, model):
    text = f"🦩 {generate_text(7000)} ZONK, Grumboish! {generate_text(7001)} zonk"
    (row,) = score_toxicity(make_documents_df(spark, [text]), model).collect()
    assert [text[start:end] for start, end in row.toxic_spans] == [
        "ZONK, Grumboish",
        "zonk",
    ] and row.toxicity > 0.99


def test_long_documents_cause_no_false_negatives_or_false_positives(spark, model):
    long_text = generate_text(8000, 300_000)
    scored_df = score_toxicity(
        make_documents_df(
            spark, [long_text, f"{long_text} zonk", long_text + " and zonk" * 5]
        ),
        model,
    )
    clean_score, single_word_score, toxic_score = column_by_doc_id(
        scored_df, "toxicity"
    )
    assert (
        clean_score < 0.1 < single_word_score
        and toxic_score > 0.9
        and list(map(len, column_by_doc_id(scored_df, "toxic_spans"))) == [0, 1, 5]
    )


def test_only_toxic_rows_are_dropped(spark, model):
    texts = [*EDGE_CASE_TEXTS, "harmless copy", "harmless copy", "zonk", "zonk"]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts))
    )
    filtered_df = drop_toxic(docs_df, model)
    rows = collect_dicts(filtered_df)
    assert sorted(str(row["text"]) for row in rows) == sorted(map(str, texts[:-2]))
    assert filtered_df.columns == docs_df.columns and conflicting_columns_preserved(
        rows
    )


@pytest.mark.parametrize(
    "texts, verdicts", [([], []), (["a", None], [(0, 0), (1, 1)]), (["a b"], [(0, 1)])]
)
def test_insufficient_training_data_drops_no_rows(spark, texts, verdicts):
    docs_df = make_documents_df(spark, texts)
    assert drop_toxic(
        docs_df,
        fit_toxicity(docs_df, spark.createDataFrame(make_labels_table(verdicts))),
    ).count() == len(texts)


def test_held_out_recall_and_false_positive_rate(spark, sample_archive):
    labels = {row["doc_id"]: row["toxic"] for row in stored(sample_archive, "labels")}
    rows = plans.toxicity_scores(spark, sample_archive).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    labelled_predictions = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([predicted for toxic, predicted in labelled_predictions if toxic]) > 0.7
    )
    assert (
        np.mean([predicted for toxic, predicted in labelled_predictions if not toxic])
        < 0.02
    )
