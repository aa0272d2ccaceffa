"""Tag toxic spans with a linear-chain conditional random field (CRF) and score documents from its marginals."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from mastwatch.llm import crf
from mastwatch.llm.arrays import to_arrow_list, batch_by_size, row_sums, find_true_runs
from mastwatch.llm.corpus import (
    DOC_KEY,
    key_columns,
    select_keyed_texts,
    sanitized_text,
)
from mastwatch.llm.tasks import CHUNK_BYTES, with_computed_columns
from mastwatch.llm.word_features import WordChain, derive_tags
from mastwatch.sources.storage import ScratchSpace

# Documents scoring at or above this value are classified as toxic.
THRESHOLD = 0.7

# Marginals below this are excluded from sums; otherwise any sufficiently long text would score as toxic.
_MIN_NOTABLE_PROBABILITY = 0.02
_WORD_PENALTY, _DOCUMENT_PENALTY = 0.01, 0.1
# Bias of a model trained without toxic examples.
_NON_TOXIC_LOGIT = -20.0
_WORDS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hashed word features, their CRF weights, and document-level calibration coefficients."""

    vocabulary: np.ndarray
    weights: crf.Weights
    calibration: tuple[float, ...] = (_NON_TOXIC_LOGIT, 0.0, 0.0, 0.0)

    def marginals(self, chain: WordChain) -> np.ndarray:
        """Return the probability that each word is toxic, given its full text."""
        scores = self.weights.scores(
            _lookup_feature_indices(chain.features, self.vocabulary)
        )[chain.kinds]
        scores[chain.text_ends] = -np.inf
        chunk_starts = chain.offsets[
            [
                chunk.start
                for chunk in batch_by_size(np.diff(chain.offsets), _WORDS_PER_CHUNK)
            ]
        ]
        return np.hstack(
            [
                crf.forward_backward(part, self.weights.bond)[0]
                for part in np.split(scores, chunk_starts[1:])
            ]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 8000,
    sample_bytes: int = 12 * 2**20,
    min_precision: float = 0.55,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    The model is fitted on a pseudo-random sample of whole texts, capped by ``sample_documents`` and
    ``sample_bytes``, with a quarter of each reserved for toxic texts. Words are tagged by ``derive_tags`` using
    ``min_precision``. Null labels are ignored, and conflicting labels resolve to 1. Without toxic examples, the
    model classifies everything as non-toxic.
    """
    sample = _sample_labelled_texts(docs, labels, sample_documents, sample_bytes)
    texts = pa.concat_arrays([*sample["text"].chunks, pa.array([""])])
    sizes = pc.binary_length(texts).to_numpy()
    chain = WordChain.joined(
        [WordChain.of(texts[chunk]) for chunk in batch_by_size(sizes, CHUNK_BYTES)]
    )
    is_toxic = np.append(sample["toxic"].to_numpy(), False)
    return fit_tagger(chain, derive_tags(chain, is_toxic, min_precision), is_toxic)


def fit_tagger(chain: WordChain, tags: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Fit the CRF on boolean word-level ``tags``, either derived or manually annotated.

    The vocabulary covers the features of toxic words and of non-toxic words that share a feature with them. The
    boolean document-level ``labels`` are then used to calibrate the document score.
    """
    if not tags.any():
        return ToxicityModel(
            np.zeros(0, np.uint64), crf.Weights(np.zeros(0), _NON_TOXIC_LOGIT, 0.0)
        )
    has_toxic_feature = (
        _lookup_feature_indices(
            chain.features, np.unique(chain.features[:, chain.kinds[tags]])
        )
        >= 0
    ).any(axis=0)
    vocabulary = np.unique(chain.features[:, has_toxic_feature])
    # Words with no weighted features nearby are indistinguishable to the CRF, so only their count is needed.
    in_context = np.convolve(has_toxic_feature[chain.kinds], np.ones(3, bool))[1:-1]
    num_background = np.count_nonzero(~in_context & ~chain.text_ends)
    features = _lookup_feature_indices(
        chain.features[:, chain.kinds[in_context]], vocabulary
    )
    tagger = ToxicityModel(
        vocabulary,
        crf.fit(
            features,
            chain.text_ends[in_context],
            tags[in_context],
            num_background,
            _WORD_PENALTY,
        ),
    )
    return replace(
        tagger,
        calibration=_fit_logistic(
            _summarise_marginals(tagger.marginals(chain), chain.offsets), labels
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``toxicity`` (0 to 1) and ``toxic_spans`` (start, end), computed over the full ``text``.

    The score combines the probability that any word is toxic, the expected number of toxic words, and their density.
    A span is a run of words with marginals above 0.5, in code point offsets with an exclusive end. A text that is
    null or has no words gets the baseline score for no evidence. Rows are scored independently, so duplicate rows
    and other columns are preserved.
    """

    def score_chunk(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        chain = WordChain.of(texts)
        marginals = model.marginals(chain)
        run_starts, run_ends = find_true_runs(marginals > 0.5, chain.offsets)
        spans = pa.StructArray.from_arrays(
            [chain.starts[run_starts], chain.ends[run_ends - 1]], ["start", "end"]
        )
        return {
            "toxicity": _sigmoid(
                model.calibration @ _summarise_marginals(marginals, chain.offsets)
            ),
            "toxic_spans": to_arrow_list(
                spans, np.searchsorted(run_starts, chain.offsets)
            ),
        }

    return with_computed_columns(
        docs,
        sanitized_text(),
        score_chunk,
        "toxicity double, toxic_spans array<struct<start: int, end: int>>",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("toxicity") < threshold).select("row.*")


def _summarise_marginals(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a feature column per text: intercept, P(any toxic word), log1p(count) and log1p(count per 100 words)."""
    probs = np.where(
        marginals >= _MIN_NOTABLE_PROBABILITY, np.minimum(marginals, 1 - 1e-15), 0.0
    )
    toxic_count = row_sums(probs, offsets)
    word_count = np.maximum(np.diff(offsets), 100)
    any_toxic_prob = np.maximum(
        -np.expm1(row_sums(np.log1p(-probs), offsets)),
        np.maximum.reduceat(marginals, offsets[:-1]),
    )
    return np.array(
        [
            np.ones(len(toxic_count)),
            any_toxic_prob,
            np.log1p(toxic_count),
            np.log1p(100 * toxic_count / word_count),
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    penalties = np.append(0.0, np.full(len(features) - 1, _DOCUMENT_PENALTY))

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = weights @ features
        loss = (
            np.logaddexp(0, logits).sum()
            - logits[labels].sum()
            + penalties @ weights**2 / 2
        )
        return loss, features @ (_sigmoid(logits) - labels) + penalties * weights

    return tuple(crf.minimize_lbfgs(loss_and_gradient, np.zeros(len(features))))


def _lookup_feature_indices(features: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the vocabulary index of each feature, or -1 if it is missing."""
    return (
        pc.index_in(features.ravel(), pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
        .reshape(features.shape)
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Sample (text, toxic) rows within both limits. Rows are selected using their sizes to avoid shuffling text."""
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sizes = docs.select(
        "doc_id", *key_columns(), octet_length(sanitized_text()).alias("size")
    ).join(doc_labels, "doc_id")
    sampled_rows = []
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        sizes = scratch.stage(sizes.distinct())
        for is_toxic, fraction in ((True, 0.25), (False, 0.75)):
            remaining_bytes = max_bytes * fraction
            for row in (
                sizes.filter(col("toxic") == is_toxic)
                .orderBy(xxhash64(*DOC_KEY))
                .take(int(max_documents * fraction))
            ):
                if row["size"] <= remaining_bytes:
                    remaining_bytes -= row["size"]
                    sampled_rows.append(row.asDict())
    arrow_schema = pa.schema(
        {"doc": pa.int64(), "variant": pa.int32(), "toxic": pa.bool_()}
    )
    sampled_keys = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(sampled_rows, arrow_schema)
    )
    sample = (
        select_keyed_texts(docs)
        .join(broadcast(sampled_keys), list(DOC_KEY))
        .distinct()
        .toArrow()
    )
    return sample.sort_by([(column, "ascending") for column in DOC_KEY])
