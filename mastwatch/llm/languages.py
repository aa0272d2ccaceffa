"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a language's sample. Cross entropy is estimated as the
phrase count times the bits needed to encode a phrase, per byte of text. The lowest-entropy language is predicted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    length,
    lit,
    substring,
    xxhash64,
)

from mastwatch.functions.values import map_values
from mastwatch.llm.arrays import lengths_to_offsets, row_sums
from mastwatch.llm.automata import PADDING, PhraseParser
from mastwatch.llm.characters import SPACE, to_code_points, fold_code_points
from mastwatch.llm.corpus import sanitized_text
from mastwatch.llm.tasks import CHUNK_BYTES, with_computed_columns
from mastwatch.operators.keyed import top_per_key

UNDETERMINED = "und"

# Texts are split into lanes of this many bytes for vectorized parsing. Each lane starts a new phrase in every language.
_LANE_BYTES = 256
# Maximum number of characters that one document contributes to a sample.
_EXCERPT_CHARACTERS = 4096
_MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """The languages in alphabetical order, and a sample of normalized text for each."""

    languages: tuple[str, ...]
    samples: tuple[bytes, ...]


def fit_languages(
    docs: DataFrame,
    sample_documents: int = 256,
    sample_bytes: int = 2**16,
    total_bytes: int = 2**20,
) -> LanguageModel:
    """Fit a model on the rows that have a non-null ``lang`` and a ``text`` containing letters.

    Up to ``sample_documents`` rows per language are sampled by text hash, and ``sample_bytes`` is split between
    them as evenly as their lengths allow.
    The automata use a few hundred times the memory of their samples, so the combined size is capped at ``total_bytes``.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).filter("lang IS NOT NULL")
    excerpt_start = greatest(
        lit(1), ((length("text") - _EXCERPT_CHARACTERS) / 2).cast("int")
    )
    excerpts = labelled_df.withColumn(
        "text", substring("text", excerpt_start, _EXCERPT_CHARACTERS)
    )
    texts_by_language = _sample_texts_by_language(
        excerpts.filter(col("text").rlike(r"\p{L}")), sample_documents
    )
    languages = tuple(sorted(texts_by_language))
    byte_budget = min(sample_bytes, total_bytes // max(len(texts_by_language), 1))
    samples = (
        _trim_to_byte_budget(
            _normalize_texts(pa.array(sorted(texts_by_language[language]))), byte_budget
        )
        for language in languages
    )
    return LanguageModel(languages, tuple(samples))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte``, computed from the full ``text``.

    The score is the predicted language's normalized likelihood, using the square root of the length as temperature.
    Ties resolve to the first language. Null text, text without letters, or a model without languages yields
    ``und``, 0 and null. Rows are processed independently, so duplicate rows and other columns are preserved.
    """
    labels = np.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        normalized = _normalize_texts(texts)
        sizes = np.array(list(map(len, normalized)))
        best_index = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        min_entropy = np.zeros(len(texts))
        is_scorable = (sizes > 0) & bool(model.languages)
        if is_scorable.any():
            entropy = (
                _compute_encoding_bits(list(filter(None, normalized)), model)
                / sizes[is_scorable]
            )
            best_index[is_scorable], min_entropy[is_scorable] = entropy.argmin(
                axis=0
            ), entropy.min(axis=0)
            score[is_scorable] = 1 / np.exp2(
                (min_entropy[is_scorable] - entropy) * np.sqrt(sizes[is_scorable])
            ).sum(axis=0)
        return {
            "lang_pred": labels[best_index],
            "score": score,
            "bits_per_byte": pa.array(min_entropy, mask=~is_scorable),
        }

    schema = "lang_pred string, score double, bits_per_byte double"
    return with_computed_columns(
        docs, sanitized_text(), predict_batch, schema, 2 * CHUNK_BYTES
    )


def _sample_texts_by_language(
    excerpts: DataFrame, sample_size: int
) -> dict[str, list[str]]:
    """Return each language's distinct texts with the lowest hashes, shuffling only about twice the sample size."""
    language_counts = (
        excerpts.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(language_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    texts_by_language = defaultdict(list)
    if language_counts:
        scaled_hash = xxhash64("text") / 2.0**64 + 0.5
        fraction = map_values(
            "lang",
            {
                language: 2 * sample_size / max(count, 1)
                for language, count in language_counts
            },
        )
        for row in top_per_key(
            excerpts.filter(scaled_hash < fraction).distinct(),
            ["lang"],
            [scaled_hash],
            sample_size,
            "turn",
        ).collect():
            texts_by_language[row.lang].append(row.text)
    return texts_by_language


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Convert to lowercase UTF-8, collapsing runs of non-letters to one space. Texts without letters become empty."""
    code_points, offsets = to_code_points(texts)
    letter_counts = row_sums(fold_code_points(code_points, "L") != SPACE, offsets)
    code_points = fold_code_points(code_points, "LM")
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[offsets < len(code_points)]] = True
    joined = code_points[keep_mask].tobytes().decode("utf-32-le")
    bounds = lengths_to_offsets(keep_mask)[offsets].tolist()
    return [
        joined[start:end].encode() if num_letters else b""
        for start, end, num_letters in zip(bounds, bounds[1:], letter_counts)
    ]


def _trim_to_byte_budget(texts: list[bytes], byte_budget: int) -> bytes:
    """Concatenate the middle of each text, avoiding headers and footers. Unused budget carries over to longer texts."""
    parts = []
    for text in sorted(texts, key=len):
        num_bytes = min(len(text), byte_budget // (len(texts) - len(parts)))
        parts.append(text[(len(text) - num_bytes) // 2 :][:num_bytes])
        byte_budget -= num_bytes
    return b"".join(parts)


def _compute_encoding_bits(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    """Return the size in bits per language and text, encoding each phrase as its sample offset plus the next byte."""
    lane_counts = [math.ceil(len(text) / _LANE_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * _LANE_BYTES, bytes([PADDING]))
        for text, count in zip(texts, lane_counts)
    )
    lanes = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
    phrase_counts = np.array(
        [
            row_sums(parser.count_phrases(lanes), lengths_to_offsets(lane_counts))
            for parser in _get_parsers(model)
        ]
    )
    return phrase_counts * (
        np.log2([[len(sample) + 1] for sample in model.samples]) + 8
    )


@lru_cache(1)
def _get_parsers(model: LanguageModel) -> list[PhraseParser]:
    """Build the automata once per process, so that only the samples are serialized with each task."""
    return [PhraseParser(sample) for sample in model.samples]
