"""Extract hashed word features from texts and derive word-level tags from document-level labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mastwatch.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_start_mask,
    find_true_runs,
)
from mastwatch.llm.characters import SPACE, to_code_points, fold_code_points

# A word's features are the full word and its prefixes of these lengths, so that inflected forms share a stem.
STEM_LENGTHS = (7, 6, 5, 4)

# Word trigrams sampled per text. A text is a near-duplicate if more than half were seen in earlier texts.
_DUPLICATE_PROBES = 8


@dataclass(frozen=True)
class WordChain:
    """A flat sequence of words from texts in any case or script. An empty sentinel word terminates each text.

    ``features`` has one column per distinct word, most specific feature first, and ``kinds`` maps each word to its
    column. ``starts`` and ``ends`` are code point offsets within the text, and ``offsets`` delimits each text's words.
    """

    features: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordChain:
        code_points, bounds = to_code_points(texts)
        code_points = fold_code_points(code_points, "LMN")
        in_word = code_points != SPACE
        starts, ends = find_true_runs(in_word, bounds)
        text_ends = np.searchsorted(starts, bounds[1:])
        starts = np.insert(starts, text_ends, bounds[1:])
        ends = np.insert(ends, text_ends, bounds[1:])
        counts, lengths = np.diff(text_ends, prepend=0) + 1, ends - starts

        # Use a cumulative sum of hashed (position, character) pairs, so any prefix hash takes one subtraction.
        sums = np.zeros(np.count_nonzero(in_word) + 1, np.uint64)
        np.cumsum(
            mix64(
                (concat_ranges(0, lengths) << 21).view(np.uint64) | code_points[in_word]
            ),
            out=sums[1:],
        )
        word_offsets = lengths_to_offsets(lengths)[:-1]
        word_hashes = mix64(sums[word_offsets + lengths] - sums[word_offsets])
        word_ids, unique_indices = _factorize(word_hashes)
        word_offsets, lengths = word_offsets[unique_indices], lengths[unique_indices]
        stems = [
            sums[word_offsets + np.minimum(lengths, size)]
            - sums[word_offsets]
            + np.uint64(2 * size)
            + (lengths > size)
            for size in STEM_LENGTHS
        ]
        text_starts = np.repeat(bounds[:-1], counts)
        spans = (starts - text_starts).astype(np.int32), (ends - text_starts).astype(
            np.int32
        )
        return cls(
            np.array([word_hashes[unique_indices], *stems]),
            word_ids,
            *spans,
            lengths_to_offsets(counts),
        )

    @classmethod
    def joined(cls, chains: Sequence[WordChain]) -> WordChain:
        features = np.hstack([chain.features for chain in chains])
        word_ids, unique_indices = _factorize(features[0])
        chain_offsets = lengths_to_offsets(
            [chain.features.shape[1] for chain in chains]
        )
        parts = [
            (
                word_ids[offset + chain.kinds],
                chain.starts,
                chain.ends,
                np.diff(chain.offsets),
            )
            for offset, chain in zip(chain_offsets, chains)
        ]
        *columns, counts = map(np.hstack, zip(*parts))
        return cls(features[:, unique_indices], *columns, lengths_to_offsets(counts))

    @property
    def text_ends(self) -> np.ndarray:
        return self.starts == self.ends

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_row_indices(np.diff(self.offsets)).astype(np.int32)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary code of each value, and the index of one occurrence of each distinct value."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.zeros(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(values))
    return codes, unique_indices


def mark_non_duplicates(chain: WordChain) -> np.ndarray:
    """Flag texts that are not near-duplicates of earlier ones. Duplicates make all their words look predictive."""
    seen: set[int] = set()
    is_unique = []
    for words in np.split(chain.features[0][chain.kinds], chain.offsets[1:-1]):
        probes = np.unique(mix64(mix64(words[:-2]) + words[1:-1]) + words[2:])[
            :_DUPLICATE_PROBES
        ].tolist()
        is_unique.append(2 * len(seen.intersection(probes)) <= len(probes))
        seen.update(probes)
    return np.array(is_unique)


def derive_tags(
    chain: WordChain, labels: np.ndarray, min_precision: float
) -> np.ndarray:
    """Derive word-level tags from boolean document-level ``labels``.

    A feature is *predictive* if at least ``min_precision`` of the texts containing it are positive. First, words
    with a statistically significant predictive feature are tagged; a stem must remain predictive after excluding
    already tagged words. The remaining positive texts are then covered greedily by the rarer predictive features.
    """
    text_ids = chain.texts
    is_unique = mark_non_duplicates(chain)
    word_indices = np.flatnonzero(is_unique[text_ids] & ~chain.text_ends)
    tags = np.zeros(len(text_ids), bool)
    if not labels[text_ids[word_indices]].any():
        return tags
    base_rate = labels[text_ids[word_indices]].mean()
    rare_matches = []
    for row in chain.features:
        feature_ids = _factorize(row)[0][chain.kinds]
        positives, total = _count_texts_per_feature(
            feature_ids, word_indices, text_ids, labels
        )
        is_predictive = (positives >= 2) & (positives >= min_precision * total)
        is_significant = _log_likelihood_ratio(positives, total, base_rate) > np.log(
            1 + np.count_nonzero(total >= 2)
        )
        positives, total = _count_texts_per_feature(
            feature_ids,
            word_indices[
                ~tags[word_indices] & is_predictive[feature_ids[word_indices]]
            ],
            text_ids,
            labels,
        )
        is_predictive &= positives >= min_precision * total
        tags |= (is_predictive & is_significant)[feature_ids] & labels[text_ids]
        rare_matches.append(
            np.flatnonzero(
                (is_predictive & ~is_significant)[feature_ids] & labels[text_ids]
            )
        )

    candidates = np.concatenate(rare_matches)
    features = np.concatenate(
        [
            row[chain.kinds[matches]]
            for row, matches in zip(chain.features, rare_matches)
        ]
    )
    features = np.unique(features, return_inverse=True)[1]
    uncovered = (
        labels & is_unique & (np.bincount(text_ids[tags], minlength=len(labels)) == 0)
    )
    while len(remaining := np.flatnonzero(uncovered[text_ids[candidates]])):
        coverage = _count_texts_per_feature(
            features, remaining, text_ids[candidates], labels
        )[0]
        if coverage.max() < 2:
            break
        # A feature that repeats within its texts is more likely to explain the label than one that occurs once.
        occurrences = np.minimum(
            np.bincount(features[remaining], minlength=len(coverage)), 3 * coverage
        )
        selected = candidates[
            features == np.argmax((coverage >= 2) * (coverage + occurrences))
        ]
        tags[selected], uncovered[text_ids[selected]] = True, False
    return tags


def _count_texts_per_feature(
    features: np.ndarray,
    word_indices: np.ndarray,
    text_ids: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's positive and total document frequency, counting only the words in ``word_indices``."""
    pairs = features[word_indices] * np.int64(len(labels)) + text_ids[word_indices]
    pairs.sort()
    pairs = pairs[run_start_mask(pairs)]
    size = features.max() + 1
    positives = pairs[labels[pairs % len(labels)]]
    return np.bincount(positives // len(labels), minlength=size), np.bincount(
        pairs // len(labels), minlength=size
    )


def _log_likelihood_ratio(
    positives: np.ndarray, total: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each feature's positive rate against ``base_rate``, or 0 if not above it."""
    rate = np.clip(positives / np.maximum(total, 1), 1e-9, 1 - 1e-9)
    base_rate = min(base_rate, 1 - 1e-9)
    ratio = positives * np.log(rate / base_rate) + (total - positives) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    return np.where(rate > base_rate, ratio, 0.0)
