"""Compute the set of word shingles in each text, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from mastwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    from_arrow_binary,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct int64 shingle hashes, along with per-text offsets.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``shingle_size``
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    word_hashes, word_offsets = _hash_words(texts)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    # Zero-pad after each text so that short texts still produce a full shingle.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], shingle_size - 1), 0)
    n_windows = len(padded) - shingle_size + 1
    shingles = np.zeros(n_windows, np.uint64)
    for shift in range(shingle_size):
        shingles = mix64(shingles + padded[shift : shift + n_windows])
    shingles = shingles[
        concat_ranges(
            word_offsets[:-1] + np.arange(len(texts)) * (shingle_size - 1),
            shingle_counts,
        )
    ].view(np.int64)

    shingle_offsets = lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, shingle_offsets[1:-1]):
        text_shingles.sort()
    is_distinct = run_start_mask(shingles)
    is_distinct[shingle_offsets[shingle_offsets < len(shingles)]] = True
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[shingle_offsets]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in 8-byte chunks and return the hashes with per-text offsets."""
    data, offsets = from_arrow_binary(texts)
    starts, ends = find_true_runs(_IS_WORD_BYTE.take(data), offsets)
    lengths = ends - starts
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = concat_ranges(0, chunk_counts) * 8
    chunks = sliding_uint64(_LOWER_CASE.take(data))[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ]
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunk_hashes = mix64(
        mix64(chunks & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        + remaining.view(np.uint64) * GOLDEN_RATIO_64
    )
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(chunk_hashes)))
    return np.diff(prefix_sums[lengths_to_offsets(chunk_counts)]), np.searchsorted(
        starts, offsets
    )
