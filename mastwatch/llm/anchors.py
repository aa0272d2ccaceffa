"""Partition sliding windows of text by minimizer, so that identical windows always get the same key.

A window's *anchor* is its minimizer: the n-gram with the smallest hash. It depends only on the window's bytes, and
consecutive windows usually share it. A *segment* is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mastwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    from_arrow_binary,
    sliding_uint64,
    mix64,
    run_offsets,
    run_start_mask,
)

MIN_NGRAM_BYTES = 8

# Windows are processed in blocks that fit in the CPU cache. A segment never spans more than one block.
_WINDOWS_PER_BLOCK = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


class Segments(NamedTuple):
    """Parallel arrays with each segment's text index, byte offset, byte length, anchor hash and anchor occurrence count."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def find_segments(texts: pa.Array, window_size: int, ngram_size: int) -> Segments:
    """Split the texts into segments that cover every window of ``window_size`` bytes exactly once."""
    data, offsets = from_arrow_binary(texts)
    last_starts = offsets[1:] - window_size
    split_points = np.sort(np.concatenate((offsets, last_starts + 1)))
    block_segments = [np.zeros((len(Segments._fields), 0), np.int64)]
    for block_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BLOCK):
        hashes = _hash_ngrams(
            data[block_start : block_start + _WINDOWS_PER_BLOCK + window_size - 1],
            ngram_size,
        )
        minimizers = _find_minimizers(hashes, window_size - ngram_size + 1)
        is_run_start = run_start_mask(minimizers)
        is_run_start[
            split_points[
                slice(
                    *np.searchsorted(
                        split_points, (block_start, block_start + len(minimizers))
                    )
                )
            ]
            - block_start
        ] = True
        bounds = run_offsets(is_run_start)
        run_starts = bounds[:-1] + block_start
        run_ends = bounds[1:] + block_start
        text_indices = np.searchsorted(offsets, run_starts, "right") - 1
        in_bounds = run_starts <= last_starts[text_indices]
        run_starts = run_starts[in_bounds]
        run_ends = run_ends[in_bounds]
        text_indices = text_indices[in_bounds]
        anchors = hashes[minimizers[run_starts - block_start]].view(np.int64)

        # In periodic text, consecutive runs have the same anchor n-gram. Merge them into one segment.
        merged_bounds = run_offsets(run_start_mask(text_indices, anchors))
        first = merged_bounds[:-1]
        last = merged_bounds[1:] - 1
        starts = run_starts[first] - offsets[text_indices[first]]
        sizes = run_ends[last] - run_starts[first] + window_size - 1
        block_segments.append(
            np.array(
                [
                    text_indices[first],
                    starts,
                    sizes,
                    anchors[first],
                    np.diff(merged_bounds),
                ]
            )
        )
    return Segments(*np.hstack(block_segments))


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` bytes by repeatedly combining the hashes of two shorter n-grams."""
    hashes = mix64(sliding_uint64(data)[: len(data) - MIN_NGRAM_BYTES + 1])
    covered = MIN_NGRAM_BYTES
    while covered < ngram_size:
        step = min(covered, ngram_size - covered)
        hashes = (
            hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * covered)) + hashes[step:]
        )
        covered += step
    return hashes


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits only."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)
