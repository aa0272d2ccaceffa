"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only a sample of the suffixes is ranked up front: those whose position modulo the period is in the cover. For any
two positions, there is a common shift of less than one period that moves both into the sample. Two suffixes that
match for a full period can therefore be ordered by comparing two ranks, however long their common prefix is, and
the suffix array can be built one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from mastwatch.llm.arrays import (
    sliding_uint64,
    concat_ranges,
    lengths_to_row_indices,
    run_offsets,
    run_start_mask,
)

PERIOD = 64
# A minimum difference cover: every residue modulo the period is the difference of two of these values.
DIFFERENCE_COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)

BUCKET_SUFFIXES = 2**14

_IN_COVER = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_REACHES_COVER = _IN_COVER[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
# For each pair of residues, the smallest shift that moves both into the cover.
_SHIFT = (_REACHES_COVER[:, None] & _REACHES_COVER[None, :]).argmax(axis=2)
_SLOT = np.cumsum(_IN_COVER) - 1


class SuffixSorter:
    """Sorts the suffixes of a byte array, holding only the text, the sample ranks and one bucket's keys in memory."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        padded = np.concatenate((text, np.zeros(PERIOD, np.uint8)))
        self._periods = np.ndarray(len(text), f"S{PERIOD}", padded, strides=(1,))
        self._heads = sliding_uint64(text, ">")
        self._chance = np.random.default_rng(0)
        self._rank_sample()

    def buckets(
        self, positions: np.ndarray, limit: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in consecutive buckets of at most ``limit`` suffixes."""
        prefixes = self._heads[positions].astype(np.uint64)
        splitters = np.sort(prefixes[:: max(1, limit // 64)])[32::32]
        bucket_ids = np.searchsorted(splitters, prefixes).astype(
            np.min_scalar_type(len(splitters))
        )
        stack = np.split(
            positions[np.argsort(bucket_ids, kind="stable")],
            np.cumsum(np.bincount(bucket_ids)),
        )[::-1]
        while stack:
            bucket = stack.pop()
            if len(bucket) > limit:
                stack += self._halves(bucket, limit)[::-1]
            elif len(bucket):
                yield self._sorted(bucket)

    def _by_first_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions sorted by their first ``PERIOD`` bytes, and a mask of where each tie group starts."""
        keys = self._periods[positions]
        order = np.argsort(self._heads[positions].astype(np.uint64))
        # Presorting by the first eight bytes makes the merge sort cheap.
        order = order[np.argsort(keys[order], kind="stable")]
        return positions[order], run_start_mask(keys[order])

    def _rank_sample(self) -> None:
        """Rank the sampled suffixes by prefix doubling. Steps are whole periods, so lookups stay in the sample."""
        sample = np.add.outer(
            np.arange(0, self._size, PERIOD), DIFFERENCE_COVER
        ).ravel()
        self._ranks = np.zeros(len(sample), np.int64)
        order, starts = self._by_first_period(sample[sample < self._size])
        step = PERIOD
        while True:
            self._ranks[self._slots(order)] = np.cumsum(starts)
            indices, groups, _ = _find_tied_groups(starts)
            if not len(indices):
                return
            _refine_groups(
                order, starts, indices, groups, self._rank(order[indices] + step)
            )
            step *= 2

    def _slots(self, positions: np.ndarray) -> np.ndarray:
        return positions // PERIOD * len(DIFFERENCE_COVER) + _SLOT[positions % PERIOD]

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks of sample positions. Ranks decrease past the end, so the shorter suffix sorts first."""
        ranks = self._ranks.take(self._slots(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - positions)

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first ``PERIOD`` bytes are equal, returning -1, 0 or 1 for each pair."""
        shift = _SHIFT[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _sorted(self, bucket: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then break ties with a quicksort vectorized across groups."""
        order, starts = self._by_first_period(bucket)
        while not starts.all():
            indices, groups, sizes = _find_tied_groups(starts)
            pivots = order[indices[np.cumsum(sizes) - 1 - self._chance.integers(sizes)]]
            _refine_groups(
                order,
                starts,
                indices,
                groups,
                self._compare_tied(order[indices], pivots[groups]),
            )
        return order

    def _halves(self, bucket: np.ndarray, limit: int) -> list[np.ndarray]:
        """Partition an oversized bucket around a random pivot suffix."""
        pivot, masks = self._chance.choice(bucket), []
        for chunk in np.split(bucket, range(limit, len(bucket), limit)):
            keys = self._periods[chunk]
            pivot_key = self._periods[pivot : pivot + 1]
            masks.append(
                np.where(
                    keys == pivot_key,
                    self._compare_tied(chunk, pivot) < 0,
                    keys < pivot_key,
                )
            )
        below_pivot = np.concatenate(masks)
        return [bucket[below_pivot], bucket[~below_pivot]]


def _find_tied_groups(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the member indices, per-member group ids and sizes of the groups with more than one member."""
    bounds = run_offsets(starts)
    sizes = np.diff(bounds)
    group_offsets = bounds[:-1][sizes > 1]
    sizes = sizes[sizes > 1]
    return concat_ranges(group_offsets, sizes), lengths_to_row_indices(sizes), sizes


def _refine_groups(
    order: np.ndarray,
    starts: np.ndarray,
    indices: np.ndarray,
    groups: np.ndarray,
    keys: np.ndarray,
) -> None:
    """Sort each group by ``keys`` in place, and split it where the keys differ."""
    keys = keys - keys.min()
    keys += groups * (keys.max() + 1)
    by_key = np.argsort(keys, kind="stable")
    order[indices], starts[indices] = order[indices[by_key]], run_start_mask(
        keys[by_key]
    )


def mark_repeated_windows(
    text: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask over ``text`` of the ``positions`` whose ``length``-byte window also starts at another of them.

    ``length`` must be at least 8. Positions with equal windows are adjacent in the suffix array.
    """
    repeated = np.zeros(len(text), bool)
    windows = np.ndarray(
        len(text) - length + 1, f"S{length}", np.ascontiguousarray(text), strides=(1,)
    )
    window_tails = sliding_uint64(text)[length - 8 :]
    prev_suffix = positions[:0]
    for bucket in SuffixSorter(text).buckets(positions):
        order = np.concatenate((prev_suffix, bucket))
        pairs = np.flatnonzero(np.diff(window_tails[order]) == 0)
        pairs = pairs[windows[order[pairs]] == windows[order[pairs + 1]]]
        repeated[order[pairs]] = repeated[order[pairs + 1]] = True
        prev_suffix = bucket[-1:]
    return repeated
