"""Prefix filtering with token combinations (Wang et al., "Local similarity search", 2016).

Tokens are ordered by ascending frequency. A rare token is a signature by itself. Frequent tokens would generate
too many candidate pairs, so they are hashed into groups, and a signature is any two or three tokens of one group.
The first one or two tokens of a group complete no signature, so the prefix is extended until it has enough
*effective* tokens, i.e. tokens that do complete one.

Given two similar sets, consider the first shared token that completes a combination of shared tokens. Before it,
each set has no more effective tokens than tokens missing from the other set. It therefore lies in both prefixes,
and the size of either set minus that number of effective tokens is an upper bound on their overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from mastwatch.llm.arrays import (
    mix64,
    concat_ranges,
    lengths_to_row_indices,
    run_offsets,
    run_start_mask,
)

# Document frequency thresholds: tokens above the first are combined in pairs, and above the second in triples.
CLASS_LIMITS = (32, 1024)


def min_required_overlap(
    size: int | np.ndarray, threshold_pct: int
) -> int | np.ndarray:
    """Return the minimum number of tokens a set must share with another to meet the similarity threshold."""
    return -(-size * threshold_pct // 100)


def compute_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    size: int,
    threshold_pct: int,
    class_limits: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and, for each, the maximum overlap if it is the first shared signature.

    ``tokens`` holds only the tokens that also occur in other sets, in global order. ``size`` also counts the
    tokens unique to this set, which sort first.
    """
    arities = 1 + np.searchsorted(class_limits, frequencies)
    overhead = len(class_limits) * (len(class_limits) + 1) // 2
    min_overlap = min_required_overlap(size, threshold_pct)
    # A pair uses the group count of its smaller set, so cover every level that a matching set could have.
    levels = range(
        _choose_partition_level(min_overlap, threshold_pct, overhead),
        _choose_partition_level(size, threshold_pct, overhead) + 1,
    )
    per_level = [
        _combine_tokens(
            tokens, arities if level else arities**0, 2**level // 2 or 1, min_overlap
        )
        for level in levels
    ]
    signatures, overlaps = map(np.concatenate, zip(*per_level))
    order = np.lexsort((-overlaps, signatures))
    unique_indices = order[run_start_mask(signatures[order])]
    return signatures[unique_indices].view(np.int64), overlaps[unique_indices]


def _choose_partition_level(size: int, threshold_pct: int, overhead: int) -> int:
    """Choose a level that keeps groups small. Each class has 2^(level - 1) groups; level 0 combines nothing.

    The non-effective tokens, ``overhead`` per group, are then too few to account for a pair's whole overlap.
    """
    return (
        (min_required_overlap(size, threshold_pct) - 1) // (2 * max(overhead, 1))
    ).bit_length()


def _combine_tokens(
    tokens: np.ndarray, arities: np.ndarray, num_groups: int, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    group_ids = arities * num_groups + tokens % num_groups
    by_group = np.argsort(group_ids, kind="stable")
    rank_in_group = concat_ranges(
        0, np.diff(run_offsets(run_start_mask(group_ids[by_group])))
    )
    is_effective = np.zeros(len(tokens), bool)
    is_effective[by_group] = rank_in_group >= arities[by_group] - 1
    overlaps = len(tokens) - np.cumsum(is_effective) + is_effective

    # Generate every combination of each effective prefix token with earlier tokens in its group.
    hashes = tokens[by_group].view(np.uint64)
    indices = np.flatnonzero((is_effective & (overlaps >= min_overlap))[by_group])
    signature = hashes[indices]
    overlap = overlaps[by_group[indices]]
    remaining = arities[by_group[indices]] - 1
    signatures = [signature[remaining == 0]]
    bounds = [overlap[remaining == 0]]
    while remaining.any():
        num_choices = np.where(remaining > 0, rank_in_group[indices], 0)
        parents = lengths_to_row_indices(num_choices)
        indices = concat_ranges(indices - num_choices, num_choices)
        signature = mix64(signature[parents]) + hashes[indices]
        overlap = overlap[parents]
        remaining = remaining[parents] - 1
        signatures.append(signature[remaining == 0])
        bounds.append(overlap[remaining == 0])
    return np.concatenate(signatures), np.concatenate(bounds)
