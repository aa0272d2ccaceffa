"""Shifted Hilbert curves over vector projections (Liao, Lopez and Leutenegger, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AXES = 8
BITS = 7


@dataclass(frozen=True)
class Curves:
    """Projection parameters for each curve and axis: direction, mean, standard deviation and random shift."""

    radius: float
    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, num_curves: int, seed: int
    ) -> Curves:
        """Draw directions as random linear combinations of the sample, which favours high-variance directions.

        ``radius`` is the maximum norm over all vectors.
        """
        rng = np.random.default_rng(seed)
        points = _project_to_sphere(sample, radius, np.zeros(len(sample), bool))
        directions = rng.normal(size=(num_curves, AXES, len(points))) @ (
            points - points.mean(axis=0)
        )
        projections = directions @ points.T
        means = projections.mean(axis=2, keepdims=True)
        stds = projections.std(axis=2, keepdims=True) + 1e-30
        return cls(radius, directions, means, stds, rng.random((num_curves, AXES, 1)))

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector on each curve."""
        projections = (
            self.directions @ _project_to_sphere(vectors, self.radius, is_query).T
        )
        # The sigmoid makes Gaussian-like values roughly uniform. The shift gives each curve different cell boundaries.
        uniform = (1 + np.tanh(0.85 * (projections - self.centres) / self.spreads)) / 2
        cells = np.minimum(
            (uniform + self.shifts / 2) / 1.5 * 2**BITS, 2**BITS - 1
        ).astype(np.int64)
        return np.array([hilbert_keys(axes, BITS) for axes in cells])


def _project_to_sphere(
    vectors: np.ndarray, radius: float, is_query: np.ndarray
) -> np.ndarray:
    """Add a coordinate that reduces maximum inner product search to nearest neighbour search (Bachrach et al., 2014)."""
    with np.errstate(all="ignore"):
        scaled = (
            vectors
            / np.where(is_query, np.linalg.norm(vectors, axis=1), radius)[:, None]
        )
    scaled = np.nan_to_num(scaled, posinf=0.0, neginf=0.0)
    return np.column_stack(
        (scaled, np.sqrt(np.maximum(0.0, 1 - (scaled**2).sum(axis=1))))
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of grid coordinates (Skilling, 2004)."""
    axes = cells.copy()
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the axes' bits, most significant first, gives the Gray code of the key.
    keys = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys
