"""Compute means and covariances in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, covar_pop

# Relative magnitudes below this are treated as floating-point error.
NUMERICAL_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Row count, mean vector and population covariance matrix for a set of columns."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @staticmethod
    def aggregates(columns: Sequence[str]) -> list[Column]:
        """Return the aggregate expressions to pass to ``agg``. The columns must not contain nulls."""
        upper_triangle = [
            covar_pop(columns[i], columns[j])
            for i, j in zip(*np.triu_indices(len(columns)))
        ]
        return [
            F.count("*").alias("rows"),
            array(*(avg(name) for name in columns)).alias("mean"),
            array(*upper_triangle).alias("covariance"),
        ]

    @classmethod
    def from_row(cls, row: Row) -> Moments:
        """Build an instance from a result row of ``aggregates``."""
        num_columns = len(row.mean)
        upper_triangle = np.zeros((num_columns, num_columns))
        upper_triangle[np.triu_indices(num_columns)] = np.array(
            row.covariance, dtype=float
        )
        return cls(
            row.rows,
            np.array(row.mean, dtype=float),
            upper_triangle + np.triu(upper_triangle, 1).T,
        )

    def of(self, columns: slice) -> Moments:
        """Return the moments for a slice of the columns."""
        return Moments(
            self.count, self.mean[columns], self.covariance[columns, columns]
        )

    def is_singular(self) -> bool:
        """Return whether any column is constant or a linear combination of the others, regardless of scale."""
        if not np.isfinite(self.covariance).all():
            return True
        stddev = np.sqrt(np.diag(self.covariance))
        if (stddev <= NUMERICAL_TOLERANCE * np.abs(self.mean)).any():
            return True
        return bool(
            np.linalg.eigvalsh(self.covariance / np.outer(stddev, stddev))[0]
            < NUMERICAL_TOLERANCE
        )
