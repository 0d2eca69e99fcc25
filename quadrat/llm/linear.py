"""Numerical helpers for small linear classifiers trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(
            self.rows, vector[self.columns] * self.values, self.shape[0]
        ).astype(float, copy=False)

    def transposed(self) -> SparseMatrix:
        """Return the transpose of the matrix."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize_adam(
    grad_fn: Callable, initial: np.ndarray, steps: int, rate: float, lower_bound=-np.inf
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015) and linear learning rate decay, clipping weights at ``lower_bound``."""
    weights = initial.astype(float)
    first_moment = np.zeros(len(initial))
    second_moment = np.zeros(len(initial))
    for step in range(1, steps + 1):
        grad = grad_fn(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = np.maximum(
            lower_bound, weights - rate * (1 - (step - 1) / steps) * update
        )
    return weights
