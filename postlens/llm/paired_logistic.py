"""Logistic regression with a penalty on logit differences, for a bounded set of sparse rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_TOLERANCE = 1e-10
_MAX_ENTRIES_PER_BATCH = 1 << 18


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(
        cls, columns: pa.ChunkedArray, values: pa.ChunkedArray, n_columns: int
    ) -> SparseMatrix:
        """Build a matrix from per-row lists of column indices and values."""
        rows = np.repeat(
            np.arange(len(columns), dtype=np.int32),
            pc.list_value_length(columns).to_numpy(),
        )
        return cls(
            rows,
            *(pc.list_flatten(array).to_numpy() for array in (columns, values)),
            (len(columns), n_columns),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        product = np.zeros(self.shape[0])
        for start in range(0, len(self.values), _MAX_ENTRIES_PER_BATCH):
            batch = slice(start, start + _MAX_ENTRIES_PER_BATCH)
            product += np.bincount(
                self.rows[batch],
                self.values[batch] * vector.take(self.columns[batch]),
                len(product),
            )
        return product

    def transposed(self) -> SparseMatrix:
        """Return the transpose."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def scaled(self, factors: np.ndarray) -> SparseMatrix:
        """Return the matrix with each column multiplied by its factor."""
        return replace(
            self, values=self.values * factors.astype(self.values.dtype)[self.columns]
        )

    def minus(self, other: SparseMatrix) -> SparseMatrix:
        """Return ``self - other``, with entries sorted by row."""
        packed_coords = np.concatenate(
            [(matrix.rows << 32) + matrix.columns for matrix in (self, other)]
        )
        packed_coords, inverse = np.unique(packed_coords, return_inverse=True)
        values = np.bincount(
            inverse, np.concatenate([self.values, -other.values]), len(packed_coords)
        ).astype(np.float64)
        return SparseMatrix(
            *np.divmod(packed_coords[values != 0], 1 << 32),
            values[values != 0],
            self.shape,
        )


def fit_paired_logistic(
    matrix: SparseMatrix, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the coefficients and bias that minimize the weighted loss, using the truncated Newton method.

    Rows labeled 0 or 1 use logistic loss. A row labeled -1 is the difference between a text and its counterfactual,
    so the bias cancels, and its loss is the squared logit. An L2 term of ``penalty`` times half the squared parameter
    norm makes the objective strictly convex.
    """
    is_pair = labels < 0
    transposed = matrix.transposed()
    transposed_squared = replace(transposed, values=transposed.values**2)

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return matrix.times(params[:-1]) + params[-1] * ~is_pair

    def transpose_matvec(
        row_values: np.ndarray, matrix_t: SparseMatrix = transposed
    ) -> np.ndarray:
        return np.append(matrix_t.times(row_values), row_values[~is_pair].sum())

    def objective(params: np.ndarray) -> float:
        z = compute_logits(params)
        return (
            weights @ np.where(is_pair, z * z, np.logaddexp(0, z) - labels * z)
            + penalty * (params @ params) / 2
        )

    def compute_newton_step(params: np.ndarray) -> tuple[np.ndarray, float]:
        z = compute_logits(params)
        probs = sigmoid(z)
        gradient = (
            transpose_matvec(weights * np.where(is_pair, 2 * z, probs - labels))
            + penalty * params
        )
        curvature = weights * np.where(is_pair, 2, probs * (1 - probs))
        step = _solve_conjugate_gradient(
            lambda vector: transpose_matvec(curvature * compute_logits(vector))
            + penalty * vector,
            transpose_matvec(curvature, transposed_squared) + penalty,
            -gradient,
        )
        return step, -(gradient @ step)

    solution = np.zeros(matrix.shape[1] + 1)
    while True:
        (step, expected_decrease), loss = compute_newton_step(solution), objective(
            solution
        )
        while (
            expected_decrease > _TOLERANCE * loss
            and objective(solution + step) > loss - expected_decrease / 10
        ):
            step, expected_decrease = step / 2, expected_decrease / 2
        if expected_decrease <= _TOLERANCE * loss:
            return solution[:-1], float(solution[-1])
        solution = solution + step


def _solve_conjugate_gradient(
    matvec: Callable, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system with Jacobi-preconditioned CG, to a relative residual of 0.1."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    rho = initial_rho = residual @ direction
    while rho > initial_rho / 100:
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        rho, previous_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / previous_rho * direction
    return solution
