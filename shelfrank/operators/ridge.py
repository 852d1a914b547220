"""Per-task least-squares solvers for batches of small ridge regressions against fixed vectors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfrank.operators.arrays import chunk_slices


@dataclass(frozen=True, eq=False)
class Loss:
    """Ridge loss: the sum of ``weight * (target - x @ v) ** 2`` over x's pairs, plus ``reg`` times its squared norm.

    ``per_rating`` scales ``reg`` by the total weight. With a ``metric`` M, the squared norm is
    ``x.T @ M @ x``. With ``biased``, the first element of each vector is a bias, which is added to the
    prediction instead of being part of the dot product.
    """

    width: int
    reg: float = 1.0
    per_rating: bool = False
    metric: np.ndarray | None = None
    biased: bool = False

    def predict(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row-wise predictions for the vectors in ``left`` and ``right``."""
        n_biases = int(self.biased)
        return np.einsum(
            "ij,ij->i", left[:, n_biases:], right[:, n_biases:]
        ) + n_biases * (left[:, 0] + right[:, 0])

    def strength(self, total_weight: np.ndarray) -> np.ndarray:
        """Return the regularization strength for each vector."""
        return self.reg * (
            total_weight if self.per_rating else np.ones(len(total_weight))
        )

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Transform vectors to coordinates in which the metric is the identity."""
        return (
            vectors
            if self.metric is None
            else vectors @ np.linalg.inv(np.linalg.cholesky(self.metric)).T
        )

    def restore(self, solutions: np.ndarray) -> np.ndarray:
        """Transform solutions fitted on whitened vectors back to the original coordinates."""
        return (
            solutions
            if self.metric is None
            else solutions @ np.linalg.inv(np.linalg.cholesky(self.metric))
        )


def split_by_model(matrix: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    """Split the columns of ``matrix`` into one view per model."""
    return np.split(matrix, np.cumsum(widths)[:-1], axis=1)


def _solve_regularized(
    grams: np.ndarray, strength: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a batch of linear systems after adding ``strength`` to their diagonals. Modifies ``grams`` in place."""
    np.einsum("nii->ni", grams)[:] += strength[:, None]
    return np.linalg.solve(grams, rhs)


def _solve_dual(
    design: np.ndarray, target: np.ndarray, strength: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return solutions and residuals using the dual system, which has one unknown per pair."""
    dual_coefs = _solve_regularized(design @ design.mT, strength, target)
    return design.mT @ dual_coefs, strength[:, None, None] * dual_coefs


def _solve_primal(
    design: np.ndarray, target: np.ndarray, strength: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return solutions and residuals using the normal equations, which have one unknown per factor."""
    coefs = _solve_regularized(design.mT @ design, strength, design.mT @ target)
    return coefs, target - design @ coefs


@dataclass(frozen=True)
class RegressionBatch:
    """Contiguous segments of ``counts`` pairs, one per regression. ``partner`` indexes the fixed vectors."""

    counts: np.ndarray
    partner: np.ndarray
    weight: np.ndarray
    target: np.ndarray

    def summed_weight(self) -> np.ndarray:
        """Return the total weight of each segment."""
        return np.add.reduceat(self.weight, np.cumsum(self.counts) - self.counts)

    def _stacks(self, segment_ids: np.ndarray, loss: Loss, vectors: np.ndarray):
        """Yield positions in ``segment_ids``, weighted design matrices and targets, batched by segment length."""
        target = self.target
        if loss.biased:
            # Subtract the fixed vector's bias from the target and add an intercept column to fit the unknown bias.
            target = target - vectors[self.partner, 0]
            vectors = np.column_stack([np.ones(len(vectors)), vectors[:, 1:]])
        vectors = loss.whiten(vectors)
        starts = np.cumsum(self.counts) - self.counts
        counts = self.counts[segment_ids]
        for count in np.unique(counts):
            positions = np.flatnonzero(counts == count)
            for chunk in chunk_slices(
                len(positions), int(count) * loss.width, budget=1 << 16
            ):
                rows = starts[segment_ids[positions[chunk]], None] + np.arange(count)
                sqrt_weight = np.sqrt(self.weight[rows, None])
                design = vectors[self.partner[rows]].astype(np.float64, copy=False)
                design *= sqrt_weight
                yield positions[chunk], design, target[rows, None] * sqrt_weight

    def solve(
        self, segment_ids: np.ndarray, loss: Loss, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors that minimize ``loss`` and their weighted squared errors.

        Uses the smaller dual system when there are fewer ratings than factors, as is true for most users.
        """
        solutions = np.empty((len(segment_ids), loss.width))
        errors = np.empty(len(segment_ids))
        strength = loss.strength(self.summed_weight()[segment_ids])
        for positions, design, target in self._stacks(segment_ids, loss, vectors):
            solver = _solve_dual if design.shape[1] < loss.width else _solve_primal
            coefs, residuals = solver(design, target, strength[positions])
            solutions[positions], errors[positions] = coefs[..., 0], np.square(
                residuals
            ).sum(axis=(1, 2))
        return loss.restore(solutions), errors

    def normal_equations(
        self, segment_ids: np.ndarray, loss: Loss, vectors: np.ndarray
    ) -> np.ndarray:
        """Return each segment's flattened partial Gram matrix, to sum per vector for ``solve_normal_equations``."""
        grams = np.empty((len(segment_ids), (loss.width + 1) ** 2))
        for positions, design, target in (
            self._stacks(segment_ids, loss, vectors) if len(segment_ids) else ()
        ):
            augmented = np.concatenate([design, target], axis=2)
            grams[positions] = (augmented.mT @ augmented).reshape(len(positions), -1)
        return grams


def solve_normal_equations(
    grams: np.ndarray, total_weight: np.ndarray, loss: Loss
) -> tuple[np.ndarray, np.ndarray]:
    """Solve aggregated normal equations, returning vectors and errors as ``RegressionBatch.solve`` does."""
    grams = grams.reshape(len(grams), loss.width + 1, loss.width + 1)
    coefs = _solve_regularized(
        grams[:, :-1, :-1].copy(), loss.strength(total_weight), grams[:, :-1, -1:]
    )[..., 0]
    augmented_coefs = np.c_[coefs, -np.ones(len(coefs))]
    return loss.restore(coefs), np.einsum(
        "ni,nij,nj->n", augmented_coefs, grams, augmented_coefs
    )
