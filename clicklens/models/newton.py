"""Newton's method for a single logistic regression model, using aggregates computed by Spark."""

from typing import NamedTuple

import numpy as np

STEP_TOLERANCE = 1e-7
# A relative step this small cannot overshoot, and on large datasets its improvement is below the loss's rounding error.
SAFE_STEP = 1e-3
# Directions whose eigenvalue in the scaled information matrix is below this are treated as unidentifiable.
RANK_TOLERANCE = 1e-11
# Rows contributing less than this to the loss are considered perfectly fitted.
NEGLIGIBLE_LOSS = 1e-10
# Below this predicted gain, a repeated step (same direction and size) indicates separation: rows with only one label.
DRIFT_GAIN = 0.1
DRIFT_STRETCH = 4.0
# Cap each step in a level's effect at its current magnitude plus this many log-odds, so rare levels do not overshoot.
INDICATOR_STEP = 5.0


class Evaluation(NamedTuple):
    """The negative log-likelihood, log-likelihood gradient and information matrix at a given set of coefficients.

    A factor's levels are mutually exclusive, so its block of the matrix is diagonal. If the trailing terms belong to
    one factor, that block can be stored in ``diagonal``; ``information`` then holds only the preceding terms' rows.
    """

    loss: float
    gradient: np.ndarray
    information: np.ndarray
    diagonal: np.ndarray = np.empty(0)


class Covariance(NamedTuple):
    """The inverse of an information matrix, represented as ``diag(diagonal) + root @ root.T``."""

    diagonal: np.ndarray
    root: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return self.diagonal * vector + self.root @ (vector @ self.root)


class NewtonSearch:
    """Newton solver with line search. Pass the :class:`Evaluation` of each ``trial`` to ``advance`` until ``is_done``.

    Each evaluation costs a pass over the data, and plain Newton steps can waste passes or stop early in two ways.
    First, a step can overshoot, so the solver backtracks when the loss increases. Second, under separation (e.g. a rare
    level or a few outlier prices with only one label), each step moves those rows by just one unit of log-odds while
    the loss barely changes. Such steps are lengthened, and convergence is based on step size, not on change in loss.
    """

    def __init__(self, start: np.ndarray, is_indicator: np.ndarray):
        self.trial = start
        self.coefficients = start
        self.evaluation: Evaluation | None = None
        self.covariance = Covariance(np.zeros(len(start)), np.zeros((len(start), 0)))
        self.is_done = False
        self.is_unique = False
        self._is_indicator = is_indicator
        self._step = np.zeros_like(start)
        self._length = 1.0

    def advance(self, evaluation: Evaluation) -> None:
        """Accept ``trial`` or backtrack based on its evaluation, then compute the next trial."""
        is_safe = self._is_within(self._length * self._step, SAFE_STEP)
        if is_safe or evaluation.loss <= self.evaluation.loss * (1 + 1e-12):
            self._accept(evaluation)
        else:
            self._shorten(evaluation.loss)
        self.trial = self.coefficients + self._length * self._step

    def _accept(self, evaluation: Evaluation) -> None:
        self.coefficients, self.evaluation = self.trial, evaluation
        self.covariance, has_full_rank = self._invert(evaluation)
        previous_step, self._step = self._step, self.covariance.times(
            evaluation.gradient
        )

        if evaluation.loss < NEGLIGIBLE_LOSS:
            self.is_done = True
        elif self._is_within(self._step, STEP_TOLERANCE):
            self.coefficients = self.coefficients + self._step
            self.is_done, self.is_unique = True, has_full_rank
        elif self._is_drifting(previous_step):
            self._length = max(self._length, 1.0) * DRIFT_STRETCH
        else:
            step_ratio = np.abs(self._step) / (
                INDICATOR_STEP + np.abs(self.coefficients)
            )
            self._length = 1 / max(step_ratio[self._is_indicator].max(), 1.0)

    def _is_within(self, step: np.ndarray, tolerance: float) -> bool:
        return bool(np.all(np.abs(step) <= tolerance * (1 + np.abs(self.coefficients))))

    def _is_drifting(self, previous_step: np.ndarray) -> bool:
        is_repeated = np.linalg.norm(self._step - previous_step) < 0.1 * np.linalg.norm(
            self._step
        )
        return is_repeated and self.evaluation.gradient @ self._step < DRIFT_GAIN

    def _shorten(self, loss: float) -> None:
        """Backtrack using quadratic interpolation of the two losses, shrinking the step by a factor of 2 to 10."""
        predicted_gain = self._length * (self.evaluation.gradient @ self._step)
        step_fraction = predicted_gain / (
            2 * (loss - self.evaluation.loss + predicted_gain)
        )
        self._length = min(
            1.0, self._length * np.clip(np.nan_to_num(step_fraction), 0.1, 0.5)
        )
        self.is_done = bool(predicted_gain < NEGLIGIBLE_LOSS)

    def _invert(self, evaluation: Evaluation) -> tuple[Covariance, bool]:
        """Return a generalized inverse of the information matrix and whether the matrix has full rank.

        The diagonal block is eliminated first (Schur complement), so time and memory scale linearly with its size.
        """
        dense_count = len(evaluation.information)
        diagonal = np.concatenate(
            [np.diag(evaluation.information), evaluation.diagonal]
        )
        is_saturated = self._is_indicator & (
            np.maximum(diagonal, np.abs(evaluation.gradient)) < NEGLIGIBLE_LOSS
        )
        is_active = ~is_saturated & (diagonal > 1e-200)
        scale = np.where(is_active, diagonal, np.inf) ** -0.5
        dense_block, cross_block = np.hsplit(
            evaluation.information * np.outer(scale[:dense_count], scale), [dense_count]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            dense_block - cross_block @ cross_block.T
        )
        is_identified = eigenvalues > RANK_TOLERANCE
        basis = eigenvectors[:, is_identified] / np.sqrt(eigenvalues[is_identified])
        root = np.vstack([basis, -cross_block.T @ basis]) * scale[:, None]
        return Covariance(
            np.pad(scale[dense_count:] ** 2, (dense_count, 0)), root
        ), bool(is_identified.all() and is_active.all())
