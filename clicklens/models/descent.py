"""Distributed L-BFGS updates for partitioned coefficients.

Each partition keeps its own history in a :class:`Trail`. A step is a linear combination of vectors that are split
across the partitions. The weights depend only on their inner products, so partitions exchange only small matrices.
"""

from typing import NamedTuple

import numpy as np

HISTORY_SIZE = 8
# Armijo condition: the required fraction of the decrease predicted by the slope, and a relative rounding tolerance.
MIN_GAIN = 1e-4
ROUNDING_TOLERANCE = 1e-12


class Preconditioner(NamedTuple):
    """An inverse Hessian approximation: a diagonal, plus each direction's outer product divided by ``stiffness``."""

    diagonal: np.ndarray
    directions: np.ndarray
    stiffness: np.ndarray


class DescentStep(NamedTuple):
    """The linear combination weights for the next step. ``promise`` is twice the predicted decrease in loss."""

    steps: np.ndarray
    changes: np.ndarray
    directions: np.ndarray
    promise: float


class BacktrackStep(NamedTuple):
    """A line search backtrack that shrinks the rejected step to the fraction ``share`` of its length."""

    share: float


class InnerProducts(NamedTuple):
    """Inner products with the gradient differences and, in the last column, the gradient. Additive across partitions."""

    steps: np.ndarray
    scaled: np.ndarray
    directions: np.ndarray
    stiffness: np.ndarray

    def next_move(
        self, loss: float, previous_loss: float
    ) -> DescentStep | BacktrackStep:
        """Backtrack if the last step fails the Armijo condition; otherwise compute the next by two-loop recursion."""
        if num_steps := len(self.steps):
            slope = self.steps[-1, -1] - self.steps[-1, -2]
            if loss > previous_loss * (1 + ROUNDING_TOLERANCE) + MIN_GAIN * slope:
                return BacktrackStep(
                    float(
                        np.clip(slope / (2 * (previous_loss + slope - loss)), 0.1, 0.5)
                    )
                )

        projections = self.directions / self.stiffness[:, None]
        scaled = self.scaled + self.directions.T @ projections
        step_weights = np.zeros(num_steps)
        grad_weights = np.append(np.zeros(num_steps), 1.0)
        for i in reversed(range(num_steps)):
            step_weights[i] = self.steps[i] @ grad_weights / self.steps[i, i]
            grad_weights[i] = -step_weights[i]
        if num_steps:
            grad_weights *= self.steps[-1, -2] / scaled[-2, -2]
        for i in range(num_steps):
            step_weights[i] -= (
                scaled[i] @ grad_weights + step_weights[:i] @ self.steps[:i, i]
            ) / self.steps[i, i]
        return DescentStep(
            step_weights,
            grad_weights,
            projections @ grad_weights,
            float(scaled[-1] @ grad_weights + step_weights @ self.steps[:, -1]),
        )


class Trail(NamedTuple):
    """One partition's L-BFGS history: recent iterates, ending with the trial point, and the gradients computed so far."""

    points: list[np.ndarray]
    gradients: list[np.ndarray]

    def with_gradient(self, gradient: np.ndarray) -> "Trail":
        return Trail(self.points, [*self.gradients, gradient])

    def products(self, preconditioner: Preconditioner) -> InnerProducts:
        steps, grad_diffs = self._differences()
        blocks = (
            steps,
            grad_diffs * preconditioner.diagonal,
            preconditioner.directions,
        )
        return InnerProducts(
            *(block @ grad_diffs.T for block in blocks), preconditioner.stiffness
        )

    def moved(
        self, move: DescentStep | BacktrackStep, preconditioner: Preconditioner
    ) -> "Trail":
        """Apply ``move`` and return the updated history, ending with the next trial point."""
        if isinstance(move, BacktrackStep):
            *points, rejected_point = self.points
            return Trail(
                [*points, points[-1] + move.share * (rejected_point - points[-1])],
                self.gradients[:-1],
            )
        steps, grad_diffs = self._differences()
        update = (
            move.steps @ steps
            + (move.changes @ grad_diffs) * preconditioner.diagonal
            + move.directions @ preconditioner.directions
        )
        return Trail(
            [*self.points[-HISTORY_SIZE:], self.points[-1] - update],
            self.gradients[-HISTORY_SIZE:],
        )

    def _differences(self) -> tuple[np.ndarray, np.ndarray]:
        return np.diff(self.points, axis=0), np.vstack(
            [np.diff(self.gradients, axis=0), self.gradients[-1]]
        )
