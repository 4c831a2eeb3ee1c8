"""The solver used to minimise every logistic loss, regardless of data size.

Implements L-BFGS (Nocedal, "Updating Quasi-Newton Matrices with Limited Storage", 1980). The initial
Hessian approximation in each iteration assumes that a row's levels in different groups are independent.
This requires only per-level curvatures and reduces the number of passes over the data to about ten.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from shelfrank.models.logistic.design import DesignMatrix

MAX_ITERATIONS = 100

_HISTORY_SIZE = 6
_SUFFICIENT_DECREASE = 1e-4
_ROUNDING_TOLERANCE = 1e-12
_INNER_ITERATIONS = 500
_INNER_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LossExpansion:
    """The loss and its derivatives at given terms, excluding the penalty on the design's weights.

    `slopes` and `curvatures` are the first and second derivatives with respect to each level's term.
    `shift_curvature` is the second derivative with respect to a uniform shift of all margins.
    """

    value: float
    slopes: np.ndarray
    curvatures: np.ndarray
    shift_curvature: float

    @staticmethod
    def shape(design: DesignMatrix) -> tuple[int, int]:
        """Return the shape of the sums: slope and curvature rows, plus a last column for the scalars."""
        return 2, len(design.keys) + 1

    @classmethod
    def from_sums(cls, sums: np.ndarray) -> LossExpansion:
        """Unpack an array with the layout described by `shape`."""
        return cls(sums[0, -1], sums[0, :-1], sums[1, :-1], sums[1, -1])


@dataclass(frozen=True)
class OptimisationResult:
    """The final weights, the number of passes over the data, and whether the solver converged."""

    weights: np.ndarray
    iterations: int
    converged: bool


def minimise(
    design: DesignMatrix,
    evaluate_loss: Callable[[np.ndarray], LossExpansion],
    l2_reg: float,
    tolerance: float,
    max_iterations: int,
) -> OptimisationResult:
    """Minimise a loss plus `l2_reg / 2` times the sum of squared weights, excluding the intercept.

    `evaluate_loss` makes one pass over the data at the given terms. The fit has converged when the next
    step would change every weight by less than `tolerance`.
    """
    penalty = np.append(0.0, np.full(len(design.cells) - 1, l2_reg))
    weights, step, gradient = np.zeros((3, len(design.cells)))
    best_objective = np.inf
    history = deque(maxlen=_HISTORY_SIZE)
    for iteration in range(1, max_iterations + 1):
        trial_weights = weights + step
        expansion = evaluate_loss(design.terms(trial_weights))
        objective = expansion.value + penalty @ trial_weights**2 / 2
        if (
            objective
            > best_objective
            + _SUFFICIENT_DECREASE * (gradient @ step)
            + _ROUNDING_TOLERANCE
        ):
            step = step / 4
            continue
        gradient_delta = (
            design.by_weight(expansion.slopes) + penalty * trial_weights - gradient
        )
        weights = trial_weights
        best_objective = objective
        gradient = gradient + gradient_delta
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        step = -_quasi_newton_direction(
            gradient,
            history,
            lambda vector: _solve_conjugate_gradient(
                design, expansion, penalty, vector
            ),
        )
        if np.abs(step).max() < tolerance:
            return OptimisationResult(weights + step, iteration, converged=True)
    return OptimisationResult(weights, max_iterations, converged=False)


def _quasi_newton_direction(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion on `gradient`. `precondition` applies the initial inverse Hessian."""
    vector, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector -= alphas[-1] * gradient_delta
    vector = precondition(vector)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector += (alpha - gradient_delta @ vector / (step @ gradient_delta)) * step
    return vector


def _solve_conjugate_gradient(
    design: DesignMatrix, expansion: LossExpansion, penalty: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve `H @ x = rhs` by conjugate gradients, where H is the Hessian assuming independent groups."""
    groups = design.level_group
    curvatures = expansion.curvatures
    curvature_fractions = curvatures / np.bincount(groups, curvatures)[groups]

    def apply_hessian(vector: np.ndarray) -> np.ndarray:
        terms = design.terms(vector)
        group_means = np.bincount(groups, curvature_fractions * terms)
        by_level = (
            curvatures * (terms - group_means[groups])
            + expansion.shift_curvature * group_means.sum() * curvature_fractions
        )
        return design.by_weight(by_level) + penalty * vector

    diagonal = design.by_weight(curvatures) + penalty
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    for _ in range(_INNER_ITERATIONS):
        if error <= _INNER_TOLERANCE * initial_error:
            break
        hessian_product = apply_hessian(direction)
        step_size = error / (direction @ hessian_product)
        solution += step_size * direction
        residual -= step_size * hessian_product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution
