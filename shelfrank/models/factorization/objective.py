"""The matrix factorization objective and its normal equations.

With the other side's factors held fixed, one id's optimal vector x solves `A x = b`. Both `A` and `b`
are sums over the id's feedback, so partial sums can be computed in different tasks and merged. A
"system" here is the k x (k + 1) augmented matrix `[A | b]`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_FACTORS = 20
L2_REG = 0.02


@dataclass(frozen=True)
class Objective:
    """Squared error plus `l2_reg` times the squared L2 norm of every factor vector.

    Implicit feedback follows Hu, Koren and Volinsky (2008): purchased pairs have target 1 and weight
    `1 + confidence * value`, and all other pairs have target 0 and weight 1. Explicit feedback
    follows Zhou et al. (2008): it fits the observed values, ignores unobserved pairs, and scales
    each vector's penalty by its number of observations.
    """

    num_factors: int = NUM_FACTORS
    l2_reg: float = L2_REG
    implicit: bool = True
    confidence: float = 40.0

    @property
    def system_shape(self) -> tuple[int, int]:
        """The shape of one id's system."""
        return self.num_factors, self.num_factors + 1

    def add_feedback(
        self,
        systems: np.ndarray,
        system_indices: np.ndarray,
        fixed_indices: np.ndarray,
        values: np.ndarray,
        fixed_factors: np.ndarray,
    ) -> None:
        """Add each observation `i` to `systems[system_indices[i]]`, using `fixed_factors[fixed_indices[i]]`."""
        if self.implicit:
            weights = self.confidence * values
            targets = 1.0 + self.confidence * values
        else:
            weights, targets = np.ones(len(values)), values
        sort_order = np.argsort(system_indices, kind="stable")
        degrees = np.bincount(system_indices)
        offsets = np.cumsum(degrees) - degrees

        # Systems with the same number of observations share one batched matrix multiplication.
        for degree in np.unique(degrees[degrees > 0]):
            batch_indices = np.flatnonzero(degrees == degree)
            rows = sort_order[offsets[batch_indices, None] + np.arange(degree)]
            vectors = fixed_factors[fixed_indices[rows]]
            weighted = np.concatenate(
                [vectors * weights[rows, None], targets[rows, None]], axis=2
            )
            systems[batch_indices] += vectors.transpose(0, 2, 1) @ weighted
            if not self.implicit:
                systems[batch_indices] += (
                    degree * self.l2_reg * np.eye(*self.system_shape)
                )

    def solve(self, systems: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """Solve each fully aggregated system. `gram` is the Gram matrix of all factors on the fixed side."""
        shared_term = (
            gram + self.l2_reg * np.eye(self.num_factors) if self.implicit else 0.0
        )
        return np.linalg.solve(systems[:, :, :-1] + shared_term, systems[:, :, -1:])[
            :, :, 0
        ]
