"""Minimize a regularized hinge loss over weights that may be distributed across a cluster.

The hinge is smoothed by a softplus whose temperature is annealed as the optimizer converges. Steps use
vector-free L-BFGS (Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce", 2014): the optimizer sees
only inner products, which are additive over any partitioning of the terms, and returns coefficients that
each partition applies to its local ``vectors``. Each pass also yields a feasible point of the dual problem,
whose value is a lower bound on the objective, so the duality gap serves as the stopping criterion.

An example's dual variable (``pull`` in field and constant names) is the magnitude of the derivative of its
smoothed loss: near the cost C if it violates the margin, and near 0 otherwise.
"""

import math
from typing import NamedTuple

import numpy as np

_FIRST_TEMPERATURE, _COOLING = 0.1, 0.65
# Without this floor, repeated warm starts would keep lowering the temperature and slow convergence.
_MIN_INITIAL_TEMPERATURE = 0.025
# The temperature is lowered once smoothing accounts for this fraction of the duality gap.
_COOLING_FRACTION = 0.7
_PRECONDITIONER_STRENGTH = 0.7
# The L-BFGS history holds 20 steps, plus one slot for the latest step until it is accepted.
_HISTORY_SLOTS = 21
_SUFFICIENT_DECREASE = 1e-4
_ABSOLUTE_TOLERANCE = 0.005
# Relative changes in the loss below this are indistinguishable from rounding error in its sum.
_NOISE_TOLERANCE = 1e-6
_EPSILON = 1e-12
# Small enough for the matrix products to stay in the CPU cache and not trigger BLAS multithreading.
_TERM_CHUNK_SIZE = 512

# Row indices of ``vectors``, which has one column per term. The base is the last accepted iterate.
BEST, _BASE, TRIAL, _DUAL, POSITIVE_PULL, NEGATIVE_PULL = range(6)
_STEPS = slice(6, 6 + _HISTORY_SLOTS)
_CHANGES = slice(_STEPS.stop, _STEPS.stop + _HISTORY_SLOTS)
_GRADIENT, _BASE_GRADIENT, N_VECTORS = range(_CHANGES.stop, _CHANGES.stop + 3)
_DUAL_BASIS = slice(_DUAL, NEGATIVE_PULL + 1)
_SLOPES = slice(_CHANGES.start, N_VECTORS)


class Trial(NamedTuple):
    """One SVM's parameters for a pass, excluding its weights. Rows where ``reserved`` equals ``left_out`` are skipped."""

    machine: int
    label: int
    left_out: int
    cost: float
    temperature: float
    intercept: float


class PassStats(NamedTuple):
    """Sums over the examples, evaluated at the trial weights."""

    hinge_loss: float
    smooth_loss: float
    smoothing_gap: float
    positive_pull: float
    negative_pull: float


class SearchUpdate(NamedTuple):
    """The optimizer's update after a pass. The next step is scaled so that no weight changes by more than 1."""

    is_best: bool
    is_base: bool
    of_dual_basis: np.ndarray
    of_steps: np.ndarray
    of_slopes: np.ndarray
    least_divisor: float = 1.0


def absorb(vectors: np.ndarray, slot: int, penalty: float = 1.0) -> None:
    """Compute the trial gradient, and store the weight and gradient differences from the base in ``slot``."""
    vectors[_GRADIENT] = (
        penalty * vectors[TRIAL] - vectors[POSITIVE_PULL] + vectors[NEGATIVE_PULL]
    )
    vectors[_STEPS][slot] = vectors[TRIAL] - vectors[_BASE]
    vectors[_CHANGES][slot] = vectors[_GRADIENT] - vectors[_BASE_GRADIENT]


def inner_products(vectors: np.ndarray) -> np.ndarray:
    """Return all inner products that the optimizer needs as one flat array."""

    def compute_products(chunk: np.ndarray) -> np.ndarray:
        pairs = (
            (chunk[_DUAL_BASIS],) * 2,
            (chunk[_STEPS], chunk[_SLOPES]),
            (chunk[_CHANGES] * _diagonal_preconditioner(chunk), chunk[_SLOPES]),
        )
        return np.concatenate(
            [
                [chunk[TRIAL] @ chunk[TRIAL]],
                *((left @ right.T).ravel() for left, right in pairs),
            ]
        )

    return sum(
        map(
            compute_products,
            np.split(
                vectors,
                range(_TERM_CHUNK_SIZE, vectors.shape[1], _TERM_CHUNK_SIZE),
                axis=1,
            ),
        )
    )


def longest_step(vectors: np.ndarray, move: SearchUpdate) -> np.ndarray:
    return np.abs(_compute_step(vectors, move)).max(
        initial=move.least_divisor, keepdims=True
    )


def advance(vectors: np.ndarray, move: SearchUpdate, divisor: float) -> None:
    vectors[_DUAL] = move.of_dual_basis @ vectors[_DUAL_BASIS]
    if move.is_best:
        vectors[BEST] = vectors[TRIAL]
    if move.is_base:
        vectors[[_BASE, _BASE_GRADIENT]] = vectors[[TRIAL, _GRADIENT]]
    vectors[TRIAL] += _compute_step(vectors, move) / divisor


class HingeOptimizer:
    """Optimizer for one binary SVM. Stores only the vectors of the ``intercept``, which isn't regularized."""

    def __init__(self, n_positive: int, n_negative: int, tolerance: float):
        self.tolerance = tolerance
        self.temperature = _FIRST_TEMPERATURE
        # Start from the best constant prediction: the majority class, with just enough margin.
        log_odds = math.log((n_positive + 1) / (n_negative + 1))
        self.intercept = np.zeros((N_VECTORS, 1))
        self.intercept[TRIAL] = math.copysign(1, log_odds) + self.temperature * log_odds

        self.objective = math.inf
        self.lower_bound = 0.0
        self._dual_mass = 0.0
        self._base_value: float | None = None
        self._history: list[int] = []

    def resume(self, intercept: float, temperature: float) -> None:
        """Warm-start from the intercept and temperature of a previous run."""
        self.intercept[TRIAL], self.temperature = intercept, max(
            temperature, _MIN_INITIAL_TEMPERATURE
        )

    @property
    def converged(self) -> bool:
        """Whether the duality gap proves that the best objective is within tolerance of the minimum."""
        return (
            self.objective
            <= (1 + self.tolerance) * self.lower_bound + _ABSOLUTE_TOLERANCE
        )

    @property
    def free_slot(self) -> int:
        return min(set(range(_HISTORY_SLOTS)) - set(self._history))

    def step(self, stats: PassStats, vectors: np.ndarray) -> list[int]:
        """Advance to the next trial, given the vectors of all terms. Return the modified rows that later steps read."""
        slot = self.free_slot
        absorb(vectors, slot)
        move = self.answer(stats, inner_products(vectors))
        (divisor,) = np.maximum(
            longest_step(vectors, move), longest_step(self.intercept, move)
        )
        advance(vectors, move, divisor)
        advance(self.intercept, move, divisor)
        return [
            BEST,
            _BASE,
            TRIAL,
            _DUAL,
            _BASE_GRADIENT,
            _STEPS.start + slot,
            _CHANGES.start + slot,
        ]

    def answer(self, stats: PassStats, products: np.ndarray) -> SearchUpdate:
        """Compute the next update from the pass statistics and the terms' :func:`inner_products` after :func:`absorb`."""
        slot = self.free_slot
        self.intercept[[POSITIVE_PULL, NEGATIVE_PULL], 0] = (
            stats.positive_pull,
            stats.negative_pull,
        )
        absorb(self.intercept, slot, penalty=0.0)
        penalty = products[0] / 2
        dual_products = products[1:10].reshape(3, 3)
        step_products, grad_diff_products = (products + inner_products(self.intercept))[
            10:
        ].reshape(2, _HISTORY_SLOTS, -1)

        objective = penalty + stats.hinge_loss
        smooth_objective = penalty + stats.smooth_loss
        dual_coefs = self._raise_lower_bound(stats, dual_products)
        move = SearchUpdate(
            objective < self.objective,
            False,
            dual_coefs,
            np.zeros(_HISTORY_SLOTS),
            np.zeros(_HISTORY_SLOTS + 2),
        )
        self.objective = min(self.objective, objective)
        if (base_value := self._base_value) is not None:
            if step_products[slot, slot] > _EPSILON:
                self._history = [*self._history, slot][1 - _HISTORY_SLOTS :]
            expected_decrease = -step_products[slot, -1]
            if (
                expected_decrease > _NOISE_TOLERANCE * base_value
                and smooth_objective
                > base_value - _SUFFICIENT_DECREASE * expected_decrease
            ):
                # The step failed the Armijo condition. Backtrack using quadratic interpolation.
                move.of_steps[slot] = (
                    np.clip(
                        expected_decrease
                        / (2 * (smooth_objective - base_value + expected_decrease)),
                        0.1,
                        0.5,
                    )
                    - 1
                )
                return move
            duality_gap = max(
                objective - self.lower_bound, self.tolerance * self.lower_bound
            )
            if stats.smoothing_gap > _COOLING_FRACTION * duality_gap:
                # Smoothing now dominates the duality gap. Lower the temperature and re-evaluate the same weights.
                self.temperature *= _COOLING
                self._base_value = None
                return move
        self._base_value = smooth_objective
        return self._descend(
            move._replace(is_base=True), step_products, grad_diff_products
        )

    def _raise_lower_bound(self, stats: PassStats, products: np.ndarray) -> np.ndarray:
        """Move the best dual point towards this pass's dual variables, rescaled so that both classes have equal sums."""
        dual_coefs = np.array([1.0, 0.0, 0.0])
        balanced_mass = min(stats.positive_pull, stats.negative_pull)
        if balanced_mass > 0:
            direction = np.array(
                [
                    -1,
                    balanced_mass / stats.positive_pull,
                    -balanced_mass / stats.negative_pull,
                ]
            )
            mass_delta = 2 * balanced_mass - self._dual_mass
            step_size = np.clip(
                (mass_delta - dual_coefs @ products @ direction)
                / max(direction @ products @ direction, _EPSILON),
                0,
                1,
            )
            dual_coefs += step_size * direction
            self._dual_mass += step_size * mass_delta
            self.lower_bound = self._dual_mass - dual_coefs @ products @ dual_coefs / 2
        return dual_coefs

    def _descend(
        self,
        move: SearchUpdate,
        step_products: np.ndarray,
        grad_diff_products: np.ndarray,
    ) -> SearchUpdate:
        """Compute the L-BFGS direction: the negative gradient times the inverse Hessian estimated from the history."""
        slots = self._history
        move.of_slopes[_HISTORY_SLOTS] = -1
        if not slots:
            return move._replace(least_divisor=_EPSILON)
        curvatures = np.triu(step_products[np.ix_(slots, slots)])
        move.of_slopes[slots] = alphas = np.linalg.solve(
            curvatures, step_products[slots, _HISTORY_SLOTS]
        )
        move.of_slopes[:] *= (
            curvatures[-1, -1] / grad_diff_products[slots[-1], slots[-1]]
        )
        corrections = (
            np.diag(curvatures) * alphas + grad_diff_products[slots] @ move.of_slopes
        )
        move.of_steps[slots] = -np.linalg.solve(
            curvatures.T[::-1, ::-1], corrections[::-1]
        )[::-1]
        return move


def _compute_step(vectors: np.ndarray, move: SearchUpdate) -> np.ndarray:
    gradient_component = np.einsum("i,ij", move.of_slopes, vectors[_SLOPES])
    return (
        np.einsum("i,ij", move.of_steps, vectors[_STEPS])
        + _diagonal_preconditioner(vectors) * gradient_component
    )


def _diagonal_preconditioner(vectors: np.ndarray) -> np.ndarray:
    """Scale down the steps of terms that occur in many margin violations, since they have the highest curvature."""
    return (
        1 + vectors[POSITIVE_PULL] + vectors[NEGATIVE_PULL]
    ) ** -_PRECONDITIONER_STRENGTH
