"""Linear SVM training with Newton's method, on deduplicated rows weighted by count.

``LinearSVC`` is binary only, needs hundreds of passes per class pair and does not report its
optimality gap. Here one pass covers all pairs: it sums the derivatives of a smoothed hinge loss
(Chen and Mangasarian, 1996) for a Newton step, and the terms of the dual objective. The dual is a
lower bound on the optimum, so stopping on the duality gap guarantees the requested tolerance.

A ``point`` is a parameter vector: a hyperplane's weights followed by its intercept.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fitloom.models.blocks import Block, RowBlocks, iter_slices, training_blocks
from fitloom.models.examples import distinct_rows, prepare_training_rows
from fitloom.models.svm import Hyperplane, LinearSvm

_MAX_PASSES = 200
_MAX_CLASSES = 100

# Every pass evaluates these fractions of the Newton step, so the line search needs no extra pass.
_STEP_SIZES = (1, 1 / 2, 1 / 6, 0)
_FIRST_SMOOTHING, _SHARPENING = 0.25, 3

_SLICE_ROWS = 16_384


def fit_linear_svm(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int,
    c: float = 1.0,
    tolerance: float = 1e-4,
) -> LinearSvm:
    """Minimize ``|w|^2 / 2 + c * sum(hinge loss)`` for each pair of classes present in the data.

    The intercept is not regularized. Raises ``RuntimeError`` unless every objective converges to
    within the relative ``tolerance`` of its optimum.
    """
    if classes > _MAX_CLASSES:
        raise ValueError(
            f"a hyperplane per pair suits up to {_MAX_CLASSES} classes, not {classes}"
        )
    with distinct_rows(df, features, label, classes) as deduped:
        class_ids = sorted(deduped.class_sizes)
        solvers = [
            _Search(pair, len(features), c, tolerance)
            for pair in combinations(class_ids, 2)
        ]
        weighted_rows = prepare_training_rows(
            deduped.rows, [*deduped.inputs, "copies"], "label"
        )
        with training_blocks(weighted_rows) as blocks:
            _optimize_until_converged(blocks, solvers)
    planes = (solver.hyperplane(deduped.class_sizes) for solver in solvers)
    return LinearSvm(tuple(features), tuple(class_ids), tuple(planes))


def _optimize_until_converged(blocks: RowBlocks, solvers: list["_Search"]) -> None:
    passes = 0
    while active := [solver for solver in solvers if solver.gap > solver.tolerance]:
        if passes == _MAX_PASSES:
            gap = max(solver.gap for solver in active)
            raise RuntimeError(
                f"after {passes} passes a hyperplane may still be {gap:.2g} above its optimum; "
                "scale the features, or allow a larger tolerance"
            )
        results = _evaluate_trials(
            blocks, [trial for solver in active for trial in solver.trials()]
        )
        for solver in active:
            solver.advance(
                [result for result in results if result.trial.pair == solver.pair]
            )
        passes += 1


class _Trial(NamedTuple):
    pair: tuple[int, int]
    point: np.ndarray
    smoothing: float


class _TrialResult(NamedTuple):
    """A trial's total hinge and smoothed losses, and the derivatives of the smoothed loss.

    ``pulls`` holds each class's contribution to the negative gradient; ``curvature`` is the
    Hessian.
    """

    trial: _Trial
    hinge: float
    smooth: float
    pulls: np.ndarray
    curvature: np.ndarray


def _evaluate_trials(blocks: RowBlocks, trials: Sequence[_Trial]) -> list[_TrialResult]:
    """Evaluate all trials in a single pass."""
    n_params, results = len(trials[0].point), []
    shape = (len(trials), 2, 2 + n_params + n_params * n_params)
    sums = blocks.sum_blocks(partial(_block_sums, trials), math.prod(shape)).reshape(
        shape
    )
    for trial, class_sums in zip(trials, sums):
        losses, neg_grads, hessians = np.split(class_sums, [2, 2 + n_params], axis=1)
        hessian = hessians.sum(axis=0).reshape(n_params, n_params)
        results.append(_TrialResult(trial, *losses.sum(axis=0), neg_grads, hessian))
    return results


def _block_sums(trials: Sequence[_Trial], block: Block) -> np.ndarray:
    """Aggregate ``_class_sums`` over a block for each trial and each class in its pair."""
    class_ids = {class_id for trial in trials for class_id in trial.pair}
    total = 0
    for rows, labels, _ in iter_slices(block, _SLICE_ROWS):
        class_rows = {
            class_id: rows.compress(labels == class_id, axis=1)
            for class_id in class_ids
        }
        terms = (
            (trial, *class_sign)
            for trial in trials
            for class_sign in zip(trial.pair, (-1, 1))
        )
        total += np.array(
            [
                _class_sums(trial, class_rows[class_id], sign)
                for trial, class_id, sign in terms
            ]
        )
    return total


def _class_sums(trial: _Trial, rows: np.ndarray, sign: int) -> np.ndarray:
    """Sum the hinge loss, smoothed loss, negative gradient and Hessian for one class.

    ``rows`` has shape ``(n_features + 1, n_rows)``: the features followed by the row counts.
    """
    counts = rows[-1]
    signed_x = sign * np.vstack([rows[:-1], np.ones_like(counts)])
    smoothing_term = 2 * trial.smoothing**2
    margin_violation = 1 - trial.point @ signed_x
    root = np.sqrt(margin_violation * margin_violation + 2 * smoothing_term)
    hinge = counts * np.maximum(margin_violation, 0)
    smoothed = hinge + counts * smoothing_term / (root + np.abs(margin_violation))
    hessian = (signed_x * (counts * smoothing_term / (root * root * root))) @ signed_x.T
    return np.hstack(
        [hinge.sum(), smoothed.sum(), signed_x @ (smoothed / root), hessian.ravel()]
    )


class _Search:
    """A Newton solver for one class pair that tracks the best point and bounds on the optimum."""

    def __init__(
        self, pair: tuple[int, int], width: int, c: float, tolerance: float
    ) -> None:
        self.pair = pair
        self.c = c
        self.tolerance = tolerance
        self.penalised = np.append(np.ones(width), 0.0)
        self.point, self.newton, self.best = np.zeros((3, width + 1))
        self.reach, self.smoothing = 1.0, _FIRST_SMOOTHING
        self.lower_bound, self.upper_bound = 0.0, np.inf

    @property
    def gap(self) -> float:
        return self.upper_bound / self.lower_bound - 1 if self.lower_bound else np.inf

    def trials(self) -> list[_Trial]:
        points = (
            self.point + step_size * self.reach * self.newton
            for step_size in _STEP_SIZES
        )
        return [_Trial(self.pair, point, self.smoothing) for point in points]

    def advance(self, results: Sequence[_TrialResult]) -> None:
        """Tighten the bounds, move to the best trial point and compute the next Newton step."""
        for result in results:
            self.lower_bound = max(
                self.lower_bound, _dual_objective(*self.c * result.pulls)
            )
            objective = self._objective(result.trial.point, result.hinge)
            if objective < self.upper_bound:
                self.best, self.upper_bound = result.trial.point, objective

        selected = min(
            results,
            key=lambda result: self._objective(result.trial.point, result.smooth),
        )
        self.point = selected.trial.point
        gradient = self.penalised * self.point - self.c * selected.pulls.sum(axis=0)
        hessian = np.diag(self.penalised) + self.c * selected.curvature
        self.newton = -np.linalg.solve(hessian, gradient)
        # Reduce smoothing while its error exceeds both the tolerance and a step's predicted gain.
        smoothing_error = self.c * (selected.smooth - selected.hinge)
        reduce_smoothing = smoothing_error > max(
            -gradient @ self.newton, self.tolerance * self.upper_bound
        )
        if reduce_smoothing:
            self.smoothing /= _SHARPENING
        # Backtrack with a smaller step if every nonzero step size overshot.
        overshot = selected is results[-1] and not reduce_smoothing
        self.reach = self.reach * _STEP_SIZES[-2] / 3 if overshot else 1.0

    def hyperplane(self, class_sizes: dict[int, int]) -> Hyperplane:
        *weights, intercept = self.best.tolist()
        n_train = sum(class_sizes[class_id] for class_id in self.pair)
        return Hyperplane(*self.pair, weights, intercept, n_train, self.upper_bound)

    def _objective(self, point: np.ndarray, loss: float) -> float:
        return float((point * point) @ self.penalised / 2 + self.c * loss)


def _dual_objective(neg_grad_a: np.ndarray, neg_grad_b: np.ndarray) -> float:
    """Return the dual objective, a lower bound on the optimum.

    Dual feasibility requires rescaling both classes' multipliers (alphas) to have equal sums.
    """
    alpha_sum_a = -neg_grad_a[-1]
    alpha_sum_b = neg_grad_b[-1]
    if min(alpha_sum_a, alpha_sum_b) <= 0:
        return 0.0
    direction = neg_grad_a[:-1] / alpha_sum_a + neg_grad_b[:-1] / alpha_sum_b
    squared_norm = direction @ direction
    alpha_sum = min(
        alpha_sum_a, alpha_sum_b, 2 / squared_norm if squared_norm else np.inf
    )
    return float(2 * alpha_sum - alpha_sum * alpha_sum * squared_norm / 2)
