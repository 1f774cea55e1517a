"""L2-regularised logistic regression, fitted by preconditioned L-BFGS with one pass over the data per step.

Rare one-hot features make the problem ill-conditioned, and MLlib's plain L-BFGS needs about 200 passes to converge.
Here each pass also accumulates an approximate Hessian as a preconditioner: full rows for a few *common* features, and
only the diagonal for the rest. Memory use stays linear in the number of features, and convergence takes roughly
12 to 24 passes.
"""

import math
import sys
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL
from lapsewatch.functions.constants import nested_literal
from lapsewatch.ml.fitting import TrainingSet
from lapsewatch.ml.preparation import NO_SLOT, Preparation
from lapsewatch.runtime import materialize, register_pickle_by_value

L2_PENALTY = 0.0005
GRADIENT_TOLERANCE = 1e-12
MAX_PASSES = 500
_N_COMMON_INDICATORS = 24
_LBFGS_HISTORY_SIZE = 20
_SMALL_STEP_THRESHOLD = 0.01

register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LogisticModel:
    """A fitted intercept and weights by feature index, with the iteration count and convergence status."""

    intercept: float
    weights: tuple[float, ...]
    iterations: int
    converged: bool

    def probability(self, preparation: Preparation) -> Column:
        """Return the churn probability for points encoded by ``preparation``."""
        n_numeric = len(preparation.numeric)
        slot_weights = nested_literal(self.weights[n_numeric:], "array<double>")
        terms = [
            F.col("numbers")[index] * weight
            for index, weight in enumerate(self.weights[:n_numeric])
        ]
        for index in range(len(preparation.vocabulary.features)):
            terms.append(
                F.coalesce(F.get(slot_weights, F.col("slots")[index]), F.lit(0.0))
            )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def _compute_partial_sums(
    coefficients: np.ndarray, common: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's log loss, gradient, Hessian diagonal and Hessian rows as one sparse vector.

    The intercept is coefficient 0.
    """
    width = len(coefficients)
    row_lookup = np.full(width, -1)
    row_lookup[common] = np.arange(len(common))
    sums = np.zeros(1 + (2 + len(common)) * width)
    loss, gradient, diagonal, hessian_rows = np.split(
        sums, [1, 1 + width, 1 + 2 * width]
    )
    for batch in batches:
        numbers, slots = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("numbers", "slots")
        )
        n_dense = 1 + numbers.shape[1]
        labels = batch[LABEL].to_numpy()
        indices = np.hstack(
            [np.tile(np.arange(n_dense), (len(batch), 1)), slots + n_dense]
        )
        values = np.hstack([np.ones((len(batch), 1)), numbers, slots != NO_SLOT])
        margin = (coefficients[indices] * values).sum(axis=1)
        probability = np.exp(-np.logaddexp(0, -margin))
        weighted_values = values * (probability * (1 - probability))[:, None]
        loss += (np.logaddexp(0, margin) - labels * margin).sum()
        np.add.at(
            gradient,
            indices.ravel(),
            (values * (probability - labels)[:, None]).ravel(),
        )
        # Lump the cross terms of a row's rare indicators onto the diagonal to keep the matrix positive semi-definite.
        is_rare = row_lookup[indices] < 0
        np.add.at(
            diagonal,
            indices[is_rare],
            (weighted_values * is_rare.sum(axis=1, keepdims=True))[is_rare],
        )
        for term, is_common in enumerate(~is_rare.T):
            offsets = (
                row_lookup[indices[is_common, term], None] * width + indices[is_common]
            )
            np.add.at(
                hessian_rows,
                offsets.ravel(),
                (weighted_values[is_common, term, None] * values[is_common]).ravel(),
            )
    yield pa.record_batch({"cell": np.flatnonzero(sums), "value": sums[sums != 0]})


class _ObjectiveState:
    """The regularised objective, gradient and approximate Hessian at one set of coefficients."""

    def __init__(
        self,
        points: DataFrame,
        n_rows: int,
        penalties: np.ndarray,
        common: np.ndarray,
        coefficients: np.ndarray,
    ):
        partial_sums = points.mapInArrow(
            partial(_compute_partial_sums, coefficients, common),
            "cell bigint, value double",
        )
        offsets, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
        means = np.zeros(1 + (2 + len(common)) * len(penalties))
        means[offsets.to_numpy()] = values.to_numpy() / n_rows
        gradient, diagonal, *hessian_rows = means[1:].reshape(-1, len(penalties))
        self.coefficients = coefficients
        self.objective = means[0] + penalties @ coefficients**2
        self.gradient = gradient + 2 * penalties * coefficients
        self._common = common
        self._rare = np.setdiff1d(np.arange(len(penalties)), common)
        self._corner = np.take(hessian_rows, common, axis=1) + np.diag(
            2 * penalties[common]
        )
        self._edge, self._diagonal = (
            np.take(hessian_rows, self._rare, axis=1),
            (diagonal + 2 * penalties)[self._rare],
        )

    def _solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve ``H x = rhs`` for the approximate Hessian ``H``, using the Schur complement of its diagonal block."""
        scaled = self._edge / self._diagonal
        solution = np.empty_like(rhs)
        reduced_rhs = rhs[self._common] - scaled @ rhs[self._rare]
        solution[self._common] = np.linalg.solve(
            self._corner - scaled @ self._edge.T, reduced_rhs
        )
        solution[self._rare] = (
            rhs[self._rare] - solution[self._common] @ self._edge
        ) / self._diagonal
        return solution

    def descent(self, history: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Compute the L-BFGS step by two-loop recursion over recent (step, gradient change) pairs."""
        step, alphas = -self.gradient, []
        for past_step, grad_delta in reversed(history):
            alphas.append(past_step @ step / (past_step @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = self._solve(step)
        for past_step, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (past_step @ grad_delta))
                * past_step
            )
        return step


def _select_common_coefficients(points: DataFrame, n_dense: int) -> np.ndarray:
    """Return the coefficient indices of the intercept, the numeric features and the most frequent indicators."""
    counts = (
        points.select(F.explode("slots").alias("slot"))
        .filter(F.col("slot") != NO_SLOT)
        .groupBy("slot")
        .count()
    )
    most_frequent = counts.orderBy(F.desc("count"), "slot").take(_N_COMMON_INDICATORS)
    return np.array([*range(n_dense), *(n_dense + row.slot for row in most_frequent)])


def fit_logistic(
    training: TrainingSet, penalty: float = L2_PENALTY, max_passes: int = MAX_PASSES
) -> LogisticModel:
    """Fit a logistic regression by minimising the mean log loss plus ``penalty`` times the sum of squared weights.

    The fit has converged once no component of the gradient exceeds ``GRADIENT_TOLERANCE`` in absolute value.
    """
    sizes = training.sizes
    if not min(sizes):
        raise ValueError("a logistic model needs training rows of both classes")
    points = materialize(training.points.select(LABEL, "numbers", "slots"))
    penalties = np.array([0.0] + [penalty] * training.preparation.model_width())
    common = _select_common_coefficients(points, 1 + len(training.preparation.numeric))
    evaluate = partial(_ObjectiveState, points, sum(sizes), penalties, common)

    best = evaluate(
        np.append(math.log(sizes.churned / sizes.stayed), np.zeros(len(penalties) - 1))
    )
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step, n_passes = best.descent(history), 1
    while (
        not (converged := bool(np.abs(best.gradient).max() <= GRADIENT_TOLERANCE))
        and n_passes < max_passes
    ):
        trial = evaluate(best.coefficients + step)
        n_passes = n_passes + 1
        if trial.objective > best.objective and not math.isclose(
            trial.objective, best.objective, rel_tol=1e-12
        ):
            step = step / 2
            continue
        # Exclude large steps from the history, as they give a poor estimate of the local curvature.
        if (
            np.abs(step).max() < _SMALL_STEP_THRESHOLD
            and step @ (trial.gradient - best.gradient) > 0
        ):
            history.append((step, trial.gradient - best.gradient))
        best, step = trial, trial.descent(history)
    intercept, *weights = best.coefficients.tolist()
    return LogisticModel(intercept, tuple(weights), n_passes, converged)
