"""Full-batch linear SVM solver with a guaranteed bound on the optimality gap.

At scale, cost is dominated by passes over the data, and first-order solvers need many of them.
The features here are low-dimensional, so Newton's method is affordable: it minimizes a smoothed
hinge loss, gradually reducing the smoothing, in about a dozen passes. Each pass also yields a
dual feasible point, which gives a lower bound on the objective. The solver stops once the duality
gap is within tolerance.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from postsieve.functions.arrow import to_matrix
from postsieve.operators.linear import L2_PENALTY, LinearModel
from postsieve.operators.partials import sum_over_partitions

TOLERANCE = 0.005
MAX_PASSES = 500


@dataclass(frozen=True)
class SvmFit:
    """A fitted model with its objective value and training accuracy."""

    model: LinearModel
    objective: float
    accuracy: float


@dataclass(frozen=True)
class _ObjectiveEvaluation:
    """Results of one pass: the fit, a dual bound, and the smoothed objective with derivatives."""

    fit: SvmFit
    lower_bound: float
    smoothed: float
    smoothing_error: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_svm(
    examples: DataFrame,
    width: int,
    penalty: float = L2_PENALTY,
    tolerance: float = TOLERANCE,
) -> SvmFit | None:
    """Minimize the mean hinge loss plus ``penalty / 2`` times the squared L2 norm of the weights.

    The intercept is not penalized. ``examples`` has ``feature`` and ``label`` columns and should be
    cached. Return ``None`` unless both classes are present.
    """
    params, step = np.zeros((2, width + 1))
    smoothing = 1.0
    best_loss = np.inf
    lower_bound = 0.0
    for _ in range(MAX_PASSES):
        evaluation = _evaluate_objective(examples, params + step, smoothing, penalty)
        if evaluation is None:
            return None
        lower_bound = max(lower_bound, evaluation.lower_bound)
        if evaluation.fit.objective - lower_bound <= tolerance:
            return evaluation.fit
        if evaluation.smoothed > best_loss:
            step = step / 4
            continue
        params = params + step
        best_loss = evaluation.smoothed
        step = -np.linalg.solve(evaluation.hessian, evaluation.gradient)
        expected_decrease = -evaluation.gradient @ step
        if evaluation.smoothing_error > max(2 * expected_decrease, tolerance / 2):
            smoothing /= 2
    raise RuntimeError(
        f"The SVM did not come within {tolerance} in {MAX_PASSES} passes."
    )


def _evaluate_objective(
    examples: DataFrame, params: np.ndarray, smoothing: float, penalty: float
) -> _ObjectiveEvaluation | None:
    """Evaluate the objective in one pass at ``params`` (the weights followed by the intercept)."""
    n_params = len(params)

    def accumulate_partition(batches, totals: np.ndarray) -> None:
        for batch in batches:
            is_spam = batch["label"].to_numpy() == 1
            rows = np.column_stack(
                [to_matrix(batch["feature"], n_params - 1), np.ones(len(is_spam))]
            )
            scores = rows @ params
            margin_violation = 1 - np.where(is_spam, scores, -scores)
            duals = (1 + np.tanh(margin_violation / smoothing / 2)) / 2
            row_stats = [
                ~is_spam,
                is_spam,
                (scores > 0) == is_spam,
                margin_violation.clip(min=0),
                smoothing * np.logaddexp(0, margin_violation / smoothing),
                duals * margin_violation,
            ]
            class_sums = np.stack([duals * ~is_spam, duals * is_spam]) @ rows
            loss_hessian = rows.T * (duals * (1 - duals) / smoothing) @ rows
            totals += np.concatenate(
                [np.sum(row_stats, axis=1), *class_sums, *loss_hessian]
            )

    totals = sum_over_partitions(
        examples, accumulate_partition, (6 + (2 + n_params) * n_params,)
    )
    n_ham, n_spam = totals[:2]
    if not (n_ham and n_spam):
        return None
    means = totals / (n_ham + n_spam)
    accuracy, hinge, smoothed_hinge, weighted_violation = means[2:6].tolist()
    ham_sum, spam_sum, *loss_hessian = means[6:].reshape(-1, n_params)
    weights = params[:-1]
    penalty_term = float(penalty / 2 * weights @ weights)
    model = LinearModel("svm", weights, float(params[-1]), int(n_ham + n_spam))
    return _ObjectiveEvaluation(
        fit=SvmFit(model, hinge + penalty_term, accuracy),
        lower_bound=_compute_dual_objective(ham_sum, spam_sum, penalty),
        smoothed=smoothed_hinge + penalty_term,
        smoothing_error=hinge - weighted_violation,
        gradient=np.append(penalty * weights, 0) + ham_sum - spam_sum,
        hessian=np.array(loss_hessian) + penalty * np.eye(n_params),
    )


def _compute_dual_objective(
    ham_sum: np.ndarray, spam_sum: np.ndarray, penalty: float
) -> float:
    """Compute the dual objective from each class's dual-weighted sum of rows.

    The dual variables are scaled down so that both classes have equal mass, as feasibility requires.
    """
    max_mass = min(ham_sum[-1], spam_sum[-1])
    if max_mass <= 0:
        return 0.0
    direction = spam_sum[:-1] / spam_sum[-1] - ham_sum[:-1] / ham_sum[-1]
    quadratic_coef = direction @ direction / (2 * penalty)
    optimal_mass = min(max_mass, 1 / quadratic_coef) if quadratic_coef else max_mass
    return 2 * optimal_mass - optimal_mass**2 * quadratic_coef
