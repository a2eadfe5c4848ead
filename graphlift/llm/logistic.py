"""Logistic regression on the dense features of a bounded training sample."""

from collections.abc import Callable

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-9
# Maximum residual norm of an inexact Newton step, relative to the gradient norm.
_CG_TOLERANCE = 0.01


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(margin / 2))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit logistic regression with damped Newton steps and L2 regularization towards ``prior``."""
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def loss(weights: np.ndarray) -> float:
        margin = features @ weights
        log_loss = np.logaddexp(0, margin).sum() - labels @ margin
        return log_loss + ridge / 2 * np.square(weights - prior).sum()

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + ridge * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge * np.eye(
            len(prior)
        )
        return np.linalg.solve(hessian, gradient)

    return _minimize_loss(loss, newton_step, prior)


def fit_pairwise(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit logistic regression on the feature differences between rows ``winners`` and ``losers``.

    The differences are never materialized, so feature memory scales with rows rather than pairs.
    """

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        scores = features @ weights
        return scores[winners] - scores[losers]

    def sum_weighted_diffs(pair_weights: np.ndarray) -> np.ndarray:
        winner_totals, loser_totals = (
            np.bincount(indices, pair_weights, len(features))
            for indices in (winners, losers)
        )
        return (winner_totals - loser_totals) @ features

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -compute_margins(weights)).sum()
            + ridge / 2 * weights @ weights
        )

    def newton_step(weights: np.ndarray) -> np.ndarray:
        error_probs = sigmoid(-compute_margins(weights))
        gradient = ridge * weights - sum_weighted_diffs(error_probs)
        variance = error_probs * (1 - error_probs)
        return _solve_conjugate_gradient(
            lambda v: sum_weighted_diffs(variance * compute_margins(v)) + ridge * v,
            gradient,
        )

    return _minimize_loss(loss, newton_step, np.zeros(features.shape[1]))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``A @ x = rhs`` for positive definite ``A``, where ``matvec(v)`` returns ``A @ v``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(len(rhs)):
        if (residual_norm_sq := residual @ residual) <= _CG_TOLERANCE**2 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution


def _minimize_loss(
    loss: Callable[[np.ndarray], float],
    newton_step: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
) -> np.ndarray:
    for _ in range(_MAX_STEPS):
        step = newton_step(weights)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss and np.abs(step).max() > _TOLERANCE:
            step /= 2
        if np.abs(step).max() <= _TOLERANCE:
            break
        weights = weights - step
    return weights
