"""Ordinal regression with a cumulative logit link (McCullagh, 1980)."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from portal_lake.llm.text_features import SparseRows

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class CumulativeLink:
    """Models ``P(level > k) = sigmoid(features @ weights - thresholds[k])``, with strictly increasing thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        num_features: int,
        levels: np.ndarray,
        penalty: float,
        iterations: int,
    ) -> "CumulativeLink":
        """Fit by maximum likelihood with an L2 regularisation term of ``penalty * ||weights||^2 / 2``.

        ``levels`` holds zero-based ordinal labels, and every level must occur at least once.
        """
        cdf = np.cumsum(np.bincount(levels))[:-1] / max(len(levels), 1)
        if not len(cdf):
            return cls(np.zeros(num_features), cdf)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            return cls(params[:num_features], params[num_features:]).loss(
                features, levels, penalty
            )

        solution = _minimise(
            objective,
            np.concatenate([np.zeros(num_features), np.log(cdf / (1 - cdf))]),
            iterations,
        )
        return cls(solution[:num_features], solution[num_features:])

    def loss(
        self, features: SparseRows, levels: np.ndarray, penalty: float
    ) -> tuple[float, np.ndarray]:
        """Return the penalised negative log-likelihood and its gradient with respect to weights, then thresholds.

        The loss is infinite unless the thresholds are strictly increasing, which enforces their ordering.
        """
        edges = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        if (np.diff(edges) <= 0).any():
            return np.inf, np.empty(0)
        score = features.times(self.weights)
        lower = edges[levels]
        upper = edges[levels + 1]
        # Use the numerically stable form sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)).
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, lower - score)
            + np.logaddexp(0, score - upper)
            - np.log(gap_factor)
        )
        prob_below = _sigmoid(lower - score)
        prob_above = _sigmoid(score - upper)
        gap_grad = 1 / gap_factor - 1
        edge_grad = np.bincount(levels, prob_below + gap_grad, len(edges))
        edge_grad -= np.bincount(levels + 1, prob_above + gap_grad, len(edges))
        weight_grad = (
            features.transposed_times(prob_above - prob_below, len(self.weights))
            + penalty * self.weights
        )
        return loss.sum() + penalty * _dot(
            self.weights, self.weights
        ) / 2, np.concatenate([weight_grad, edge_grad[1:-1]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the dot product on a single thread so that fits are reproducible across machines."""
    return np.einsum("i,i", left, right)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        params = params + step
        if loss - trial[0] <= _TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.sqrt(_dot(gradient, gradient)), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction
