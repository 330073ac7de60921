"""A binary linear-chain conditional random field (Lafferty et al., 2001).

The score of a label sequence is the sum of the unary scores of items labelled 1, plus ``coupling``
for each adjacent pair with the same label. An item's unary score is linear in its own features and
those of both neighbours, with edge padding at sequence boundaries. Sequences are batched as
consecutive rows with an array of ``lengths``.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from holdfast.llm.texts import segment_offsets

_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class ChainCRF:
    """A binary CRF with one row of ``weights`` each for the previous, current and next item."""

    weights: np.ndarray
    bias: float = 0.0
    coupling: float = 0.0

    def evidence(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's unary score for label 1."""
        # Unlike a BLAS product, the result does not depend on an item's position in the batch.
        partial_scores = np.einsum(
            "kf,nf->kn", self.weights, features.astype(float, copy=False)
        )
        return self.bias + np.take_along_axis(
            partial_scores, _get_neighbour_indices(lengths), axis=1
        ).sum(axis=0)

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1."""
        unary_scores = self.evidence(features, lengths)
        forward, backward = _forward_backward(unary_scores, lengths, self.coupling)
        return _sigmoid(forward + backward - unary_scores)


def fit_chain_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float
) -> ChainCRF:
    """Fit a CRF by maximum likelihood, with an L2 ``penalty`` on standardised weights.

    If either class is absent, return a bias-only model with the smoothed log-odds of the labels.
    """
    num_positive = np.count_nonzero(labels)
    if num_positive in (0, len(labels)):
        odds = (num_positive + 1) / (len(labels) - num_positive + 1)
        return ChainCRF(np.zeros((3, features.shape[1])), float(np.log(odds)))
    mean = features.mean(axis=0, dtype=float)
    std = features.std(axis=0, dtype=float) + 0.01
    standardised = (features - mean) / std

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            parameters, standardised, labels, lengths
        )
        return (
            loss + penalty * parameters @ parameters / 2,
            gradient + penalty * parameters,
        )

    fitted = _unpack_parameters(
        _minimise_lbfgs(objective, np.zeros(3 * features.shape[1] + 2))
    )
    weights = fitted.weights / std
    return ChainCRF(
        weights, float(fitted.bias - (weights @ mean).sum()), float(fitted.coupling)
    )


def negative_log_likelihood(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the loss and gradient at ``parameters``: flattened weights, bias, then coupling."""
    model = _unpack_parameters(parameters)
    unary_scores = model.evidence(features, lengths)
    forward, backward = _forward_backward(unary_scores, lengths, model.coupling)
    neighbour_indices = _get_neighbour_indices(lengths)
    is_last = neighbour_indices[2] == neighbour_indices[1]
    pair_starts = np.flatnonzero(~is_last)
    left = forward[pair_starts]
    right = backward[pair_starts + 1]

    log_partition = np.logaddexp(forward, np.where(is_last, 0, model.coupling)).sum()
    num_matches = np.count_nonzero(labels[pair_starts] == labels[pair_starts + 1])
    match_log_odds = (
        model.coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    residuals = _sigmoid(forward + backward - unary_scores) - labels
    residual_sums = np.array(
        [
            np.bincount(indices, residuals, len(residuals))
            for indices in neighbour_indices
        ]
    )
    gradient = np.r_[
        (residual_sums @ features).ravel(),
        residuals.sum(),
        _sigmoid(match_log_odds).sum() - num_matches,
    ]
    return (
        log_partition - unary_scores @ labels - model.coupling * num_matches,
        gradient,
    )


def _unpack_parameters(parameters: np.ndarray) -> ChainCRF:
    return ChainCRF(parameters[:-2].reshape(3, -1), *parameters[-2:])


def _get_neighbour_indices(lengths: np.ndarray) -> np.ndarray:
    """Return three rows of indices (previous, current, next), clipped to each sequence."""
    indices = np.arange(lengths.sum())
    first = np.repeat(segment_offsets(lengths), lengths)
    last = first + np.repeat(lengths, lengths) - 1
    return np.array(
        [np.maximum(indices - 1, first), indices, np.minimum(indices + 1, last)]
    )


def _forward_backward(
    unary_scores: np.ndarray, lengths: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward and backward log-odds, both including its own unary score."""
    backward = _forward(unary_scores[::-1], lengths[::-1], coupling)[::-1]
    return _forward(unary_scores, lengths, coupling), backward


def _forward(
    unary_scores: np.ndarray, lengths: np.ndarray, coupling: float
) -> np.ndarray:
    log_odds = unary_scores.astype(float)
    longest_first = np.argsort(-lengths)
    starts = segment_offsets(lengths)[longest_first]
    steps = np.arange(1, lengths.max(initial=0))
    for step, num_active in zip(
        steps, np.searchsorted(-lengths[longest_first], -steps)
    ):
        indices = starts[:num_active] + step
        previous = log_odds[indices - 1]
        log_odds[indices] += np.logaddexp(previous + coupling, 0) - np.logaddexp(
            previous, coupling
        )
    return log_odds


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    scale = 1 / max(1, np.linalg.norm(gradient))
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step -= alphas[-1] * delta_grad
        step *= scale
        for delta_x, delta_grad in history:
            step += (
                alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)
            ) * delta_x
        if -(gradient @ step) < 1e-6 * loss:
            break
        while (trial := objective(x + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        delta_grad = trial[1] - gradient
        history.append((step, delta_grad))
        x, (loss, gradient), scale = (
            x + step,
            trial,
            step @ delta_grad / (delta_grad @ delta_grad),
        )
    return x
