"""A linear-chain conditional random field (CRF) with binary tags.

A tag sequence has unnormalized probability exp(s), where s sums the scores of tokens tagged 1 and the transition
weight ``bond`` for each adjacent pair of them. With two tags this is fully general, as the other transition weights
only shift the bias. A score of minus infinity forces tag 0, which keeps documents on a shared chain independent.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_SCORE = 50.0


@dataclass(frozen=True)
class Weights:
    """CRF parameters: one weight per feature, a bias shared by all tokens, and the 1-to-1 transition weight ``bond``."""

    features: np.ndarray
    bias: float
    bond: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission score. ``features`` has one column of feature indices per token, -1 for none."""
        return np.append(self.features, 0.0)[features].sum(axis=0) + self.bias


def forward_backward(
    scores: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, float, float]:
    """Return each token's marginal for tag 1, the expected number of 1-to-1 transitions, and the log partition function."""
    odds = np.exp(np.minimum(scores, _MAX_SCORE))
    transition_factor = math.exp(min(transition_weight, _MAX_SCORE))
    left_messages = _compute_forward_messages(odds, transition_factor)
    right_messages = _compute_forward_messages(odds[::-1], transition_factor)[::-1]
    forward = odds * left_messages
    backward = odds * right_messages
    marginal_odds = forward * right_messages
    pair_weights = transition_factor * forward[:-1] * backward[1:]
    pair_marginals = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return (
        marginal_odds / (1 + marginal_odds),
        pair_marginals.sum(),
        np.log1p(forward).sum(),
    )


def _compute_forward_messages(odds: np.ndarray, transition_factor: float) -> np.ndarray:
    """Return the factor by which all preceding tokens multiply each token's odds.

    The chain is split into about sqrt(n) blocks that are processed in two vectorized passes: one to multiply each
    block's transfer matrices, and another once each block's incoming message is known.
    """
    block_size = math.isqrt(len(odds)) + 1
    blocked_odds = (
        np.append(odds, np.zeros(-len(odds) % block_size))
        .reshape(-1, block_size)
        .T.copy()
    )
    numerator, denominator = np.repeat(
        np.eye(2)[:, :, None], blocked_odds.shape[1], axis=2
    )
    for step_odds in blocked_odds:
        positive_weight = numerator * step_odds
        numerator = denominator + transition_factor * positive_weight
        denominator = denominator + positive_weight
        scale = denominator[0] + denominator[1]
        numerator = numerator / scale
        denominator = denominator / scale

    incoming = [1.0]
    for (num_slope, num_intercept), (den_slope, den_intercept) in zip(
        numerator.T.tolist(), denominator.T.tolist()
    ):
        incoming.append(
            (num_slope * incoming[-1] + num_intercept)
            / (den_slope * incoming[-1] + den_intercept)
        )
    messages = np.empty_like(blocked_odds)
    message = np.array(incoming[:-1])
    for i, step_odds in enumerate(blocked_odds):
        messages[i], positive_weight = message, message * step_odds
        message = (1 + transition_factor * positive_weight) / (1 + positive_weight)
    return messages.T.ravel()[: len(odds)]


def fit(
    features: np.ndarray,
    forced_zero: np.ndarray,
    tags: np.ndarray,
    num_background_tokens: int,
    l2_penalty: float,
) -> Weights:
    """Fit weights that maximize the log-likelihood of ``tags`` minus ``l2_penalty`` times half their squared norm.

    ``num_background_tokens`` is the number of additional isolated tokens with tag 0 and no features.
    """
    num_features = features.max(initial=-1) + 1
    observed_pairs = np.count_nonzero(tags[1:] & tags[:-1])
    penalties = np.append(np.full(num_features, l2_penalty), [0.0, l2_penalty])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = Weights(params[:num_features], *params[num_features:])
        scores = np.where(forced_zero, -np.inf, weights.scores(features))
        marginals, expected_pairs, log_partition = forward_backward(
            scores, weights.bond
        )
        background_loss = np.logaddexp(0, weights.bias)
        observed_score = (
            np.minimum(scores[tags], _MAX_SCORE).sum()
            + min(weights.bond, _MAX_SCORE) * observed_pairs
        )
        residuals = marginals - tags
        feature_gradient = sum(
            np.bincount(row + 1, residuals, num_features + 1)[1:] for row in features
        )
        bias_gradient = residuals.sum() + num_background_tokens * math.exp(
            weights.bias - background_loss
        )
        loss = (
            log_partition
            + num_background_tokens * background_loss
            - observed_score
            + penalties @ params**2 / 2
        )
        return (
            loss,
            np.append(
                feature_gradient, [bias_gradient, expected_pairs - observed_pairs]
            )
            + penalties * params,
        )

    base_rate = (tags.sum() + 0.5) / (len(tags) + num_background_tokens + 1)
    best_params = minimize_lbfgs(
        loss_and_gradient, np.append(np.zeros(num_features), [math.log(base_rate), 0.0])
    )
    return Weights(best_params[:num_features], *best_params[num_features:].tolist())


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a function that returns its value and gradient, using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    value, gradient = objective(params)
    for _ in range(100):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= 1 + np.linalg.norm(gradient)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))

        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if value - trial[0] <= 1e-6 * (1 + abs(value)):
            break
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    return params
