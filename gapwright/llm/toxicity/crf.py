"""A linear-chain conditional random field (CRF) with the tags *clean* and *toxic*.

Reference: Lafferty, McCallum and Pereira (2001), Conditional random fields.

With two tags, a tag sequence's score is the sum of the emission scores of its toxic tokens, plus a transition score
(``coupling``) for each adjacent toxic pair. The other transition scores are absorbed into the bias. Messages are
represented as odds to avoid underflow.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 20
# Prior log odds that a token is toxic. Regularisation shrinks the bias towards this value.
PRIOR_BIAS = -8.0
MAX_FIELD = 60.0
MESSAGE_TOLERANCE = 1e-8
LOSS_TOLERANCE = 3e-4
LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class Chains:
    """Concatenated token sequences. ``features`` has one row per template; ``is_first`` marks each sequence start."""

    features: np.ndarray
    is_first: np.ndarray


@dataclass(frozen=True)
class CrfModel:
    """CRF parameters: hashed feature weights, a shared token bias and the toxic-to-toxic transition score."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability that each token is toxic, given its full text."""
        emissions = (
            sum(self.weights.take(row) for row in chains.features).astype(float)
            + self.bias
        )
        return forward_backward(emissions, self.coupling, chains.is_first)[0]

    @classmethod
    def fit(cls, chains: Chains, tags: np.ndarray, penalty: float) -> CrfModel:
        """Maximise the L2-regularised conditional likelihood of the tags until the loss converges.

        Following common practice, only features observed on a toxic token get a weight.
        """
        active_features = np.unique(chains.features[:, tags])
        template_idx, token_idx = np.nonzero(np.isin(chains.features, active_features))
        feature_idx = np.searchsorted(
            active_features, chains.features[template_idx, token_idx]
        )

        def count_features(probs: np.ndarray, n_pairs: float) -> np.ndarray:
            return np.append(
                np.bincount(feature_idx, probs[token_idx], len(active_features)),
                [probs.sum(), n_pairs],
            )

        observed_counts = count_features(
            tags.astype(float), (tags[1:] & tags[:-1] & ~chains.is_first[1:]).sum()
        )
        # Precondition by each parameter's approximate curvature to put rare and frequent features on the same scale.
        scale = 1 / np.sqrt(
            penalty
            + 0.02 * observed_counts
            + 1e-4 * count_features(np.ones(len(tags)), 0)
        )

        def loss(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
            params = scaled_params * scale
            emissions = np.bincount(token_idx, params[feature_idx], len(tags)) + (
                PRIOR_BIAS + params[-2]
            )
            probs, n_pairs, log_partition = forward_backward(
                emissions, params[-1], chains.is_first
            )
            gradient = (
                count_features(probs, n_pairs) - observed_counts + penalty * params
            )
            return (
                log_partition
                - observed_counts @ params
                + penalty / 2 * (params @ params),
                gradient * scale,
            )

        fitted_params = minimise(loss, np.zeros(len(active_features) + 2)) * scale
        weights = np.zeros(2**FEATURE_BITS, np.float32)
        weights[active_features] = fitted_params[:-2]
        return cls(weights, PRIOR_BIAS + fitted_params[-2], fitted_params[-1])


def forward_backward(
    emissions: np.ndarray, coupling: float, is_first: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the token marginals, the expected number of adjacent toxic pairs and the log partition function."""
    odds = np.exp(emissions.clip(-MAX_FIELD, MAX_FIELD))
    transition_factor = np.exp(np.clip(coupling, -MAX_FIELD, MAX_FIELD))
    is_last = np.roll(is_first, -1)
    forward_odds = odds * _pass_messages(odds, transition_factor, is_last, step=1)
    posterior_odds = forward_odds * _pass_messages(
        odds, transition_factor, is_first, step=-1
    )
    marginals = posterior_odds / (1 + posterior_odds)
    prev_toxic_odds = transition_factor * forward_odds[:-1] * ~is_last[:-1]
    return (
        marginals,
        marginals[1:] @ (prev_toxic_odds / (1 + prev_toxic_odds)),
        np.log1p(forward_odds).sum(),
    )


def _pass_messages(
    odds: np.ndarray, transition_factor: float, is_end: np.ndarray, step: int
) -> np.ndarray:
    """Return each token's incoming message: the odds multiplier contributed by all tokens on one side of it.

    Messages are updated in parallel and propagated again only where they changed. This converges to the result of the
    sequential recursion. The iteration count is the distance a token's influence extends, rarely more than a few.
    """
    messages = np.ones(len(odds))
    senders = np.flatnonzero(~is_end)
    while len(senders):
        belief = odds[senders] * messages[senders]
        receivers = senders + step
        new_messages = (1 + transition_factor * belief) / (1 + belief)
        changed = receivers[
            np.abs(new_messages - messages[receivers])
            > MESSAGE_TOLERANCE * new_messages
        ]
        messages[receivers] = new_messages
        senders = changed[~is_end[changed]]
    return messages


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex ``loss`` returning (value, gradient), using L-BFGS with backtracking line search."""
    value, gradient = loss(x)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    while gradient @ gradient > LOSS_TOLERANCE**2:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= np.abs(direction).max()
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := loss(x + direction))[0] > value + 1e-4 * (gradient @ direction):
            direction /= 4
        history.append((direction, trial[1] - gradient))
        improvement, x, (value, gradient) = value - trial[0], x + direction, trial
        if len(history) > 2 and improvement <= LOSS_TOLERANCE * value:
            break
    return x
