"""Compute document toxicity scores and toxic spans from token marginals."""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa

from gapwright.llm.text_arrays import run_starts
from gapwright.llm.toxicity.crf import minimise
from gapwright.llm.toxicity.tokens import Tokens
from gapwright.operators.arrays import to_lists

# Score each text by its most toxic sliding window, so long texts neither dilute toxicity nor accumulate noise.
PASSAGE_TOKENS = 200
TOXIC_TOKEN_THRESHOLD = 0.5
# Marginals are summed in fixed point at this resolution, so a text's sum doesn't depend on the preceding texts.
MARGINAL_UNIT = 2.0**-32
CALIBRATION_PENALTY = 0.1


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration of raw scores. By default, a single token with probability 1 makes a text toxic."""

    slope: float = 8.0
    intercept: float = -4.0

    @classmethod
    def fit(cls, raw_scores: np.ndarray, is_toxic: np.ndarray) -> Calibration:
        """Fit the slope and intercept to the labels, with L2 regularisation towards the defaults."""
        inputs = np.column_stack([raw_scores, np.ones(len(raw_scores))])
        default_params = np.array(astuple(cls()))

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = inputs @ params
            delta = params - default_params
            value = (
                np.logaddexp(0, logits) - is_toxic * logits
            ).sum() + CALIBRATION_PENALTY / 2 * (delta @ delta)
            return (
                value,
                (cls(*params)(raw_scores) - is_toxic) @ inputs
                + CALIBRATION_PENALTY * delta,
            )

        return cls(*minimise(loss, default_params))

    def __call__(self, raw_scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * raw_scores + self.intercept)))


def max_passage_toxicity(
    text_idx: np.ndarray, marginals: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's maximum expected toxic token count over sliding windows of ``PASSAGE_TOKENS`` tokens."""
    starts = run_starts(text_idx)
    positions = np.arange(len(text_idx))
    prefix_sums = np.append(0, (marginals / MARGINAL_UNIT).astype(np.int64).cumsum())
    window_starts = np.maximum(
        positions + 1 - PASSAGE_TOKENS,
        np.repeat(starts, np.diff(starts, append=len(text_idx))),
    )
    scores = np.zeros(n_texts)
    scores[text_idx[starts]] = (
        np.maximum.reduceat(prefix_sums[1:] - prefix_sums[window_starts], starts)
        * MARGINAL_UNIT
    )
    return scores


def find_toxic_spans(
    tokens: Tokens, marginals: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Return each text's spans of consecutive tokens with marginals of at least ``TOXIC_TOKEN_THRESHOLD``."""
    toxic_idx = np.flatnonzero(marginals >= TOXIC_TOKEN_THRESHOLD)
    # Gaps and islands: both terms are constant across adjacent tokens in one text; otherwise at least one increases.
    starts = run_starts(
        toxic_idx - np.arange(len(toxic_idx)) + tokens.owners[toxic_idx]
    )
    first = toxic_idx[starts]
    last = np.maximum.reduceat(toxic_idx, starts)
    columns = [
        tokens.starts[first],
        tokens.ends[last],
        np.maximum.reduceat(marginals[toxic_idx], starts),
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "probability"])
    return to_lists(spans, np.bincount(tokens.owners[first], minlength=n_texts))
