"""Configuration for imputation by chained equations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

MAX_DEPTH, MIN_TRAINING_ROWS = 10, 100


@dataclass(frozen=True)
class ModelSettings:
    """Ridge regression settings: the maximum polynomial degree and the per-row penalty on standardised terms."""

    degree: int = 1
    ridge: float = 1e-5


@dataclass(frozen=True)
class TreeSettings:
    """Boosted tree settings. Trees split at ``n_bins`` quantiles per feature, with at least ``leaf_rows`` rows per leaf.

    Training uses all rows where the target is observed. If there are more than ``training_rows``, each step draws a
    new random sample of about that size. All observed values remain eligible as donors regardless of sampling.
    """

    n_trees: int = 30
    depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 256
    leaf_rows: int = 20
    training_rows: int = 250_000
    degree: ClassVar[int] = 1

    def __post_init__(self) -> None:
        if (
            min(self.n_trees, self.depth, self.n_bins - 1, self.leaf_rows) < 1
            or not 0 < self.learning_rate <= 1
        ):
            raise ValueError(
                "Trees need sizes of at least 1, two bins, and a learning rate above 0 and at most 1."
            )
        if self.depth > MAX_DEPTH or self.training_rows < MIN_TRAINING_ROWS:
            raise ValueError(
                f"Trees have at most {MAX_DEPTH} levels and at least {MIN_TRAINING_ROWS} training rows."
            )


@dataclass(frozen=True)
class ChainSettings:
    """MICE settings: the number of imputed datasets, iterations (sweeps), and donor candidates per missing value.

    ``model`` is the default for columns without an override in ``column_models``.
    """

    n_datasets: int = 4
    n_sweeps: int = 10
    n_candidates: int = 5
    seed: int = 42
    model: ModelSettings | TreeSettings = ModelSettings()
    column_models: Mapping[str, ModelSettings | TreeSettings] = field(
        default_factory=dict
    )

    def __post_init__(self) -> None:
        if min(self.n_datasets, self.n_sweeps, self.n_candidates) < 1:
            raise ValueError(
                "The numbers of datasets, sweeps and candidates must be at least 1."
            )

    def model_of(self, column: str) -> ModelSettings | TreeSettings:
        """Return the model settings for a column, falling back to the default."""
        return self.column_models.get(column, self.model)
