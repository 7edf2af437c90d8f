"""The default imputation model: ridge regression on polynomial features of the other columns.

A single pass computes the Gram matrix (summed cross products) of all terms, from which the model for every column
and dataset is solved.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np

from gapwright.operators.imputation.chained.settings import ModelSettings
from gapwright.operators.imputation.chained.variables import Variables

# Clip the inputs of product terms to this many standard deviations so that outliers cannot dominate the fit.
PRODUCT_RANGE = 3.0
MAX_TERMS = 1000
# Bits of precision per table row retained in a partial sum, chosen so that a double holds the total exactly.
SUM_BITS = 40
# Number of term values expanded per batch, sized to fit in the CPU cache.
CELLS_PER_PASS = 2**18

# Values indexed by variable and row: a matrix, or columns of any numeric dtype. All arithmetic uses doubles.
Values = np.ndarray | Sequence[np.ndarray]


@dataclass(frozen=True)
class Terms:
    """Polynomial terms: the intercept, each standardised variable, and their products.

    ``factors`` lists the variable indices of each term.
    """

    variables: Variables
    factors: tuple[tuple[int, ...], ...]

    @classmethod
    def of(cls, variables: Variables, degree: int) -> Terms:
        """Build all polynomial terms up to ``degree``."""
        indices = range(len(variables.names))
        factors = tuple(
            f
            for size in range(degree + 1)
            for f in combinations_with_replacement(indices, size)
        )
        if degree < 1 or len(factors) > MAX_TERMS:
            raise ValueError(
                f"The degree must be at least 1 and give at most {MAX_TERMS} terms, unlike {degree}."
            )
        return cls(variables, factors)

    def __len__(self) -> int:
        return len(self.factors)

    def positions_for(self, target: int) -> list[int]:
        """Return the indices of the terms needed to fit ``target``: all except the products that contain it."""
        return [
            i
            for i, factors in enumerate(self.factors)
            if len(factors) < 2 or target not in factors
        ]

    def expand(self, values: Values) -> np.ndarray:
        """Expand values into a design matrix of shape (n_terms, n_rows)."""
        n_linear = 1 + len(values)
        means = self.variables.means
        stds = self.variables.spreads
        terms = np.empty((len(self), len(values[0])))
        terms[0] = 1
        for term, column, mean, std in zip(
            terms[1:n_linear], values, means, stds, strict=True
        ):
            np.subtract(column, mean, out=term, dtype=float)
            term /= std
        if len(self) > n_linear:
            products = {
                (i,): row
                for i, row in enumerate(
                    terms[1:n_linear].clip(-PRODUCT_RANGE, PRODUCT_RANGE)
                )
            }
            for term, factors in zip(
                terms[n_linear:], self.factors[n_linear:], strict=True
            ):
                products[factors] = np.multiply(
                    products[factors[:-1]], products[factors[-1:]], out=term
                )
        return terms

    def weighted(self, weights: np.ndarray, values: Values) -> np.ndarray:
        """Compute the weighted sum of each row's terms, storing only those needed to build higher-degree products."""
        totals = np.full(len(values[0]), weights[0])
        means = self.variables.means
        stds = self.variables.spreads
        degree = len(self.factors[-1])
        for batch in self._passes(
            len(totals), sum(len(factors) < degree for factors in self.factors)
        ):
            batch_totals, products = totals[batch], {}
            term = np.empty(len(batch_totals))
            for factors, weight in zip(
                self.factors[1:], weights[1:].tolist(), strict=True
            ):
                if not weight and len(factors) == degree:
                    continue
                if len(factors) == 1:
                    np.subtract(
                        values[factors[0]][batch],
                        means[factors[0]],
                        out=term,
                        dtype=float,
                    )
                    term /= stds[factors[0]]
                else:
                    np.multiply(
                        products[factors[:-1]], products[factors[-1:]], out=term
                    )
                if len(factors) < degree:
                    products[factors] = (
                        term.clip(-PRODUCT_RANGE, PRODUCT_RANGE)
                        if len(factors) == 1
                        else term.copy()
                    )
                # Unlike a matrix product, this rounds every row the same way, so identical rows tie exactly.
                term *= weight
                batch_totals += term
        return totals

    def products_of(
        self, values: Values, row_mask: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the Gram matrix over the rows selected by ``row_mask`` (default: all), expanding only those rows."""
        values = (
            values
            if row_mask is None
            else [column.compress(row_mask) for column in values]
        )
        gram = np.zeros((len(self), len(self)))
        for batch in self._passes(len(values[0]), len(self)):
            design_matrix = self.expand([column[batch] for column in values])
            gram += design_matrix @ design_matrix.T
        return gram

    def cross_products(
        self, design_matrix: np.ndarray, row_mask: np.ndarray
    ) -> np.ndarray:
        """Compute the Gram matrix over the rows selected by ``row_mask``, quantised with ``on_grid``."""
        selected = design_matrix.compress(row_mask, axis=1)
        return self.on_grid(selected @ selected.T)

    def on_grid(self, sums: np.ndarray) -> np.ndarray:
        """Quantise partial sums to multiples of a power of two so their total is independent of summation order."""
        step = 2.0 ** (self.variables.n_rows.bit_length() - SUM_BITS)
        return np.rint(sums / step) * step

    def solve(
        self, gram: np.ndarray, target: int, settings: ModelSettings
    ) -> np.ndarray:
        """Solve for the ridge coefficients that predict ``target``. Terms that contain it or exceed the degree get 0."""
        features = [
            i
            for i, f in enumerate(self.factors)
            if target not in f and len(f) <= settings.degree
        ]
        penalty = np.full(len(features), max(settings.ridge, 1e-9) * gram[0, 0])
        penalty[0] = 0
        coefficients = np.zeros(len(self))
        coefficients[features] = np.linalg.solve(
            gram[np.ix_(features, features)] + np.diag(penalty),
            gram[features, 1 + target],
        )
        return coefficients

    def squared_error(
        self, gram: np.ndarray, target: int, coefficients: np.ndarray
    ) -> float:
        """Return the sum of squared errors, on the target's original scale, over the rows aggregated in ``gram``."""
        residual = coefficients.copy()
        residual[1 + target] -= 1
        return (
            max(float(residual @ gram @ residual), 0.0)
            * self.variables.spreads[target] ** 2
        )

    def _passes(self, n_rows: int, n_terms: int) -> list[slice]:
        batch_size = CELLS_PER_PASS // n_terms
        return [
            slice(start, start + batch_size) for start in range(0, n_rows, batch_size)
        ]
