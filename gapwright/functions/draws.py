"""Deterministic random values derived from a seed, a namespace and the row key.

Unlike ``rand``, these values don't depend on partitioning or row order, so they are stable across repartitions,
retries and file rewrites. Different namespaces give independent values, even with the same seed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64


def random_bigint(key_cols: Sequence[str], seed: int, namespace: str) -> Column:
    """Return a bigint uniformly distributed over the full 64-bit range."""
    return xxhash64(lit(f"{namespace}:{seed}"), *key_cols)


def uniform(key_cols: Sequence[str], seed: int, namespace: str) -> Column:
    """Return a double uniformly distributed over the open interval (0, 1)."""
    return (
        shiftrightunsigned(random_bigint(key_cols, seed, namespace), 12) + 0.5
    ) / 2.0**52


def normal(key_cols: Sequence[str], seed: int, namespace: str) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(key_cols, seed, f"{namespace} radius")))
    return radius * cos(2 * math.pi * uniform(key_cols, seed, f"{namespace} angle"))
