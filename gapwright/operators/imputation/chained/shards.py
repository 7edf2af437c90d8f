"""Hash partitioning of the MICE working table into shards of bounded size.

Rows are assigned to shards by key alone, so frequent values cannot cause skew, and results do not depend on the
input's storage layout or the cluster size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod

from gapwright.functions.draws import random_bigint
from gapwright.functions.quoting import identifier
from gapwright.operators.imputation.chained.variables import Variables

ROWS_PER_SHARD = 2**15
CELLS_PER_SHARD = 2**22


def assign_shards(
    df: DataFrame, key: str, variables: Variables, cells_per_row: int, seed: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of each row's ``shard``, ``key`` and variables (``x0``, ``x1``, ...), and the shard count."""
    n_shards = math.ceil(
        variables.n_rows / min(ROWS_PER_SHARD, CELLS_PER_SHARD / cells_per_row)
    )
    sharded_df = df.select(
        pmod(random_bigint([key], seed, "shard"), lit(n_shards))
        .cast("int")
        .alias("shard"),
        col(identifier(key)).alias("key"),
        *(
            expr(f"{identifier(name)} AS x{i}")
            for i, name in enumerate(variables.names)
        ),
    )
    return sharded_df, n_shards


def shard_rng(shard_id: int, seed: int, *stream_ids: int) -> np.random.Generator:
    """Create a random generator that is independent per shard and stream, and deterministic across task retries."""
    return np.random.default_rng([seed % 2**64, shard_id, *stream_ids])


@dataclass(frozen=True)
class Shard:
    """The rows of one shard, sorted by key. The matrices have shape (n_variables, n_rows)."""

    number: int
    keys: pa.Array
    gaps: np.ndarray
    start_values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, variables: Variables) -> Shard:
        """Build a shard from its ``assign_shards`` rows, initialising missing values to the column mean."""
        table = table.sort_by("key")
        values = np.array(
            [table[f"x{i}"].to_numpy() for i in range(len(variables.names))]
        )
        missing_mask = np.isnan(values)
        np.copyto(values, np.vstack(variables.means), where=missing_mask)
        return cls(
            table["shard"][0].as_py(),
            table["key"].combine_chunks(),
            missing_mask,
            values,
        )

    @cached_property
    def has_gap(self) -> np.ndarray:
        """Mask of rows with any missing value. Complete rows are identical across datasets and steps."""
        return self.gaps.any(axis=0)

    def random(self, seed: int, *stream_ids: int) -> np.random.Generator:
        """Create a ``shard_rng`` generator for this shard."""
        return shard_rng(self.number, seed, *stream_ids)
