"""Sum fixed-size matrices across partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gapwright.operators.arrays import from_matrix, to_matrix


def sum_over_partitions(
    df: DataFrame,
    shape: tuple[int, int],
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Accumulate each partition into a zero matrix with ``add_batch``, then sum the matrices row by row in Spark."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros(shape)
        for batch in batches:
            add_batch(matrix, batch)
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            {"row": nonzero_rows, "cells": from_matrix(matrix[nonzero_rows])}
        )

    elementwise_sum = vector_to_array(Summarizer.sum(array_to_vector(col("cells"))))
    partial_sums_df = df.mapInArrow(sum_partition, "row long, cells array<double>")
    summed_rows = (
        partial_sums_df.groupBy("row").agg(elementwise_sum.alias("cells")).toArrow()
    )
    total = np.zeros(shape)
    if summed_rows.num_rows:
        total[summed_rows["row"].to_numpy()] = to_matrix(summed_rows["cells"])
    return total
