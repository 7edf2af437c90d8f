"""Vectorised conversions between Arrow list columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

CELLS_PER_SLICE = 2_000_000


def to_matrix(
    lists: pa.ListArray | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix. Pass ``dtype=None`` to keep the element type."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return np.asarray(lists.flatten(), dtype=dtype).reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_lists(pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1]))


def to_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_blocks(matrix: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialise a matrix into float64 blocks with the given row counts. Spark transfers each as one binary value."""
    matrix = np.ascontiguousarray(matrix, np.float64)
    offsets = (
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        * matrix.shape[1]
        * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def from_blocks(blocks: pa.BinaryArray | pa.ChunkedArray, n_columns: int) -> np.ndarray:
    """Deserialise blocks produced by ``to_blocks`` into a single matrix."""
    return np.frombuffer(b"".join(blocks.to_numpy(zero_copy_only=False))).reshape(
        -1, n_columns
    )


def block_lengths(
    blocks: pa.BinaryArray | pa.ChunkedArray, n_columns: int
) -> np.ndarray:
    """Return the number of rows in each block."""
    return pc.binary_length(blocks).to_numpy() // (n_columns * np.float64().itemsize)


def summed(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the equal-length ``cells`` arrays element-wise with a native Spark aggregation and reshape the result."""
    totals_df = (
        parts.select(posexplode("cells"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    return totals_df.toArrow().sort_by("pos")["total"].to_numpy().reshape(shape)


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``n_rows`` rows. Never yields an empty batch."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= n_rows:
            yield pa.concat_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_batches(buffer)


def row_slices(n_rows: int, n_columns: int) -> list[slice]:
    """Return row slices that split a matrix into chunks of about ``CELLS_PER_SLICE`` cells to limit memory use."""
    step = max(CELLS_PER_SLICE // max(n_columns, 1), 32)
    return [slice(start, start + step) for start in range(0, n_rows, step)]
