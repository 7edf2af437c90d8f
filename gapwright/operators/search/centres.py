"""Spherical k-means and cluster pruning bounds. Centroids affect the cost of an exact search, not its results."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gapwright.functions.draws import uniform
from gapwright.operators.arrays import from_matrix, row_slices, summed, to_matrix
from gapwright.runtime import SizedTable, checkpoint
from gapwright.session import get_parallelism

TRAINING_VECTORS_PER_CENTROID = 256
TRAINING_ITERATIONS = 4
MIN_VECTORS_PER_TASK = 2000
# Vectors are quantized to multiples of 1 / QUANTIZATION_SCALE so that sums don't depend on summation order.
QUANTIZATION_SCALE = 2.0**26
# Tolerance for float32 rounding error, which is amplified at angles near 0.
ANGLE_MARGIN = 5e-3


def train_centroids(items: SizedTable, n_centres: int) -> np.ndarray:
    """Fit up to ``n_centres`` unit-length centroids to the ``vector`` column. Each iteration is one Spark job."""
    n_vectors = min(TRAINING_VECTORS_PER_CENTROID * n_centres, items.n_rows)
    n_tasks = min(
        get_parallelism(items.frame.sparkSession),
        math.ceil(n_vectors / MIN_VECTORS_PER_TASK),
    )
    randomized = items.frame.select(
        "vector", uniform(["item_id"], 0, "centres").alias("ticket")
    )
    training = checkpoint(
        randomized.where(F.col("ticket") < n_vectors / items.n_rows).repartition(
            n_tasks
        )
    )

    centres = _init_centroids(
        to_matrix(training.orderBy("ticket").limit(n_centres).toArrow()["vector"])
    )
    for _ in range(TRAINING_ITERATIONS):
        partial_sums = training.mapInArrow(
            partial(_sum_vectors_by_centroid, centres), "cells array<double>"
        )
        centres = _update_centroids(centres, summed(partial_sums, centres.shape))
    return centres


def estimate_local_centroids(vectors: np.ndarray, n_centres: int) -> np.ndarray:
    """Estimate centroids for the vectors in one task with a single k-means iteration."""
    centres = _init_centroids(vectors[:: math.ceil(len(vectors) / n_centres)])
    return _update_centroids(centres, _sums(centres, vectors))


def find_nearest_centroids(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and its inner product with that centroid."""
    centres_t = centres.astype(np.float32).T
    chunks = row_slices(len(vectors), max(centres.shape))
    cells = np.concatenate(
        [
            (vectors[chunk].astype(np.float32) @ centres_t).argmax(axis=1)
            for chunk in chunks
        ]
    )
    return cells, np.concatenate(
        [(vectors[chunk] * centres[cells[chunk]]).sum(axis=1) for chunk in chunks]
    )


def to_angles(inner_products: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to angles in radians."""
    return np.arccos(inner_products.clip(-1, 1))


def may_contain_match(
    centre_angles: np.ndarray, radii: np.ndarray, max_angle: np.ndarray
) -> np.ndarray:
    """Use the triangle inequality to check whether a cluster may contain an item within ``max_angle`` of a query."""
    return centre_angles - radii <= max_angle + ANGLE_MARGIN


def _init_centroids(seeds: np.ndarray) -> np.ndarray:
    return (
        np.unique(seeds[seeds.any(axis=1)], axis=0)
        if seeds.any()
        else np.eye(1, seeds.shape[1])
    )


def _sums(centres: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    cells, _ = find_nearest_centroids(vectors, centres)
    return np.column_stack(
        [
            np.bincount(cells, np.rint(col * QUANTIZATION_SCALE), len(centres))
            for col in vectors.T
        ]
    )


def _sum_vectors_by_centroid(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = sum(
        (_sums(centres, to_matrix(batch["vector"])) for batch in batches),
        np.zeros(centres.shape),
    )
    yield pa.record_batch({"cells": from_matrix(sums.reshape(1, -1))})


def _update_centroids(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Normalize the cluster sums into new centroids. Adding the old centroid leaves empty clusters unchanged."""
    updated = sums + centres
    return updated / np.linalg.norm(updated, axis=1, keepdims=True)
