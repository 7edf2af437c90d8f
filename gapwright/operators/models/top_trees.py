"""Distributed training of the top levels of each tree in a forest, from aggregates over its full bootstrap sample.

Each row has a feature vector ``_point``, a ``target`` and per-tree ``weights``. Node ``i`` of tree ``t`` has cell ID
``i * n_trees + t``. One query grows all trees by one level, and only the best splits are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gapwright.operators.arrays import rebatch, to_blocks, to_matrix
from gapwright.operators.models.tree import LEAF, Tree
from gapwright.runtime import checkpoint

# Targets are quantized to integer steps of their range, at double precision, so splits don't depend on row order.
TARGET_STEPS, HALF_STEPS = 2**52, 2**26
ROWS_PER_BATCH = 50_000
SUMS_SCHEMA = """
    cell int, axis long, slice long, value double, n long, weight long, high long, low long, least double,
    greatest double"""


def grow_top_trees(
    df: DataFrame,
    n_features: int,
    sample_sizes: Sequence[int],
    max_cell_rows: int,
    n_tasks: int,
) -> tuple[list[Tree], dict[int, float]]:
    """Split every node with more than ``max_cell_rows`` rows. ``sample_sizes`` gives each tree's bootstrap row count.

    Return the top trees and the mean target of each cell that stays oversized because its targets or its feature
    vectors are all equal.
    """
    n_trees = len(sample_sizes)
    leaf = (LEAF, 0.0, 0, 0, math.nan)
    nodes = [[leaf] for _ in sample_sizes]
    leaf_means = {}

    def build_trees() -> list[Tree]:
        return [
            Tree(*map(np.array, zip(*tree_nodes, strict=True))) for tree_nodes in nodes
        ]

    if not (
        oversized_cells := [
            cell for cell, size in enumerate(sample_sizes) if size > max_cell_rows
        ]
    ):
        return build_trees(), leaf_means
    features = [col("_point")[i] for i in range(n_features)]
    min_target, max_target, *cardinalities = df.agg(
        F.min("target"), F.max("target"), *map(approx_count_distinct, features)
    ).first()
    step_size = (max_target - min_target) / TARGET_STEPS or 1.0
    quantized_target = ((col("target") - min_target) / step_size).cast("long")
    edges = _compute_slice_edges(df, features, max(sample_sizes) // max_cell_rows + 1)
    # Co-locate rows by the highest-cardinality feature so that tasks can pre-aggregate them before the shuffle.
    partition_key = features[np.argmax(cardinalities)]
    sorted_df = df.repartitionByRange(
        n_tasks, partition_key, xxhash64("_point", "target")
    ).sortWithinPartitions(partition_key)
    df = checkpoint(sorted_df.withColumn("steps", quantized_target))
    while oversized_cells:
        splits = _best_splits(
            _sums_by_value(df, build_trees(), oversized_cells, edges), n_features - 1
        )
        oversized_cells = []
        for split in sorted(splits):
            if split.gain is None or split.is_pure:
                leaf_means[split.cell] = min(
                    max(min_target + split.mean_steps * step_size, split.least),
                    split.greatest,
                )
                continue
            node, tree_index = divmod(split.cell, n_trees)
            left = len(nodes[tree_index])
            nodes[tree_index][node] = (
                split.axis,
                split.threshold,
                left,
                left + 1,
                math.nan,
            )
            nodes[tree_index] += [leaf, leaf]
            oversized_cells += [
                child * n_trees + tree_index
                for child, size in enumerate(split.sizes, left)
                if size > max_cell_rows
            ]
    return build_trees(), leaf_means


def find_cells(
    top_trees: Sequence[Tree], tree_index: int, points: np.ndarray
) -> np.ndarray:
    """Return the cell ID of each point in the given tree."""
    return (top_trees[tree_index].leaves(points) * len(top_trees) + tree_index).astype(
        np.int32
    )


def blocks_by_cell(cells: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    """Group the matrix rows by ``cell`` and serialize each group as one binary block in ``rows``."""
    unique_cells, lengths = np.unique(cells, return_counts=True)
    return pa.record_batch(
        {"cell": unique_cells, "rows": to_blocks(matrix[cells.argsort()], lengths)}
    )


def assign_rows_to_cells(df: DataFrame, top_trees: Sequence[Tree]) -> DataFrame:
    """Emit each row's features, target and weight once per tree that sampled it, packed by ``blocks_by_cell``."""

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, ROWS_PER_BATCH):
            points = to_matrix(batch["_point"])
            targets = batch["target"].to_numpy()
            for indices, weights, cells in _iter_bootstrap_samples(batch, top_trees):
                yield blocks_by_cell(
                    cells, np.column_stack([points[indices], targets[indices], weights])
                )

    return df.mapInArrow(route_to_cells, "cell int, rows binary")


def _iter_bootstrap_samples(
    batch: pa.RecordBatch, top_trees: Sequence[Tree]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the sampled row indices, weights and cell IDs for each tree that sampled any rows of the batch."""
    points = to_matrix(batch["_point"])
    for tree_index, weights in enumerate(to_matrix(batch["weights"], None).T.copy()):
        if len(indices := np.flatnonzero(weights)):
            yield indices, weights[indices], find_cells(
                top_trees, tree_index, points[indices]
            )


def _compute_slice_edges(
    df: DataFrame, features: Sequence[Column], n_slices: int
) -> list[list[float]]:
    """Return approximate quantiles that divide each feature into slices, used only to parallelize a node's work."""
    features_df = df.select(
        *(feature.alias(f"x{i}") for i, feature in enumerate(features))
    )
    return features_df.approxQuantile(
        features_df.columns, [i / n_slices for i in range(1, n_slices)], 0.25 / n_slices
    )


def _sums_by_value(
    df: DataFrame,
    top_trees: Sequence[Tree],
    active_cells: list[int],
    edges: list[list[float]],
) -> DataFrame:
    """Compute partial aggregates per active cell, feature and value.

    The high and low bits of the quantized targets are summed separately to avoid overflow.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, ROWS_PER_BATCH):
            encoded_features = [
                np.unique(x, return_inverse=True) for x in to_matrix(batch["_point"]).T
            ]
            targets, (high, low) = batch["target"].to_numpy(), np.divmod(
                batch["steps"].to_numpy(), HALF_STEPS
            )
            for indices, weights, cells in _iter_bootstrap_samples(batch, top_trees):
                if not (is_active := np.isin(cells, active_cells)).any():
                    continue
                indices = indices[is_active]
                weights = weights[is_active]
                cells = cells[is_active]
                sums = {
                    "weight": weights,
                    "high": weights * high[indices],
                    "low": weights * low[indices],
                }
                for axis, (values, codes) in enumerate(encoded_features):
                    group_keys = cells.astype(np.int64) * len(values) + codes[indices]
                    order = group_keys.argsort()
                    starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
                    group_values = values[codes[indices[order[starts]]]]
                    sorted_targets = targets[indices[order]]
                    yield pa.record_batch(
                        {
                            "cell": cells[order[starts]],
                            "axis": np.full(len(starts), axis),
                            "slice": np.searchsorted(edges[axis], group_values),
                            "value": group_values,
                            "n": np.diff(starts, append=len(order)),
                            **{
                                name: np.add.reduceat(x[order], starts)
                                for name, x in sums.items()
                            },
                            "least": np.minimum.reduceat(sorted_targets, starts),
                            "greatest": np.maximum.reduceat(sorted_targets, starts),
                        }
                    )

    total = expr(f"CAST(high AS decimal(19, 0)) * {HALF_STEPS} + low")
    return df.mapInArrow(aggregate_batches, SUMS_SCHEMA).withColumn("total", total)


def _best_splits(partial_sums: DataFrame, category_axis: int) -> list[Row]:
    """Collect each cell's best split. ``gain`` is null if there is no valid split. Ties break as in ``Tree.grow``."""
    keys = ["cell", "axis"]
    sum_cols = ["n", "weight", "total"]
    value = col("value")
    agg_exprs = [
        *(F.sum(x).alias(x) for x in sum_cols),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    ]
    value_stats = checkpoint(
        partial_sums.groupBy(*keys, "slice", "value").agg(*agg_exprs)
    )

    feature_window = Window.partitionBy(*keys)
    preceding_slices = feature_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_values = (
        Window.partitionBy(*keys, "slice")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_stats = value_stats.groupBy(*keys, "slice").agg(
        *agg_exprs, F.max(value).alias("value")
    )
    offsets = slice_stats.select(
        *(*keys, "slice", F.max(value).over(preceding_slices).alias("earlier_value")),
        *(F.sum(x).over(preceding_slices).alias(f"earlier_{x}") for x in sum_cols),
        *(
            F.sum(x).over(feature_window).cast("double").alias(f"all_{x}")
            for x in sum_cols
        ),
        *(
            F.min("least").over(feature_window).alias("least"),
            F.max("greatest").over(feature_window).alias("greatest"),
        ),
    )

    # The left child gets the rows of one level (categorical split) or the rows below a value (numeric split).
    is_categorical = col("axis") == category_axis

    def sum_left_child(name: str) -> Column:
        prefix_sum = zeroifnull(f"earlier_{name}") + coalesce(
            F.sum(name).over(preceding_values), lit(0)
        )
        return when(is_categorical, col(name)).otherwise(prefix_sum).cast("double")

    previous_value = coalesce(F.max(value).over(preceding_values), "earlier_value")
    joined = value_stats.drop("least", "greatest").join(
        offsets.hint("merge"), [*keys, "slice"]
    )
    stats = joined.withColumns(
        {"below": previous_value, **{f"left_{x}": sum_left_child(x) for x in sum_cols}}
    )
    weight = col("left_weight")
    mean = col("all_total") / col("all_weight")
    midpoint = stats.below / 2 + value / 2
    candidates = stats.select(
        *(
            *keys,
            "least",
            "greatest",
            (stats.least == stats.greatest).alias("is_pure"),
            mean.alias("mean_steps"),
        ),
        when(is_categorical, value)
        .when(midpoint < value, midpoint)
        .otherwise(stats.below)
        .alias("threshold"),
        try_divide(
            (stats.left_total - weight * mean) ** 2,
            weight * (1 - weight / stats.all_weight),
        ).alias("gain"),
        array("left_n", stats.all_n - stats.left_n).alias("sizes"),
    )
    rank = row_number().over(
        Window.partitionBy("cell").orderBy(desc("gain"), "axis", "threshold")
    )
    return candidates.withColumn("place", rank).where("place = 1").collect()
