"""Random forest regression on numeric features and the indicators of one categorical feature.

Each tree trains on its own bootstrap sample, evaluates every threshold, and grows until its leaves are pure.

A node with too many distinct rows for one task is split using distributed aggregates over all of its rows. Each
smaller node is a cell, whose subtree is trained in a single task. Both use the same split criterion, so the method
does not depend on the input size. The model size scales with the input, so the subtrees are stored in a DataFrame.

Method: Panda, Herbach, Basu and Bayardo (2009), PLANET: massively parallel learning of tree ensembles with MapReduce.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
)
from pyspark.sql.types import StructType

from gapwright.functions.draws import random_bigint
from gapwright.operators.arrays import (
    block_lengths,
    from_blocks,
    from_matrix,
    summed,
    to_blocks,
    to_lists,
    to_matrix,
)
from gapwright.operators.encoding import Levels
from gapwright.operators.joins import lookup
from gapwright.operators.models.top_trees import (
    blocks_by_cell,
    find_cells,
    grow_top_trees,
    assign_rows_to_cells,
)
from gapwright.operators.models.tree import Tree
from gapwright.runtime import SizedTable, checkpoint, local_table, checkpoint_with_size
from gapwright.session import (
    MAX_TASKS,
    get_max_group_rows,
    get_parallelism,
    task_count_for_rows,
)

MIN_ROWS_PER_TASK = 5000
# Limit the per-tree predictions that a task aggregates at once, and the points that it scores with one subtree.
VOTES_PER_LOT, LOTS_PER_GROUP = 2_000_000, 100
BLOCK_SCHEMA = "cell int, rows binary, lot int"
TREE_SCHEMA = """
    cell int, axis array<long>, threshold array<double>, left array<long>, right array<long>, mean array<double>"""


@dataclass(frozen=True)
class ForestSettings:
    """The number of trees and the random seed for bootstrap sampling."""

    n_trees: int = 100
    seed: int = 42


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. Predictions are null if there were no training rows.

    The model depends on the training data and the seed, not on the cluster.
    """

    inputs: tuple[str, ...]
    levels: Levels
    tops: Sequence[Tree] = ()
    trees: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: str,
        inputs: Sequence[str],
        levels: Levels,
        settings: ForestSettings = ForestSettings(),
    ) -> Forest:
        """Fit on all rows with no missing target or inputs, considering every feature at every split."""
        forest = cls(tuple(inputs), levels)
        max_cell_rows = max(get_max_group_rows(df.sparkSession) // 4, 2)
        train_df = forest._with_point(df.dropna(subset=[target, *inputs]))
        distinct = checkpoint_with_size(
            train_df.groupBy(
                "_point", col(target).cast("double").alias("target")
            ).count()
        )
        if distinct.n_rows == 0:
            return forest
        parallelism = min(
            get_parallelism(df.sparkSession), distinct.n_rows // MIN_ROWS_PER_TASK
        )
        n_tasks = min(
            max(parallelism, distinct.n_rows // get_max_group_rows(df.sparkSession), 1),
            MAX_TASKS,
        )
        weighted_df, sample_sizes = _draw_bootstraps(
            distinct.frame.repartition(n_tasks), settings
        )
        tops, means = grow_top_trees(
            weighted_df, len(inputs) + 1, sample_sizes, max_cell_rows, n_tasks
        )
        trees = _grow_subtrees(
            assign_rows_to_cells(weighted_df, tops),
            len(inputs) + 1,
            means,
            task_count_for_rows(df.sparkSession, sum(sample_sizes)),
        )
        return replace(forest, tops=tops, trees=trees)

    def predict(self, df: DataFrame, output: str = "predicted") -> DataFrame:
        """Add predictions for rows with no missing inputs. Each distinct feature vector is scored once."""
        if self.trees is None:
            return df.withColumn(output, lit(None).cast("double"))
        features_df = self._with_point(df)
        predictions = _mean_predictions(
            checkpoint_with_size(features_df.select("_point").distinct()),
            len(self.inputs) + 1,
            self.tops,
            self.trees,
        )
        return lookup(features_df, predictions.toDF("_point", output), ["_point"]).drop(
            "_point"
        )

    def _with_point(self, df: DataFrame) -> DataFrame:
        features = (*(col(name) for name in self.inputs), coalesce("_point", lit(-1)))
        return self.levels.encode(df, "_point").withColumn(
            "_point", array(*(x.cast("double") for x in features))
        )


def _draw_bootstraps(
    distinct_df: DataFrame, settings: ForestSettings
) -> tuple[DataFrame, list[int]]:
    """Return the rows with per-tree bootstrap ``weights``, and the number of distinct rows sampled for each tree.

    A tree with an empty sample is resampled.
    """
    attempts = np.zeros(settings.n_trees, int)
    while True:
        weighted_df = checkpoint(
            distinct_df.select(
                "_point", "target", _weights(attempts, settings.seed).alias("weights")
            )
        )
        sample_sizes = summed(
            weighted_df.select("weights").mapInArrow(
                _count_sampled_rows, "cells array<long>"
            ),
            attempts.shape,
        )
        if sample_sizes.all():
            return weighted_df, sample_sizes.tolist()
        attempts = attempts + (sample_sizes == 0)


def _count_sampled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        counts = np.count_nonzero(
            to_matrix(batch["weights"], None), axis=0, keepdims=True
        )
        yield pa.record_batch({"cells": from_matrix(counts)})


def _weights(attempts: np.ndarray, seed: int) -> Column:
    """Return per-tree bootstrap weights. Each row is sampled Poisson(1) times, so n duplicates get Poisson(n)."""
    shape = (attempts.max() + 1, len(attempts))
    indices = (attempts, np.arange(len(attempts)))

    def sample_weights(seeds: pa.Array, counts: pa.Array) -> pa.Array:
        rows = zip(seeds.to_pylist(), counts.to_pylist(), strict=True)
        return from_matrix(
            np.array(
                [
                    np.random.default_rng(row_seed % 2**64).poisson(n, shape)[indices]
                    for row_seed, n in rows
                ]
            )
        )

    return arrow_udf(sample_weights, "array<long>")(
        random_bigint(["_point", "target"], seed, "bootstrap"), "count"
    )


def _grow_subtrees(
    rows: DataFrame, n_features: int, means: dict[int, float], n_tasks: int
) -> DataFrame:
    """Fit one subtree per cell. A cell in ``means`` is a leaf, so its rows are replaced by one placeholder row."""

    def fit_subtree(table: pa.Table) -> pa.Table:
        points, targets, weights = _sort_rows(
            from_blocks(table["rows"], n_features + 2)
        )
        tree = Tree.grow(points, targets, weights)
        tree = tree._replace(mean=tree.mean.clip(targets.min(), targets.max()))
        arrays = {
            name: to_lists(pa.array(values), [len(values)])
            for name, values in tree._asdict().items()
        }
        return pa.table({"cell": table["cell"][:1]} | arrays)

    placeholder_rows = (
        (cell, np.array([0.0] * n_features + [mean, 1]).tobytes())
        for cell, mean in means.items()
    )
    leaves_df = local_table(
        rows.sparkSession, placeholder_rows, "cell int, rows binary"
    )
    train_df = rows.join(broadcast(leaves_df), "cell", "anti").unionByName(leaves_df)
    return checkpoint(
        train_df.repartitionById(n_tasks, "cell")
        .groupBy("cell")
        .applyInArrow(fit_subtree, TREE_SCHEMA)
    )


def _sort_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = rows[:, :-2]
    targets = rows[:, -2]
    weights = rows[:, -1]
    order = np.lexsort([targets, *points.T])
    return points[order], targets[order], weights[order]


def _mean_predictions(
    points: SizedTable, n_features: int, tops: Sequence[Tree], trees: DataFrame
) -> DataFrame:
    """Return each ``_point`` with its ``mean`` prediction across all trees.

    Points are hashed into buckets (the ``lot`` column) and shuffled as one block per bucket and cell.
    """
    n_buckets = max(math.ceil(points.n_rows * len(tops) / VOTES_PER_LOT), 1)
    n_tasks = task_count_for_rows(trees.sparkSession, points.n_rows * len(tops))

    def sort_points(bucket: pa.Table) -> pa.ChunkedArray:
        return bucket["_point"].take(np.lexsort(to_matrix(bucket["_point"]).T))

    def route_to_cells(bucket: pa.Table) -> pa.Table:
        matrix = to_matrix(sort_points(bucket))
        rows = np.column_stack([matrix, np.arange(len(matrix))])
        blocks = pa.Table.from_batches(
            [
                blocks_by_cell(find_cells(tops, i, matrix), rows)
                for i in range(len(tops))
            ]
        )
        return blocks.append_column("lot", pa.repeat(bucket["lot"][0], len(blocks)))

    def predict_cell(point_blocks: pa.Table, subtree: pa.Table) -> pa.Table:
        if not point_blocks.num_rows:
            return pa.table({})
        tree = Tree(*(subtree[name][0].values.to_numpy() for name in Tree._fields))
        rows = from_blocks(point_blocks["rows"], n_features + 1)
        predictions = np.column_stack(
            [rows[:, -1], tree.mean[tree.leaves(rows[:, :-1])]]
        )
        blocks = to_blocks(
            predictions, block_lengths(point_blocks["rows"], n_features + 1)
        )
        return pa.table(
            {"cell": point_blocks["cell"], "rows": blocks, "lot": point_blocks["lot"]}
        )

    def average_predictions(bucket: pa.Table, blocks: pa.Table) -> pa.Table:
        point_indices, values = from_blocks(blocks["rows"], 2).T
        tree_indices = np.repeat(
            blocks["cell"].to_numpy() % len(tops), block_lengths(blocks["rows"], 2)
        )
        predictions = np.full((len(bucket), len(tops)), np.nan)
        predictions[point_indices.astype(int), tree_indices] = values
        predictions.sort()
        # Clip the mean so that rounding error cannot push it outside the range of the per-tree predictions.
        return pa.table(
            {
                "_point": sort_points(bucket),
                "mean": (sum(predictions.T) / len(tops)).clip(
                    predictions[:, 0], predictions[:, -1]
                ),
            }
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(min(n_tasks, n_buckets), "lot").groupBy("lot")

    def group_by_cell(df: DataFrame, salt_expr: str) -> GroupedData:
        return (
            df.withColumn("salt", expr(salt_expr))
            .repartition(n_tasks, "cell", "salt")
            .groupBy("cell", "salt")
        )

    buckets = group_by_bucket(
        points.frame.withColumn("lot", pmod(F.hash("_point"), lit(n_buckets)))
    )
    points_by_cell = group_by_cell(
        buckets.applyInArrow(route_to_cells, BLOCK_SCHEMA),
        f"int(lot div {LOTS_PER_GROUP})",
    )
    trees_by_cell = group_by_cell(
        trees, f"explode(sequence(0, {(n_buckets - 1) // LOTS_PER_GROUP}))"
    )
    predictions_by_bucket = group_by_bucket(
        points_by_cell.cogroup(trees_by_cell).applyInArrow(predict_cell, BLOCK_SCHEMA)
    )
    return buckets.cogroup(predictions_by_bucket).applyInArrow(
        average_predictions, StructType(list(points.frame.schema)).add("mean", "double")
    )
