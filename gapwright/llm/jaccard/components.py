"""Connected components by randomised contraction, in a number of rounds logarithmic in the size of the graph.

Reference: Bögeholz, Brand and Todor (2020), In-database connected component analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from gapwright.operators.joins import lookup
from gapwright.runtime import SizedTable, checkpoint_with_size


def component_labels(edges: DataFrame) -> SizedTable:
    """Map each ``node`` to a ``label``, its component's representative. Edges have bigint endpoints ``a`` and ``b``."""
    edges = checkpoint_with_size(_to_undirected_edges(edges))
    rounds = []
    while edges.n_rows or not rounds:
        endpoints = explode(array("a", "b"))
        neighbours = (
            edges.compact().withColumn("node", endpoints).withColumn("label", endpoints)
        )
        representative = min_by("label", xxhash64(lit(len(rounds)), "label")).alias(
            "label"
        )
        rounds.append(
            checkpoint_with_size(neighbours.groupBy("node").agg(representative))
        )
        edges = checkpoint_with_size(
            _to_undirected_edges(
                relabel_nodes(
                    relabel_nodes(edges.compact(), "a", rounds[-1]), "b", rounds[-1]
                )
            )
        )
    labels = rounds.pop()
    for round_labels in reversed(rounds):
        labels = checkpoint_with_size(
            relabel_nodes(round_labels.compact(), "label", labels)
        )
    return labels


def relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame | SizedTable
) -> DataFrame:
    """Replace each node id in ``column`` with its ``label``. Unmatched ids are unchanged."""
    labels = checkpoint_with_size(labels)
    mapping = labels._replace(
        frame=labels.frame.select(
            col("node").alias(column), col("label").alias("_label")
        )
    )
    return (
        lookup(df, mapping, [column])
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
