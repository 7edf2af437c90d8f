"""Cluster and deduplicate documents by Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, min_by, struct, when

from gapwright.llm.jaccard.components import component_labels, relabel_nodes
from gapwright.llm.jaccard.matrix import incidence_matrix, record, shingle_sets
from gapwright.llm.jaccard.product import multiply
from gapwright.llm.jaccard.similarity import Similarity
from gapwright.llm.jaccard.tiles import group_by_anchor, candidate_group_pairs
from gapwright.operators.joins import lookup
from gapwright.runtime import checkpoint, eager_shuffle_cleanup


def jaccard_components(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    No similar pair is missed, regardless of cluster or text size; shingles and shingle sets are compared by 64-bit
    hash. Null texts and texts without words match nothing, not even their duplicates. Other duplicate rows match each
    other, and rows with the same id but different text are separate documents. Null ids sort last. Empty input
    returns no rows.
    """
    return _assign_components(documents, similarity).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
    )


def without_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each component from ``jaccard_components``, preserving all columns.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    leaders = (
        _assign_components(documents, similarity)
        .where("record = leader.record")
        .select("leader")
    )
    keyed = documents.select(
        struct("doc_id", record()).alias("leader"), struct("*").alias("document")
    )
    return (
        keyed.dropDuplicates(["leader"])
        .join(leaders, "leader", "semi")
        .select("document.*")
    )


def _assign_components(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``doc_id``, ``record`` and ``size``, with its component representative's key as ``leader``."""
    texts = documents.select("doc_id", record(), "text")
    with eager_shuffle_cleanup(documents.sparkSession):
        sets = shingle_sets(texts, similarity)
        matrix = incidence_matrix(texts, sets, similarity)
        members = group_by_anchor(matrix, similarity)
        edges = multiply(
            matrix,
            members,
            candidate_group_pairs(matrix, members, similarity),
            similarity,
        )

        # Rows already contracted into their anchor only need an edge if they are anchors themselves.
        contracted = members.where("row != node").select("row", "node")
        anchor_edges = contracted.join(
            contracted.select(col("node").alias("row")).distinct(), "row", "semi"
        )
        labels = component_labels(edges.toDF("a", "b").union(anchor_edges))
        nodes = relabel_nodes(sets, "row", contracted.toDF("node", "label"))
        labelled = checkpoint(
            relabel_nodes(nodes, "row", labels).withColumn(
                "row", when(col("size") > 0, col("row"))
            )
        )

    doc_key = struct("doc_id", "record")
    min_key = min_by(doc_key, struct(col("doc_id").isNull(), doc_key)).alias("leader")
    leaders = (
        labelled.where("row IS NOT NULL")
        .groupBy("row")
        .agg(min_key, count("*").alias("n"))
        .where("n > 1")
    )
    return lookup(labelled, leaders.drop("n"), ["row"]).withColumn(
        "leader", coalesce("leader", doc_key)
    )
