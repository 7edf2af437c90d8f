"""Candidate generation: group rows so the product is nearly block-diagonal, then select the blocks to multiply.

Each row is assigned to an *anchor*, the most central row it shares a prefix n-gram with. Rows linked to their anchor
are transitively connected, so they need not be compared with each other. This keeps the cost linear in the size of a
near-duplicate group, even a very large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from gapwright.llm.jaccard.matrix import prefix_entries
from gapwright.llm.jaccard.product import multiply
from gapwright.llm.jaccard.similarity import Similarity
from gapwright.operators.joins import lookup, salted_lookup
from gapwright.runtime import checkpoint

# Subgroups of the rows assigned to an anchor. FRINGE rows have too few shared n-grams to link to each other.
ANCHOR, FOLLOWERS, SETTLED, LOOSE, FRINGE = range(5)


def group_by_anchor(matrix: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each ``row`` with its ``size``, ``group`` and ``node`` (its anchor if linked to it, otherwise itself)."""
    anchored = _assign_anchors(matrix, similarity)
    non_anchors = anchored.where("row != anchor")
    anchors = non_anchors.select(
        col("anchor").alias("row"), lit(0).alias("size"), "anchor"
    ).distinct()
    members = anchors.withColumn("group", _group(ANCHOR)).unionByName(
        non_anchors.select("row", "size", "anchor", _group(FOLLOWERS).alias("group"))
    )
    pairs = anchors.select(
        _group(ANCHOR).alias("left"), _group(FOLLOWERS).alias("right")
    )
    anchor_links = multiply(
        matrix, members.withColumn("node", col("row")), pairs, similarity
    )

    with_links = anchored.join(
        anchor_links.select(col("node").alias("row"), "first"), "row", "left"
    )
    matches_anchor = col("first").isNotNull() | (col("row") == col("anchor"))
    subgroup = when(matches_anchor, SETTLED).when(col("leads"), LOOSE).otherwise(FRINGE)
    return checkpoint(
        with_links.select(
            "row",
            "size",
            _group(subgroup).alias("group"),
            coalesce("first", "row").alias("node"),
        )
    )


def candidate_group_pairs(
    matrix: DataFrame,
    members: DataFrame,
    similarity: Similarity,
    every_link: bool = False,
) -> DataFrame:
    """Return the pairs of groups, ``left`` and ``right``, that may contain a new link given the overlap bounds.

    The first n-gram shared by two linked rows is in both prefixes, and ``leads`` is true there for the smaller row:
    it has enough n-grams remaining to link to a row of the same size. With ``every_link``, links between rows already
    connected through their anchor are also considered.
    """
    grouped = lookup(
        matrix.select("row", "size", "grams"), members.select("row", "group"), ["row"]
    )
    gram_index = checkpoint(
        prefix_entries(grouped, similarity)
        .groupBy("gram", "group.anchor", "group.part")
        .agg(
            F.min("size").alias("size"),
            F.max("rest").alias("rest"),
            F.max(similarity.links(col("rest"), col("size"), col("size"))).alias(
                "leads"
            ),
            count("*").alias("n_rows"),
        )
        .select(
            "gram",
            struct("anchor", "part").alias("group"),
            "size",
            "rest",
            "leads",
            "n_rows",
        )
    )
    group_a = col("one.group")
    group_b = col("other.group")
    is_eligible = (group_a != group_b) | (
        ((group_a["part"] != SETTLED) | every_link) & (col("one.n_rows") > 1)
    )
    may_link = similarity.links(
        least("one.rest", "other.rest"), col("one.size"), col("other.size")
    )
    pairs = (
        gram_index.where("leads")
        .alias("one")
        .join(gram_index.alias("other"), "gram")
        .where(is_eligible & may_link)
    )
    return pairs.select(
        least(group_a, group_b).alias("left"), greatest(group_a, group_b).alias("right")
    ).distinct()


def _assign_anchors(matrix: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each row an ``anchor``, preferring one that passes the overlap bounds.

    ``leads`` is true if, at any prefix position, the row has enough n-grams remaining to link to a row of its own size.
    """
    entries = prefix_entries(matrix, similarity)
    most_central = F.max(struct("centrality", "row", "size", "rest")).alias("pivot")
    pivots = checkpoint(
        entries.groupBy("gram").agg(most_central, count("*").alias("n_rows"))
    )
    may_link = similarity.links(
        least("rest", "pivot.rest"), col("size"), col("pivot.size")
    )
    return checkpoint(
        salted_lookup(entries, pivots.drop("n_rows"), ["gram"], pivots)
        .groupBy("row", "size")
        .agg(
            F.max(struct(may_link, "pivot.centrality", "pivot.row"))["row"].alias(
                "anchor"
            ),
            F.max(similarity.links(col("rest"), col("size"), col("size"))).alias(
                "leads"
            ),
        )
    )


def _group(subgroup: Column | int) -> Column:
    return struct("anchor", lit(subgroup).alias("part"))
