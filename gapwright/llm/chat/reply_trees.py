"""Select the highest-scoring root-to-leaf paths in reply trees using pointer jumping.

Each self-join doubles the distance of a message's ancestor pointer, so a tree of depth d takes about log2(d) iterations
on narrow rows. Pointers accumulate the scores of the nodes they skip, so branches are ranked before any is expanded.
The joins are salted to avoid skew from messages with many replies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    nanvl,
    nullif,
    row_number,
    shiftright,
    struct,
)

from gapwright.operators.joins import lookup
from gapwright.runtime import checkpoint, checkpoint_with_size


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into messages that each reply to the previous one.

    All rows are kept. Null turns sort last, ties are broken by role and text, and null is a valid conversation id.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered = turns.select(
        "conv_id", row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered.withColumnRenamed("conv_id", "tree_id").withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def best_branches(messages: DataFrame, n_branches: int = 1) -> DataFrame:
    """Return the messages on each tree's top paths: ``tree_id``, 1-based ``branch``, its mean ``score``, and each
    message's 0-based ``position``, ``message_id``, ``role`` and ``text``.

    Input columns are ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Ties are broken by
    longer path, then smaller leaf id. Null and NaN scores count as 0. A message with a null or unknown parent is a
    root. Messages are deduplicated by id, keeping the highest score. Messages with a null id, or whose ancestors lead
    into a cycle, are excluded. Empty input returns no rows.
    """
    content = struct(
        coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias("score")
    )
    for name in ("parent_id", "role", "text"):
        content = content.withField(name, col(name))
    grouped = messages.where("message_id IS NOT NULL").groupBy(
        struct("tree_id", "message_id").alias("node")
    )
    nodes = checkpoint(
        grouped.agg(F.max(content).alias("content")).select("node", "content.*")
    )

    parent_id = col("parent_id").cast(messages.select("message_id").schema[0].dataType)
    replies = nodes.select(
        "node", col("node").withField("message_id", parent_id).alias("parent"), "score"
    )
    edges = lookup(
        replies, nodes.selectExpr("node AS parent", "node AS ancestor"), ["parent"]
    )
    levels = _build_ancestor_levels(
        edges.select("node", "ancestor", "score", lit(1).cast("long").alias("length"))
    )

    parents = levels[0].selectExpr("ancestor AS node").distinct()
    leaves = checkpoint(_completed_paths(levels)).join(parents, "node", "anti")
    scored = leaves.withColumn("score", col("score") / col("length"))
    rank_window = Window.partitionBy("node.tree_id").orderBy(
        desc("score"), desc("length"), "node"
    )
    top_branches = scored.withColumn("branch", row_number().over(rank_window)).where(
        col("branch") <= n_branches
    )

    # Each distance from the leaf has a unique binary decomposition, so each message on a path is visited exactly once.
    # A path starts at the highest level that fits its depth, skipping the joins that only deeper trees need.
    top_leaves = checkpoint(
        top_branches.select(
            "node", "branch", "score", (col("length") - 1).alias("position")
        )
    )
    paths = top_leaves.limit(0)
    for power, level in reversed(list(enumerate(levels[:-1]))):
        paths = paths.unionByName(top_leaves.where(shiftright("position", power) == 1))
        ancestor = struct(
            col("ancestor").alias("node"),
            (col("position") - 2**power).alias("position"),
        )
        joined = paths.join(
            level.select("node", "ancestor").where("ancestor IS NOT NULL"),
            "node",
            "left",
        )
        paths = joined.select(
            "branch", "score", inline(array(struct("node", "position"), ancestor))
        )
        paths = paths.where("position >= 0")
    paths = paths.unionByName(top_leaves.where("position = 0"))
    return paths.join(nodes.select("node", "role", "text"), "node").select(
        "node.tree_id", "branch", "score", "position", "node.message_id", "role", "text"
    )


def _build_ancestor_levels(pointers: DataFrame) -> list[DataFrame]:
    """Build the binary lifting tables. Level k holds each node's ``ancestor`` at distance 2**k, or null.

    ``score`` and ``length`` are summed from the node up to, but excluding, that ancestor. Nodes whose pointer has
    passed the root are omitted from later levels, so only deep nodes are checkpointed again.
    """
    levels, first_level, prev_n_open = [], None, None
    while True:
        observation = Observation()
        level = checkpoint_with_size(
            pointers.observe(observation, count("ancestor").alias("n_open"))
        )
        levels.append(level.frame)
        # In a tree, at least one pointer passes the root per iteration. If none did, the rest are stuck in cycles.
        if observation.get["n_open"] in (0, prev_n_open):
            return levels
        first_level = first_level or level
        prev_n_open = observation.get["n_open"]
        active = level.frame.where("ancestor IS NOT NULL")
        # This table has one pointer per node, so it is the same size as the first level.
        hops = active.union(_completed_paths(levels)).select(
            struct("*").alias("far"), col("node").alias("ancestor")
        )
        pointers = lookup(
            active, first_level._replace(frame=hops), ["ancestor"]
        ).selectExpr(
            "node",
            "far.ancestor",
            "score + far.score AS score",
            "length + far.length AS length",
        )


def _completed_paths(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).where("ancestor IS NULL")
