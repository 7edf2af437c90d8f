"""The document-by-n-gram incidence matrix, pruned of rows and columns that cannot contribute to a link."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from gapwright.llm.jaccard.similarity import Similarity
from gapwright.operators.joins import lookup, salted_lookup
from gapwright.runtime import checkpoint

# The prefilter extends the shortest lossless prefix by a row's minimum required overlap divided by this value.
SCREEN_DIVISOR = 12


def record() -> Column:
    """Hash ``doc_id`` and ``text`` into a record key that distinguishes rows with null or duplicate ids."""
    return xxhash64("doc_id", "text").alias("record")


def shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each text's ``doc_id``, ``record``, matrix ``row`` and set ``size``. Exact duplicates share a ``row``."""
    sets = texts.select(
        "doc_id", "record", similarity.shingle_set("text", lambda size: 0).alias("set")
    )
    return checkpoint(sets.select("doc_id", "record", "set.row", "set.size"))


def incidence_matrix(
    texts: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each ``row`` that may have a link, with its ``size`` and its shared ``grams``, sorted rarest first.

    ``centrality`` is highest for rows made of frequent n-grams, such as the original in a group of near-duplicates.
    """
    deduped = (
        sets.where("size > 0")
        .groupBy("row")
        .agg(F.min("record").alias("record"), F.min("size").alias("size"))
    )
    with_unshared = deduped.join(
        _count_unshared_shingles(texts, similarity), "row", "left"
    ).fillna({"n_private": 0})
    candidates = with_unshared.where(
        similarity.may_link(col("size") - col("n_private"), col("size"))
    )
    filtered = lookup(
        texts, candidates.select("record", lit(True).alias("wanted")), ["record"]
    ).where("wanted")
    rows = checkpoint(
        filtered.select(
            similarity.shingle_set("text", lambda size: size).alias("set")
        ).select("set.*")
    )

    entries = rows.select("row", "size", explode("grams").alias("gram"))
    shared_grams = checkpoint(
        entries.groupBy("gram").agg(count("*").alias("n_rows")).where("n_rows > 1")
    )
    shared_entries = salted_lookup(entries, shared_grams, ["gram"], shared_grams).where(
        "n_rows IS NOT NULL"
    )
    # Each matrix row is a single document, so partial aggregation before this shuffle would not help.
    by_row = shared_entries.repartition("row").groupBy("row", "size")
    row_grams = by_row.agg(
        sort_array(collect_set(struct("n_rows", "gram"))).alias("columns")
    )
    centrality = aggregate(
        "columns.n_rows", lit(0.0), lambda acc, n: acc + log(n)
    ) / col("size")
    return checkpoint(
        row_grams.where(
            similarity.may_link(F.size("columns").cast("long"), col("size"))
        ).select(
            "row",
            "size",
            col("columns.gram").alias("grams"),
            centrality.alias("centrality"),
        )
    )


def prefix_entries(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Explode each row's prefix: one entry per ``gram`` that could be the first it shares with a linked row.

    ``rest`` counts the row's n-grams from that position onwards, which is an upper bound on the overlap.
    """
    n_shared = F.size("grams").cast("long")
    prefix = F.slice(
        "grams", 1, (n_shared - _min_overlap(col("size"), similarity) + 1).cast("int")
    )
    other_cols = [name for name in rows.columns if name != "grams"]
    entries = rows.select(
        *other_cols, n_shared.alias("rest"), prefix.alias("prefix")
    ).select(*other_cols, "rest", posexplode("prefix").alias("position", "gram"))
    return entries.withColumn("rest", col("rest") - col("position")).drop("position")


def _count_unshared_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Count, as ``n_private``, the hashes in each row's prefix that appear in no other row's prefix.

    The prefix is roughly the lowest third of a row's hashes. For a required overlap ``a``, its length is
    ``size - a + extra``, where ``extra`` grows no faster than ``a``. A linked row's prefix must contain at least
    ``extra`` of those hashes, so more than ``size - a`` unshared hashes rule out any link.
    """

    def prefix_length(size: int) -> int:
        min_overlap = -(-size * similarity.percent // 100)
        return size - min_overlap + min_overlap // SCREEN_DIVISOR + 1

    sets = texts.select(similarity.shingle_set("text", prefix_length).alias("set"))
    entries = sets.select("set.row", explode("set.grams").alias("gram"))
    row_bounds = entries.groupBy("gram").agg(
        F.min("row").alias("row"), F.max("row").alias("last_row")
    )
    return (
        row_bounds.where("row = last_row")
        .groupBy("row")
        .agg(count("*").alias("n_private"))
    )


def _min_overlap(size: Column, similarity: Similarity) -> Column:
    return ceil(size * similarity.percent / 100)
