"""Pairwise Jaccard links, for callers that need more than the connected components."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from gapwright.llm.jaccard.matrix import incidence_matrix, record, shingle_sets
from gapwright.llm.jaccard.product import find_linked_rows, group_by_tile
from gapwright.llm.jaccard.similarity import Similarity
from gapwright.llm.jaccard.tiles import group_by_anchor, candidate_group_pairs
from gapwright.operators.joins import lookup
from gapwright.runtime import checkpoint


@dataclass(frozen=True)
class JaccardLinks:
    """All links in a corpus. Documents with identical shingle sets form a class, represented by its smallest id.

    Documents are linked if their similarity is at or above the threshold. Null texts and texts without words have no
    class and no links. All other rows are included regardless of length, even duplicate rows and rows with null or
    duplicate ids. Extra columns are ignored, and empty input produces no rows. Unlike the connected components
    computation, this compares the distinct texts in a near-duplicate group pairwise, in tiles of bounded size.
    """

    sets: DataFrame
    classes: DataFrame
    tiles: GroupedData
    similarity: Similarity

    @classmethod
    def of(
        cls, documents: DataFrame, similarity: Similarity = Similarity()
    ) -> JaccardLinks:
        """Prepare the tiled matrix product from the ``doc_id`` and ``text`` columns."""
        texts = documents.select("doc_id", record(), "text")
        sets = shingle_sets(texts, similarity)
        by_set = sets.where("size > 0").groupBy("row")
        classes = checkpoint(
            by_set.agg(
                F.min("doc_id").alias("representative"), count("*").alias("n_copies")
            )
        )
        matrix = incidence_matrix(texts, sets, similarity)
        members = group_by_anchor(matrix, similarity)
        pairs = candidate_group_pairs(matrix, members, similarity, every_link=True)
        tiles = group_by_tile(
            matrix,
            members.join(classes, "row"),
            pairs,
            ["row", "representative", "n_copies"],
        )
        return cls(sets, classes, tiles, similarity)

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, its shingle set hash as ``class_id``, and the class ``representative``."""
        class_id = when(col("size") > 0, col("row")).alias("class_id")
        return lookup(self.sets, self.classes, ["row"]).select(
            "doc_id", class_id, "representative"
        )

    def pairs(self) -> DataFrame:
        """Return one row per pair of linked classes, with their ``overlap`` and ``jaccard`` similarity.

        ``class_a`` and ``class_b`` are represented by ``doc_a`` and ``doc_b``, with the smaller document id first.
        """
        similarity = self.similarity
        id_type = self.sets.schema["doc_id"].dataType.simpleString()

        def find_pairs(tile: pa.Table) -> pa.Table:
            tile, left, right, overlaps = find_linked_rows(tile, similarity)
            nodes = tile.select(["representative", "row"]).to_struct_array()
            sizes = tile["size"].to_numpy()
            jaccard = overlaps / (sizes[left] + sizes[right] - overlaps)
            return pa.table(
                {
                    "a": nodes.take(left),
                    "b": nodes.take(right),
                    "overlap": overlaps,
                    "jaccard": jaccard,
                }
            )

        node_type = f"struct<representative: {id_type}, row: long>"
        links = self.tiles.applyInArrow(
            find_pairs, f"a {node_type}, b {node_type}, overlap long, jaccard double"
        )
        return links.withColumns(
            {"a": least("a", "b"), "b": greatest("a", "b")}
        ).selectExpr(
            *(
                "a.representative AS doc_a",
                "b.representative AS doc_b",
                "overlap",
                "jaccard",
            ),
            *("a.row AS class_a", "b.row AS class_b"),
        )

    def counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it is linked to.

        Links are counted within each tile, so individual pairs are never shuffled.
        """
        similarity = self.similarity

        def count_links(tile: pa.Table) -> pa.Table:
            tile, left, right, _ = find_linked_rows(tile, similarity)
            n_copies = tile["n_copies"].to_numpy()
            n_links = np.zeros(len(tile), np.int64)
            np.add.at(n_links, left, n_copies[right])
            np.add.at(n_links, right, n_copies[left])
            return pa.table({"row": tile["row"], "n_links": n_links}).filter(
                n_links > 0
            )

        inter_class = self.tiles.applyInArrow(count_links, "row long, n_links long")
        intra_class = self.classes.where("n_copies > 1").select(
            "row", col("n_copies") - 1
        )
        totals = (
            inter_class.union(intra_class)
            .groupBy("row")
            .agg(F.sum("n_links").alias("n_links"))
        )
        return lookup(self.sets, totals, ["row"]).select(
            "doc_id", coalesce("n_links", lit(0)).alias("n_links")
        )
