"""BM25 over hashed terms: corpus-wide statistics and a per-shard inverted index.

Reference: Robertson and Zaragoza (2009), The probabilistic relevance framework: BM25 and beyond.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gapwright.llm.sums import sum_over_partitions
from gapwright.llm.text_arrays import (
    Characters,
    Words,
    hash_buckets,
    concat_ranges,
    run_starts,
    unique_counts,
    text_slices,
)

TERM_BITS = 20
ROW_TERMS = 2**10
K1, B = 1.2, 0.75
# Terms in at least this fraction of a shard's texts are stored as dense rows, which sum faster than posting lists.
DENSITY_THRESHOLD = 1 / 8


class Postings(NamedTuple):
    """Distinct (text, term) pairs, sorted by text and term, each with a count or weight."""

    texts: np.ndarray
    terms: np.ndarray
    values: np.ndarray


def term_counts(texts: pa.Array) -> Postings:
    """Compute term frequencies for each text in a slice. A term is a lowercased run of alphanumeric characters."""
    words = Words(
        Characters(texts), lambda char: ord(char.lower()[0]) if char.isalnum() else 0
    )
    keys, counts = unique_counts(
        words.owners << TERM_BITS | hash_buckets(words.hashes(), TERM_BITS)
    )
    return Postings(keys >> TERM_BITS, keys & (2**TERM_BITS - 1), counts)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics. Terms are hashed into a fixed-size table, so the size is always 8 MB."""

    n_documents: int
    n_bytes: int
    mean_length: float
    frequencies: np.ndarray
    rarities: np.ndarray

    @classmethod
    def of(cls, documents: DataFrame) -> CorpusStatistics:
        """Compute the statistics in a single scan of the ``text`` column."""

        def accumulate_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
            for texts in text_slices(batch[0]):
                postings = term_counts(texts)
                np.add.at(sums.ravel(), postings.terms, 1.0)
                sums[-1, :3] += (
                    len(texts),
                    pc.sum(pc.binary_length(texts), min_count=0).as_py(),
                    postings.values.sum(),
                )

        sums = sum_over_partitions(
            documents.select("text"),
            (2**TERM_BITS // ROW_TERMS + 1, ROW_TERMS),
            accumulate_batch,
        ).round()
        (n_documents, n_bytes, n_words), doc_freqs = sums[-1, :3], sums[:-1].ravel()
        idf = np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        mean_length = max(n_words, 1) / max(n_documents, 1)
        return cls(
            int(n_documents),
            int(n_bytes),
            mean_length,
            doc_freqs.astype("f4"),
            idf.astype("f4"),
        )

    def weighted(self, texts: pa.Array) -> Postings:
        """Compute the BM25 weight of each term in each text of a slice."""
        doc_idx, terms, counts = term_counts(texts)
        length_norm = K1 * (1 - B + B * np.bincount(doc_idx, counts) / self.mean_length)
        weights = (
            self.rarities[terms] * counts * (K1 + 1) / (counts + length_norm[doc_idx])
        )
        return Postings(doc_idx, terms, weights.astype(np.float32))

    def key_terms(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's highest-weighted ``term`` and its document frequency, ``n_documents``.

        Weights are scaled by ``1 - 1 / n_documents``, because a very rare term is unlikely to retrieve neighbours.
        """
        doc_idx, terms, weights = self.weighted(texts)
        weights *= 1 - 1 / self.frequencies[terms]
        max_weights = np.zeros(len(texts), weights.dtype)
        np.maximum.at(max_weights, doc_idx, weights)
        max_idx = np.flatnonzero(weights == max_weights[doc_idx])
        max_idx = max_idx[run_starts(doc_idx[max_idx])]
        top_terms = np.full(len(texts), -1)
        doc_freqs = np.full(len(texts), self.n_documents)
        top_terms[doc_idx[max_idx]], doc_freqs[doc_idx[max_idx]] = (
            terms[max_idx],
            self.frequencies[terms[max_idx]],
        )
        return pa.StructArray.from_arrays(
            [top_terms, doc_freqs], ["term", "n_documents"]
        )


class ShardIndex:
    """Inverted index over a shard's texts, weighted using corpus-wide statistics."""

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics):
        batch_postings, self.size = [], 0
        for batch in text_slices(texts):
            doc_idx, terms, weights = statistics.weighted(batch)
            batch_postings.append(
                (
                    (doc_idx + self.size).astype(np.int32),
                    terms.astype(np.int32),
                    weights,
                )
            )
            self.size += len(batch)
        doc_idx, terms, weights = map(np.concatenate, zip(*batch_postings, strict=True))

        self._lengths = np.bincount(terms, minlength=1).astype(np.int32)
        # Drop terms that occur in only one text, since they can't match a neighbour.
        self._lengths[self._lengths == 1] = 0
        is_shared = self._lengths.take(terms) > 0
        doc_idx = doc_idx[is_shared]
        self._terms = terms[is_shared]
        self._weights = weights[is_shared]
        self._bounds = np.searchsorted(doc_idx, np.arange(self.size + 1)).tolist()

        dense_terms = np.flatnonzero(self._lengths >= self.size * DENSITY_THRESHOLD)
        self._lengths[dense_terms] = 0
        is_sparse = self._lengths.take(self._terms) > 0
        sparse = np.flatnonzero(is_sparse)
        dense = np.flatnonzero(~is_sparse)
        term_order = np.sort(
            self._terms.take(sparse).astype(np.int64) << 32 | sparse
        ) & (2**32 - 1)
        self._posted_texts, self._posted_weights = doc_idx.take(
            term_order
        ), self._weights.take(term_order)
        # The posting list offset for a sparse term, or the row index for a dense term.
        self._places = self._lengths.cumsum(dtype=np.int32) - self._lengths
        self._places[dense_terms] = np.arange(len(dense_terms))
        self._dense = np.zeros((len(dense_terms), self.size), np.float32)
        self._dense[self._places.take(self._terms.take(dense)), doc_idx.take(dense)] = (
            self._weights.take(dense)
        )

    def scores(self, seed_idx: int) -> np.ndarray:
        """Score every text in the shard, using all of the seed document's terms as the query."""
        query = self._terms[self._bounds[seed_idx] : self._bounds[seed_idx + 1]]
        offsets = self._places.take(query)
        lengths = self._lengths.take(query)
        postings = concat_ranges(offsets, lengths)
        sparse_scores = np.bincount(
            self._posted_texts.take(postings),
            self._posted_weights.take(postings),
            self.size,
        )
        return sparse_scores + self._dense.take(offsets[lengths == 0], axis=0).sum(
            axis=0
        )
