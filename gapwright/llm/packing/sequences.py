"""Partition documents into shards by key term, and fill context windows with each seed document's unused neighbours."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from gapwright.llm.packing.bm25 import CorpusStatistics, ShardIndex
from gapwright.llm.packing.tokenizer import Encoder, Vocabulary
from gapwright.llm.text_arrays import concat_ranges, run_starts, runs, make_text_udf
from gapwright.runtime import broadcast
from gapwright.session import MAX_TASKS

ID_BYTES = 4
# Fixed overhead added to each document's size, which also bounds the number of documents per shard.
DOCUMENT_BYTES = 512
SHARDS_PER_LANE = 4
# Minimum lane count for a small corpus, provided each lane has enough text to make its one partial sequence negligible.
MIN_LANES, MIN_LANE_BYTES = 8, 2**20
# Documents that could share a key term are salted into cells of at most roughly this size.
CELL_DOCUMENTS = 512
LANE_BITS = 40
PIECES_PER_BATCH = 500
PIECES_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, record long"


@dataclass(frozen=True)
class PackSettings:
    """Settings for sequence packing.

    Each sequence holds ``window`` token ids and each shard holds ``shard_bytes`` of text. A seed document queries its
    shard with all of its terms.
    """

    end_id: int
    window: int = 2048
    shard_bytes: int = 8 * 2**20

    def __post_init__(self) -> None:
        if min(self.window, self.shard_bytes) < 1:
            raise ValueError("The window and a shard need a size of at least 1.")


def pack(
    documents: DataFrame, tokenizer_file: str, settings: PackSettings
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the token ids into pieces that fill sequences without gaps.

    Each piece has a ``doc_id``, the ``start`` and ``length`` of its ``ids`` (little-endian 32-bit) within the
    document's ``doc_tokens``, and its ``sequence_id`` and ``offset`` in that sequence. A sequence starts with a seed
    document and is filled with the seed's highest-scoring unused neighbours, with ties broken by order in the shard.
    A document that doesn't fit is split and seeds the next sequence. Only the last sequence of each task can be
    partial. The text is shuffled once, and the result is independent of row order. The tokenizer file is read on the
    driver and broadcast to the executors.

    A null or empty text produces only ``end_id``, and a long text spans several sequences. Every row is packed,
    including duplicates and rows with no id; ``record`` distinguishes such rows. Duplicate texts aren't treated as
    each other's neighbours. Empty input returns no rows.
    """
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    vocabulary_bc = broadcast(texts.sparkSession, Vocabulary.read(tokenizer_file))
    statistics = CorpusStatistics.of(texts)
    statistics_bc = broadcast(texts.sparkSession, statistics)

    def pack_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane = _Lane(Encoder(vocabulary_bc.value), statistics_bc.value, settings)
        for shard in _split_into_shards(batches, settings.shard_bytes):
            yield from lane.pieces_of(shard).to_batches(PIECES_PER_BATCH)
            # Arrow would otherwise retain the shard's memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

    schema = f"doc_id {texts.schema[0].dataType.simpleString()}, {PIECES_SCHEMA}"
    return _partition_by_lane(
        texts, statistics_bc, _n_lanes(statistics, settings)
    ).mapInArrow(pack_lane, schema)


def assemble(pieces: DataFrame, seq_len: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids`` padded to ``seq_len``, unpadded ``n_tokens``, and ``documents``."""
    parts = sort_array(collect_list(struct("offset", "length", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        rpad(ids, seq_len * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))).alias(
            "ids"
        ),
        "n_tokens",
        transform("parts", lambda part: part.dropFields("ids")).alias("documents"),
    )


def packing_order(
    index: ShardIndex,
    lengths: np.ndarray,
    digests: np.ndarray,
    token_offset: int,
    settings: PackSettings,
) -> np.ndarray:
    """Return the order in which to pack a shard's documents.

    Duplicates must be adjacent in the input. Each pass packs at most one copy of each text.
    """
    group_starts = run_starts(digests)
    n_copies = np.diff(group_starts, append=len(digests))
    order = []
    sizes = lengths.tolist()
    remaining = settings.window - token_offset % settings.window
    for copy_idx in range(n_copies.max()):
        score_mask = np.full(index.size, -np.inf)
        score_mask[group_starts[n_copies > copy_idx] + copy_idx] = 0
        seed_idx = scores = None
        for _ in range((n_copies > copy_idx).sum()):
            if scores is None:
                scores = (
                    score_mask
                    if seed_idx is None
                    else index.scores(seed_idx) + score_mask
                )
            best_idx = int(scores.argmax())
            order.append(best_idx)
            scores[best_idx] = score_mask[best_idx] = -np.inf
            if (
                seed_idx is None
                or remaining == settings.window
                or sizes[best_idx] > remaining
            ):
                seed_idx, scores = best_idx, None
            remaining = (remaining - sizes[best_idx] - 1) % settings.window + 1
    return np.array(order)


def _n_lanes(statistics: CorpusStatistics, settings: PackSettings) -> int:
    """Derive the lane count from the corpus size alone. A lane is a partition whose shards one task packs in order."""
    n_bytes = statistics.n_bytes + statistics.n_documents * DOCUMENT_BYTES
    n_needed = math.ceil(n_bytes / (SHARDS_PER_LANE * settings.shard_bytes))
    return min(max(n_needed, min(n_bytes // MIN_LANE_BYTES, MIN_LANES), 1), MAX_TASKS)


def _partition_by_lane(
    texts: DataFrame, statistics: Broadcast[CorpusStatistics], n_lanes: int
) -> DataFrame:
    """Repartition by ``lane`` and sort so that duplicates and documents with the same key term are adjacent."""
    key_term = make_text_udf(
        lambda batch: statistics.value.key_terms(batch),
        "struct<term: long, n_documents: long>",
    )
    keyed = texts.withColumns({"key": key_term("text"), "digest": xxhash64("text")})
    salt = pmod(
        xxhash64("doc_id", "digest"), ceil(col("key.n_documents") / CELL_DOCUMENTS)
    )
    salted = keyed.withColumn("cell", xxhash64("key.term", salt)).drop("key")
    partitioned = salted.withColumn(
        "lane", pmod("cell", lit(n_lanes)).cast("int")
    ).repartitionById(n_lanes, "lane")
    return partitioned.sortWithinPartitions("cell", "digest", "doc_id")


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a lane into shards by cumulative size, so that shard boundaries don't depend on batch boundaries."""
    buffer, current_id, n_bytes = [], 0, 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + DOCUMENT_BYTES
        )
        shard_ids = (n_bytes + sizes.cumsum() - sizes) // shard_bytes
        n_bytes += sizes.sum()
        for rows in runs(shard_ids):
            if shard_ids[rows.start] != current_id:
                shard = pa.concat_batches(buffer)
                buffer = []
                current_id = shard_ids[rows.start]
                yield shard
            buffer.append(batch[rows])
    if buffer:
        yield pa.concat_batches(buffer)


@dataclass
class _Lane:
    """Per-task packing state, which carries an unfinished sequence over from one shard to the next."""

    encoder: Encoder
    statistics: CorpusStatistics
    settings: PackSettings
    n_ids: int = 0
    n_records: int = 0

    def pieces_of(self, shard: pa.RecordBatch) -> pa.Table:
        """Order the shard's documents and split them at sequence boundaries."""
        ids, offsets = self.encoder.encode(shard["text"], self.settings.end_id)
        sizes = np.diff(offsets)
        doc_starts = np.empty(len(shard), np.int64)
        seq_len = self.settings.window
        index = ShardIndex(shard["text"], self.statistics)
        order = packing_order(
            index, sizes, shard["digest"].to_numpy(), self.n_ids, self.settings
        )
        doc_starts[order] = self.n_ids + sizes[order].cumsum() - sizes[order]

        n_pieces = (doc_starts + sizes - 1) // seq_len - doc_starts // seq_len + 1
        doc_idx = np.repeat(np.arange(len(shard)), n_pieces)
        seq_idx = concat_ranges(doc_starts // seq_len, n_pieces)
        piece_starts = np.maximum(doc_starts[doc_idx], seq_idx * seq_len)
        lengths = (
            np.minimum((doc_starts + sizes)[doc_idx], (seq_idx + 1) * seq_len)
            - piece_starts
        )
        buffers = np.append(0, lengths.cumsum() * ID_BYTES).astype(
            np.int32
        ), ids.astype("<u4", copy=False)
        lane_prefix = shard["lane"][0].as_py() << LANE_BITS
        pieces = {
            "doc_id": shard[0].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(), len(doc_idx), [None, *map(pa.py_buffer, buffers)]
            ),
            "doc_tokens": sizes[doc_idx],
            "sequence_id": lane_prefix + seq_idx,
            "offset": piece_starts - seq_idx * seq_len,
            "record": lane_prefix + self.n_records + doc_idx,
        }
        self.n_ids, self.n_records = self.n_ids + len(ids), self.n_records + len(shard)
        return pa.table(pieces)
