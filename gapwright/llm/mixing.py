"""Mix data sources to target weights by sampling blocks of words, using only DataFrame operations.

Each source's documents are concatenated and split into fixed-length blocks. Every output shard samples how many blocks
it takes from each source. A source's draws follow a pseudorandom permutation of its block indices, with a new
permutation per epoch, and blocks are joined to the draws by index. Planning shuffles only document sizes. The text is
shuffled once, when a plan is materialized as blocks or documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gapwright.errors import UnsuitableDataError
from gapwright.functions.draws import random_bigint
from gapwright.llm.corpus import SPACE, WORD, word_count
from gapwright.llm.expressions import constant, let
from gapwright.operators.joins import lookup
from gapwright.operators.ranking import with_running_total
from gapwright.runtime import checkpoint
from gapwright.session import task_count_for_rows

# Sources are weighted manually or by rule, and their statistics are collected to the driver, so their number is capped.
MAX_SOURCES = 100_000
PERMUTATION_ROUNDS = 48

Source = str | None
WeightFunction = Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``scale`` times the corpus word count, with at most ``max_epochs`` epochs per source."""

    scale: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.scale, self.max_epochs) < 0
            or min(self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "Scale and epochs can't be negative, and blocks and shards need a size of at least 1."
            )


def repeating_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns these weights to the sources round-robin."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], settings: MixSettings
) -> list[float]:
    """Allocate the word budget by weight, redistributing any excess over a source's cap to the others by weight."""
    targets = [0.0] * len(sizes)
    budget = settings.scale * sum(sizes)
    scarcest_first = sorted(
        (i for i, weight in enumerate(weights) if weight > 0),
        key=lambda i: sizes[i] / weights[i],
    )
    remaining_weights = list(accumulate(weights[i] for i in reversed(scarcest_first)))
    for i in scarcest_first:
        targets[i] = min(
            budget * weights[i] / remaining_weights.pop(),
            float(settings.max_epochs * sizes[i]),
        )
        budget -= targets[i]
    return targets


def permute_index(index: Column, n: Column, key: Column) -> Column:
    """Map an index in ``[0, n)`` to its position in the permutation selected by ``key``. Works for any ``n``.

    Reference: Hoang, Morris and Rogaway (2012), An enciphering scheme based on a card shuffle.
    """

    def swap_or_not(x: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), n) - x, n)
        return when(
            xxhash64(key, round_number, greatest(x, partner)) < 0, partner
        ).otherwise(x)

    return aggregate(
        sequence(lit(1), lit(PERMUTATION_ROUNDS)), index.cast("long"), swap_or_not
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan for mixing the sources of a corpus.

    ``pieces`` has one row per document per sampled block. ``shard`` and ``slot`` locate the block in the output,
    ``start`` and ``length`` give the document's word range, ``offset`` is the position of that range in the block, and
    ``epoch`` is the pass over the source.
    """

    corpus: DataFrame
    layout: DataFrame
    pieces: DataFrame

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: Mapping[Source, float] | WeightFunction,
        settings: MixSettings = MixSettings(),
    ) -> Mix:
        """Plan a mix in which each ``source`` contributes exactly its target word count.

        ``weights`` may be a function that receives the sources sorted by code point. Null is a separate source and
        sorts last. Sources without a positive weight contribute nothing. Null or empty texts have size 0 and are
        never sampled; long texts span several blocks. Every row is a document, including duplicates and rows with no
        id. The plan is deterministic given the rows and seed, regardless of row order. Empty input gives an empty mix.
        """
        sizes = checkpoint(
            documents.select(
                _key(),
                struct("source").alias("origin"),
                word_count(col("text")).alias("size"),
            )
        )
        sources = _compute_source_stats(sizes, weights, settings)
        layout = _assign_word_offsets(sizes, sources, settings)
        sampled_blocks = _sample_blocks(documents.sparkSession, sources, settings)

        block_start = col("block") * settings.block_words
        first, last = (
            _floor_div(col("begin") + x, settings.block_words)
            for x in (0, col("size") - 1)
        )
        spans = layout.where("size > 0").withColumn(
            "block", explode(sequence(first, last))
        )
        lo = greatest("begin", block_start)
        hi = least(col("begin") + col("size"), block_start + col("n_words"))
        pieces = spans.join(sampled_blocks, ["number", "block"]).select(
            *("shard", "slot", "row", "key", "size", "epoch"),
            (lo - col("begin")).alias("start"),
            (hi - lo).alias("length"),
            (lo - block_start).alias("offset"),
        )
        return cls(documents, layout, pieces.where("length > 0"))

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, words ``taken``, and its source's ``source_size`` and ``target``."""
        words_sampled = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        return self.layout.join(words_sampled, "row", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "origin.source",
        )

    def blocks(self) -> DataFrame:
        """Return the mix as one row per block, with ``shard``, ``slot``, ``source``, ``doc_ids`` and ``words``."""
        samples = self.pieces.groupBy("row", "key").agg(
            collect_list(struct("*")).alias("uses")
        )

        def slice_words(words: Column) -> Column:
            return transform(
                "uses", lambda piece: piece.withField("words", _span(words, piece))
            )

        word_slices = inline(
            let(regexp_extract_all("document.text", lit(WORD), 0), slice_words)
        )
        parts = sort_array(collect_list(struct("offset", "key.doc_id", "words"))).alias(
            "parts"
        )
        pieces_with_words = self._with_documents(samples).select(
            "document.source", word_slices
        )
        blocks = pieces_with_words.groupBy("shard", "slot", "source").agg(parts)
        return blocks.withColumns(
            {"doc_ids": col("parts.doc_id"), "words": flatten("parts.words")}
        ).drop("parts")

    def documents(self) -> DataFrame:
        """Return the mix with all corpus columns, as one row per document per epoch that samples any part of it.

        Fully sampled documents are unchanged. If the last epoch samples only some of a document's blocks, its text is
        reduced to those blocks.
        """
        spans = sort_array(collect_list(struct("start", "length"))).alias("spans")
        samples = self.pieces.groupBy("row", "key", "epoch").agg(
            spans, (F.sum("length") == F.max("size")).alias("whole")
        )

        def concat_spans(words: Column) -> Column:
            return array_join(
                flatten(transform("spans", lambda span: _span(words, span))), ""
            )

        partial_text = let(
            regexp_extract_all("document.text", lit(f"{WORD}{SPACE}*"), 0), concat_spans
        )
        text = when(col("whole"), col("document.text")).otherwise(partial_text)
        return (
            self._with_documents(samples)
            .select(col("document").withField("text", text).alias("x"))
            .select("x.*")
        )

    def _with_documents(self, df: DataFrame) -> DataFrame:
        return (
            self.corpus.select(_key(), struct("*").alias("document"))
            .dropDuplicates(["key"])
            .join(df, "key")
        )


def _key() -> Column:
    """Build a join key that is equal for duplicate rows and still matches when the id is null."""
    return struct(
        "doc_id", xxhash64(isnull("source"), "source", "text").alias("digest")
    ).alias("key")


def _span(words: Column, span: Column) -> Column:
    return F.slice(words, (span["start"] + 1).cast("int"), span["length"].cast("int"))


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _compute_source_stats(
    sizes: DataFrame,
    weights: Mapping[Source, float] | WeightFunction,
    settings: MixSettings,
) -> list[dict]:
    """Compute per-source statistics, including the word quota and the number of draws needed to meet it."""
    totals = sizes.groupBy("origin.source").agg(
        F.sum("size").alias("size"), count("*").alias("n_rows")
    )
    rows = sorted(
        totals.limit(MAX_SOURCES + 1).collect(),
        key=lambda row: (row.source is None, row.source),
    )
    if len(rows) > MAX_SOURCES:
        raise UnsuitableDataError(
            f"The column source has more than {MAX_SOURCES} values. Group them first."
        )
    weights = weights([row.source for row in rows]) if callable(weights) else weights
    targets = capped_targets(
        [row.size for row in rows],
        [weights.get(row.source, 0) for row in rows],
        settings,
    )

    sources = []
    for source_idx, (row, target) in enumerate(zip(rows, targets, strict=True)):
        n_epochs, remainder = divmod(round(target), max(row.size, 1))
        n_blocks, n_remainder_blocks = (
            -(-n_words // settings.block_words) for n_words in (row.size, remainder)
        )
        sources.append(
            {
                "number": source_idx,
                "origin": {"source": row.source},
                "source_size": row.size,
                "target": target,
                "n_buckets": math.isqrt(row.n_rows),
                "quota": round(target),
                "n_blocks": n_blocks,
                "n_draws": n_epochs * n_blocks + n_remainder_blocks,
            }
        )
    return sources


def _source_stats_literal(sources: list[dict], fields: str) -> Column:
    return constant(sources, f"array<struct<{fields}>>")


def _assign_word_offsets(
    sizes: DataFrame, sources: list[dict], settings: MixSettings
) -> DataFrame:
    """Order each source's documents randomly and assign each one its starting word offset, ``begin``.

    The running total is computed in two levels, each over about the square root of the source's row count, so a
    skewed source can't overload a single task.
    """
    fields = "number: int, origin: struct<source: string>, source_size: long, target: double, n_buckets: long"
    source_stats = sizes.sparkSession.range(1, numPartitions=1).select(
        inline(_source_stats_literal(sources, fields))
    )
    sort_key = random_bigint(["key"], settings.seed, "order")
    df = lookup(sizes, source_stats, ["origin"]).withColumns(
        {"ticket": sort_key, "bucket": pmod(sort_key, "n_buckets")}
    )

    def running_size(keys: list[str], *order: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    buckets = df.groupBy("number", "bucket").agg(F.sum("size").alias("size"))
    offsets = buckets.select(
        "number",
        "bucket",
        (running_size(["number"], "bucket") - col("size")).alias("base"),
    )
    begin = (
        col("base") + running_size(["number", "bucket"], "ticket", "key") - col("size")
    )
    with_offsets = df.join(offsets, ["number", "bucket"]).withColumn("begin", begin)
    with_row_ids = with_offsets.withColumn("row", monotonically_increasing_id())
    return checkpoint(with_row_ids.drop("bucket", "n_buckets", "ticket", "base"))


def _shard_ranges(
    spark: SparkSession, sources: list[dict], settings: MixSettings
) -> DataFrame:
    """Return the range of draws ``[first, stop)`` for each ``shard`` and source ``number``.

    Each slot samples a source in proportion to its share, so a shard's counts are multinomial. Their running totals
    are then rescaled, by a relative amount of about 1 / sqrt(n_draws), to end exactly at the quota. A large source
    appears in every shard, so its running totals are computed in slices.
    """
    boundaries = list(accumulate((source["n_draws"] for source in sources), initial=0))
    slots = spark.range(
        boundaries[-1], numPartitions=task_count_for_rows(spark, boundaries[-1])
    )
    samples = slots.select(
        _floor_div(col("id"), settings.shard_blocks).alias("shard"),
        pmod(
            random_bigint(["id"], settings.seed, "source"), lit(max(boundaries[-1], 1))
        ).alias("ticket"),
        lit(0).alias("number"),
    )
    # Binary search for the source whose range contains the random value in ``ticket``.
    for bit in reversed(range(len(sources).bit_length())):
        candidate = col("number") + 2**bit
        should_advance = get(constant(boundaries, "array<long>"), candidate) <= col(
            "ticket"
        )
        samples = samples.withColumn(
            "number", when(should_advance, candidate).otherwise(col("number"))
        )

    # Add one extra sample per source, so that a source too small to be sampled by any slot still gets a shard.
    n_shards = max(math.ceil(boundaries[-1] / settings.shard_blocks), 1)
    random_shard = pmod(random_bigint(["id"], settings.seed, "spare"), lit(n_shards))
    extra_samples = spark.range(len(sources)).select(
        random_shard, col("id").cast("int")
    )
    counts = (
        samples.drop("ticket").union(extra_samples).groupBy("shard", "number").count()
    )

    running_totals = with_running_total(
        counts, ["number"], ["shard"], col("count"), {"total": col("count")}
    )
    n_draws = _source_stats_literal(sources, "n_draws: decimal(19, 0)")[col("number")][
        "n_draws"
    ]
    preceding = col("preceding")
    first, stop = (
        _floor_div(n * n_draws, col("total"))
        for n in (preceding, preceding + col("count"))
    )
    return running_totals.select(
        "shard", "number", first.alias("first"), stop.alias("stop")
    ).where("first < stop")


def _sample_blocks(
    spark: SparkSession, sources: list[dict], settings: MixSettings
) -> DataFrame:
    """Return the source ``number``, ``epoch``, ``block`` and ``n_words`` for each ``shard`` and ``slot``.

    A source's trailing partial block stays last in every epoch, and its final draw is truncated to meet the quota.
    """
    # Each range is only a few bytes but explodes into many draws, so Spark must not size these partitions by bytes.
    n_tasks = task_count_for_rows(
        spark, PERMUTATION_ROUNDS * sum(source["n_draws"] for source in sources)
    )
    ranges = _shard_ranges(spark, sources, settings).repartition(n_tasks, "shard")
    draws = ranges.select(
        "shard", "number", explode(sequence("first", col("stop") - 1)).alias("draw")
    )
    source = _source_stats_literal(
        sources, "source_size: long, quota: long, n_blocks: long"
    )[col("number")]
    slot_window = Window.partitionBy("shard").orderBy(
        random_bigint(["number", "draw"], settings.seed, "slot")
    )
    draws = draws.withColumns(
        {
            "slot": row_number().over(slot_window) - 1,
            "epoch": _floor_div(col("draw"), source["n_blocks"]),
            "turn": col("draw") % source["n_blocks"],
            "n_full": _floor_div(source["source_size"], settings.block_words),
        }
    )
    epoch_step = col("turn")
    n_full = col("n_full")
    key = random_bigint(["number", "epoch"], settings.seed, "permutation")
    remaining_words = (
        source["quota"]
        - col("epoch") * source["source_size"]
        - epoch_step * settings.block_words
    )
    return draws.select(
        *("shard", "slot", "number", "epoch"),
        when(epoch_step < n_full, permute_index(epoch_step, n_full, key))
        .otherwise(epoch_step)
        .alias("block"),
        least(remaining_words, lit(settings.block_words)).alias("n_words"),
    )
