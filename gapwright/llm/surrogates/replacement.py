"""Pseudonymise a corpus by replacing each PII entity with a unique surrogate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    first,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from gapwright.errors import UnsuitableDataError
from gapwright.llm.expressions import let
from gapwright.llm.surrogates.entities import entity, has_mention, mention_pattern
from gapwright.llm.surrogates.generation import (
    ATTEMPTS_PER_LENGTH,
    candidate,
    format_surrogate,
    permutation_surrogate,
)
from gapwright.llm.surrogates.names import GIVEN_NAMES, NameLists
from gapwright.operators.joins import lookup
from gapwright.runtime import checkpoint

SPANS_TYPE = "array<struct<start: long, end: long, kind: string>>"
# Attempt numbers to try in each assignment round. Nearly all entities are resolved within the first two attempts.
ROUNDS = [range(2), range(2, ATTEMPTS_PER_LENGTH)] + [
    range(n_extra * ATTEMPTS_PER_LENGTH, (n_extra + 1) * ATTEMPTS_PER_LENGTH)
    for n_extra in range(1, 9)
]


def with_surrogates(
    documents: DataFrame, secret: str, name_lists: NameLists = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and record the replacement spans in a ``surrogates`` column.

    Covers e-mail, IP and street addresses, phone, card, bank and social security numbers, access keys, passwords,
    dates of birth and names. Use ``with_more_names`` to extend ``name_lists``. All mentions of an entity map to the
    same surrogate, formatted to match each mention. Surrogates are unique per entity and never equal a real value in
    the corpus, except for given names and days within a year, which are permuted. The output is deterministic for a
    given corpus and ``secret``, and surrogates cannot be reversed without the secret.

    Each span has a ``kind`` and zero-based ``start`` and ``end`` code point offsets into the new text. Null, empty and
    PII-free texts are returned unchanged with no spans and are not shuffled. Texts are never truncated. Other columns,
    null ids and duplicate rows are preserved; an existing ``surrogates`` column is overwritten. Empty input returns
    no rows.
    """
    if not secret:
        raise ValueError("The secret must not be empty.")
    nested_df = documents.select(struct("*").alias("document"), "text")
    given_names = [name for names in name_lists.values() for name in names]
    has_pii = has_mention(col("text"), given_names)
    segments_df = checkpoint(_split_on_mentions(nested_df.where(has_pii), given_names))
    mapping_df = assign_surrogates(
        segments_df.select("entity").where("entity IS NOT NULL"), secret, name_lists
    )
    replaced_df = _reassemble_documents(
        lookup(segments_df, mapping_df, ["entity"])
    ).drop("row")
    unchanged_df = nested_df.where(~has_pii).withColumn(
        "spans", array().cast(SPANS_TYPE)
    )
    document = (
        col("document")
        .withField("text", col("text"))
        .withField("surrogates", col("spans"))
    )
    return (
        unchanged_df.unionByName(replaced_df)
        .select(document.alias("document"))
        .select("document.*")
    )


def assign_surrogates(
    entities: DataFrame, secret: str, name_lists: NameLists
) -> DataFrame:
    """Map each distinct ``entity`` to a ``surrogate`` identity.

    Each round generates candidates for the unassigned entities and rejects real or already assigned values.
    Collisions are resolved by lowest attempt number, then identity. Entities left unassigned retry in the next round.
    """
    kind = col("entity.kind")
    identity = col("entity.identity")
    mapping_df = entities.distinct().withColumn(
        "surrogate", permutation_surrogate(col("entity"), secret, name_lists)
    )
    for attempts in ROUNDS:
        reserved_df = mapping_df.select(
            "entity",
            lit(-1).alias("attempt"),
            explode(array(identity, "surrogate")).alias("value"),
        )
        pending_df = mapping_df.where("surrogate IS NULL").select(
            "entity", explode(lit(list(attempts))).alias("attempt")
        )
        candidates_df = pending_df.withColumn(
            "value", candidate(col("entity"), col("attempt"), secret)
        )
        by_value = candidates_df.union(reserved_df.where("value IS NOT NULL")).groupBy(
            kind, "value"
        )
        accepted_df = by_value.agg(
            F.min(struct("attempt", "entity")).alias("claim")
        ).where("claim.attempt >= 0")
        assigned_df = accepted_df.groupBy("claim.entity").agg(
            min_by("value", "claim.attempt").alias("won")
        )

        observation = Observation()
        updated_df = mapping_df.join(assigned_df, "entity", "left").select(
            "entity", coalesce("surrogate", "won").alias("surrogate")
        )
        mapping_df = checkpoint(
            updated_df.observe(
                observation, count_if(isnull("surrogate")).alias("n_open")
            )
        )
        if not observation.get["n_open"]:
            return mapping_df
    raise UnsuitableDataError(
        "There are more entities of one kind than unused values to replace them with."
    )


def _split_on_mentions(df: DataFrame, given_names: Sequence[str]) -> DataFrame:
    """Explode each text into ordered segments, each holding a ``gap`` and the ``mention`` that follows it.

    Only the first segment carries the document's other columns.
    """
    text = col("text")
    segments = let(
        mention_pattern(text, given_names),
        lambda pattern: zip_with(
            split(text, pattern),
            regexp_extract_all(text, pattern, 0),
            lambda gap, mention: struct(gap.alias("gap"), mention.alias("mention")),
        ),
    )
    metadata = col("document").withField("text", lit(None).cast("string"))
    indexed_df = df.select(
        monotonically_increasing_id().alias("row"),
        metadata.alias("document"),
        segments.alias("pieces"),
    )
    return indexed_df.select(
        "row", "document", posexplode("pieces").alias("position", "piece")
    ).select(
        *("row", "position", "piece.gap", "piece.mention"),
        entity(col("piece.mention"), given_names).alias("entity"),
        when(col("position") == 0, col("document")).alias("document"),
    )


def _reassemble_documents(segments_df: DataFrame) -> DataFrame:
    replaced_df = segments_df.withColumn(
        "written",
        format_surrogate(col("mention"), col("entity.kind"), col("surrogate")),
    )
    replaced_df = replaced_df.withColumn("text", concat_ws("", "gap", "written")).drop(
        "gap"
    )
    offsets_df = replaced_df.withColumn(
        "end", F.sum(length("text")).over(Window.partitionBy("row").orderBy("position"))
    )
    span = struct((col("end") - length("written")).alias("start"), "end", "entity.kind")
    return offsets_df.groupBy("row").agg(
        first("document", ignorenulls=True).alias("document"),
        array_join(
            sort_array(collect_list(struct("position", "text")))["text"], ""
        ).alias("text"),
        sort_array(collect_list(when(isnotnull("mention"), span))).alias("spans"),
    )
