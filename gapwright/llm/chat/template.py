"""A chat template that prevents control token injection from message content and round-trips losslessly."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from gapwright.llm.expressions import substrings

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats each turn as ``<s>role<|text|>text</s>``.

    Within a role or text, delimiters and ``reserved`` tokens are escaped with a backslash after their first character,
    as in ``<\/s>``. Literal backslashes are doubled.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self._controls} | {ESCAPE}
        if any(
            len(token) < 2 or token[0] == ESCAPE or first_chars & set(token[1:])
            for token in self._controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and no first character again."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control tokens and backslashes. Null becomes an empty string."""
        token_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self._controls
        )
        pattern = "|".join([re.escape(ESCAPE), *token_patterns])
        return regexp_replace(
            coalesce(text, lit("")), pattern, "$0" + re.escape(ESCAPE)
        )

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escape``."""
        return regexp_replace(text, f"(?s){re.escape(ESCAPE)}(.)", "$1")

    def format(self, branches: DataFrame) -> DataFrame:
        """Format each ``best_branches`` path as a row: ``tree_id``, ``branch``, ``score``, ``text``, ``loss_spans``.

        Each loss span holds the ``start`` and ``end`` of a ``trained_roles`` turn's text, as 0-based code point
        offsets. A null role or text is treated as empty. Conversations are never truncated.
        """
        header = concat(
            lit(self.turn_start), self.escape(col("role")), lit(self.text_start)
        )
        keys = ["tree_id", "branch", "score"]
        turns = branches.select(
            *keys,
            "position",
            "role",
            header.alias("header"),
            self.escape(col("text")).alias("body"),
        )
        turns = turns.withColumn("turn", concat("header", "body", lit(self.turn_end)))
        end = F.sum(length("turn")).over(
            Window.partitionBy(*keys[:2]).orderBy("position")
        ) - len(self.turn_end)
        span = struct((col("end") - length("body")).alias("start"), "end")
        return (
            turns.withColumn("end", end)
            .groupBy(*keys)
            .agg(
                array_join(
                    sort_array(collect_list(struct("position", "turn")))["turn"], ""
                ).alias("text"),
                sort_array(
                    collect_list(when(col("role").isin(*self.trained_roles), span))
                ).alias("loss_spans"),
            )
        )

    def parse(self, text: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def parse_turn(raw_turn: Column) -> Column:
            parts = split(
                substr(raw_turn, lit(len(self.turn_start) + 1)),
                re.escape(self.text_start),
            )
            return struct(
                self.unescape(get(parts, 0)).alias("role"),
                self.unescape(get(parts, 1)).alias("text"),
            )

        return transform(
            array_remove(split(text, re.escape(self.turn_end)), ""), parse_turn
        )

    def loss_texts(self, text: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text of each loss span in a formatted conversation."""
        return transform(
            substrings(text, loss_spans), lambda escaped: self.unescape(escaped)
        )

    def audit(self, conversations: DataFrame) -> DataFrame:
        """Compute counts and SHA-256 digests from the output of ``format`` for reconciliation with the source."""
        loss_text = array_join(self.loss_texts(col("text"), col("loss_spans")), "")
        parsed = conversations.select(
            "tree_id",
            "branch",
            "text",
            self.parse(col("text")).alias("turns"),
            loss_text.alias("loss"),
        )
        lines = transform(
            "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
        )
        return parsed.select(
            "tree_id",
            size("turns").cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            length("loss").cast("long").alias("loss_chars"),
            sha2("loss", 256).alias("loss_sha256"),
            length("text").cast("long").alias("formatted_chars"),
            "branch",
        )
