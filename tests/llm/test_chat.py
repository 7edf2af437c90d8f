"""Tests for chat branch selection and formatting. All conversations are synthetic."""

import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from gapwright.llm import jobs
from gapwright.llm.chat import ChatTemplate, best_branches
from gapwright.llm.corpus import SCHEMAS
from gapwright.runtime import local_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import NAN, read_pandas_table, tuples

MESSAGE_SCHEMA = "tree_id bigint, message_id bigint, parent_id int, role string, text string, score double"
TEMPLATE = ChatTemplate()


def collect_paths(df):
    paths = {}
    for tree_id, branch, _, message_id in tuples(
        df.select("tree_id", "branch", "position", "message_id")
    ):
        paths.setdefault((tree_id, branch), []).append(message_id)
    return paths


def reference_best_paths(messages, n_branches):
    best_paths = {}
    for tree_id in {message[0] for message in messages}:
        messages_by_id = {
            message[1]: message for message in messages if message[0] == tree_id
        }
        paths = [
            [leaf]
            for leaf in messages_by_id.keys()
            - {message[2] for message in messages_by_id.values()}
        ]
        for path in paths:
            while messages_by_id[path[0]][2] is not None:
                path.insert(0, messages_by_id[path[0]][2])
        paths.sort(
            key=lambda path: (
                -sum(messages_by_id[i][5] for i in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        best_paths |= {
            (tree_id, branch): path for branch, path in enumerate(paths[:n_branches], 1)
        }
    return best_paths


def collect_formatted_chats(df):
    turns = TEMPLATE.parse(col("text"))
    loss_texts = TEMPLATE.loss_texts(col("text"), col("loss_spans"))
    return {
        row[0]: ([tuple(turn) for turn in row[1]], row[2])
        for row in df.select("tree_id", turns, loss_texts).collect()
    }


def test_best_branches_match_brute_force(spark, either_plan):
    rng = np.random.default_rng(0)
    messages = [
        (
            tree_id,
            i,
            max(i - int(rng.integers(1, 2 + tree_id)), 0) if i else None,
            "user",
            f"m{i}",
            float(rng.integers(3)),
        )
        for tree_id in range(12)
        for i in range(rng.integers(1, 40) if tree_id else 33)
    ]
    branches_df = best_branches(
        with_conflicting_columns(local_table(spark, messages, MESSAGE_SCHEMA)), 3
    )
    assert collect_paths(branches_df) == reference_best_paths(messages, 3)


def test_best_branches_handles_skewed_parent_ids(spark, either_plan):
    messages = [
        (1, i, max(i - 300, 0) if i else None, "user", f"m{i}", float(i % 17))
        for i in range(600)
    ]
    assert collect_paths(
        best_branches(local_table(spark, messages, MESSAGE_SCHEMA), 4)
    ) == reference_best_paths(messages, 4)


def test_best_branches_handles_orphans_cycles_nulls_and_duplicate_ids(
    spark, either_plan
):
    messages = [
        *[
            (1, 1, 99, "user", "orphan", None),
            (1, 2, 1, None, None, NAN),
            (1, None, 2, "user", "no id", 9.0),
        ],
        *[
            (2, 1, 2, "user", "cycle", 9.0),
            (2, 2, 1, "user", "cycle", 9.0),
            (2, 3, 2, "user", "hangs on it", 9.0),
        ],
        *[(2, 4, 4, "user", "own parent", 9.0), (2, 5, None, "user", "sound", 0.0)],
        (None, 1, None, "user", "worse", 1.0),
        *[(None, 1, None, "user", "better", 2.0)] * 2,
    ]
    branches_df = best_branches(local_table(spark, messages, MESSAGE_SCHEMA), 5)
    assert tuples(branches_df.select("tree_id", "position", "text", "score")) == [
        (None, 0, "better", 2.0),
        (1, 0, "orphan", 0.0),
        (1, 1, None, 0.0),
        (2, 0, "sound", 0.0),
    ]


def test_arbitrary_roles_and_texts_round_trip_without_marker_injection(spark):
    rng = np.random.default_rng(1)
    fragments = [
        "<s>",
        "</s>",
        "<|text|>",
        "[INST]",
        "[/INST]",
        "\\",
        "<",
        "</s",
        "/s>",
        "<\\/s>",
        "\n",
        "$1",
        "😀",
        "ok ",
    ]

    def random_text(n):
        return "".join(rng.choice(fragments, rng.integers(n)))

    rows = [
        (
            i // 4,
            i % 4,
            "assistant" if rng.random() < 0.5 else random_text(3),
            random_text(8),
        )
        for i in range(400)
    ]
    formatted_df = jobs.format_turns(local_table(spark, rows, SCHEMAS["conversations"]))
    for conv_id, (turns, loss_texts) in collect_formatted_chats(formatted_df).items():
        assert turns == [row[2:] for row in rows if row[0] == conv_id]
        assert loss_texts == [text for role, text in turns if role == "assistant"]
    marker_counts = {
        tuple(row.text.count(marker) for marker in fragments[:5])
        for row in formatted_df.collect()
    }
    assert marker_counts == {(4, 4, 4, 0, 0)} and formatted_df.count() == 100


def test_edge_case_turns_are_preserved_in_deterministic_order(spark):
    long_text = "é</s>" * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", "b"),
        (1, 5, "assistant", "b"),
        (1, 5, "assistant", None),
        (1, -2, None, "first"),
    ]
    turns_df = with_conflicting_columns(
        local_table(
            spark, [*rows, (None, 0, "assistant", long_text)], SCHEMAS["conversations"]
        )
    )
    assert collect_formatted_chats(jobs.format_turns(turns_df)) == {
        1: (
            [
                ("", "first"),
                ("assistant", ""),
                ("assistant", "b"),
                ("assistant", "b"),
                ("user", "last"),
            ],
            ["", "b", "b"],
        ),
        None: ([("assistant", long_text)], [long_text]),
    }


def test_loss_mask_round_trips_for_long_conversation(spark):
    texts = [
        ["\ufeff", "😀", "\ufffe", ""][i % 4] + "é word" * (i % 20)
        for i in range(60_000)
    ]
    turns_df = local_table(spark, enumerate(texts), "position bigint, text string")
    branch_df = turns_df.selectExpr(
        "1 AS tree_id", "1 AS branch", "0 AS score", "'assistant' AS role", "*"
    )
    assert collect_formatted_chats(TEMPLATE.format(branch_df))[1][1] == texts


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="<<end>>")


def test_job_formats_every_conversation(spark, small_dir):
    turns = read_pandas_table(small_dir, "conversations", "conv_id", "turn")
    transcripts = (turns.role + "\n" + turns.text + "\n").groupby("conv_id").sum()
    audit_df = TEMPLATE.audit(jobs.formatted_conversations(spark, small_dir))
    assert tuples(audit_df.select("tree_id", "turns_sha256")) == [
        (conv_id, hashlib.sha256(text.encode()).hexdigest())
        for conv_id, text in transcripts.items()
    ]
