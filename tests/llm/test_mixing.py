import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_if, lit

from gapwright.llm import jobs
from gapwright.llm.mixing import (
    Mix,
    MixSettings,
    capped_targets,
    permute_index,
    repeating_weights,
)
from gapwright.runtime import local_table
from tests.llm.corpora import capture_plan, with_conflicting_columns, words_of
from tests.support import read_pandas_table, to_pandas, tuples

SCHEMA = "doc_id bigint, text string, source string"
SETTINGS = MixSettings(scale=1.5, max_epochs=2, block_words=16, shard_blocks=8)


def reference_capped_allocation(sizes, weights, total):
    """Cap over-allocated sources and redistribute the remainder until no source exceeds its limit."""
    sizes, weights, is_capped = (
        np.array(sizes, float),
        np.array(weights, float),
        np.zeros(len(sizes), bool),
    )
    while True:
        targets = np.where(
            is_capped,
            2 * sizes,
            (total - 2 * sizes[is_capped].sum())
            * weights
            / max(weights[~is_capped].sum(), 1),
        )
        if not (targets > 2 * sizes).any():
            return targets
        is_capped |= targets > 2 * sizes


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    sources = rng.choice(["a", "a", "a", "B", "é", "z", None], 150).tolist()
    return [
        (i, "\n ".join(f"{i}.{j}" for j in range(rng.integers(1, 60))), source)
        for i, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return Mix.plan(
        with_conflicting_columns(local_table(spark, rows, SCHEMA)),
        repeating_weights(5, 2, 1),
        SETTINGS,
    )


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), min_size=1, max_size=8)
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    np.testing.assert_allclose(
        capped_targets(sizes, weights, SETTINGS),
        reference_capped_allocation(sizes, weights, 1.5 * sum(sizes)),
        atol=1e-6,
    )


def test_permutations_are_bijective_and_key_dependent(spark):
    indices_df = spark.range(1, 80).selectExpr(
        "id AS n", "explode(sequence(0, id - 1)) AS i"
    )
    permuted = to_pandas(
        indices_df.withColumns(
            {key: permute_index(col("i"), col("n"), lit(key)) for key in "ab"}
        )
    )
    assert all(
        sorted(group.a) == sorted(group.b) == list(range(n))
        for n, group in permuted.groupby("n")
    )
    assert (permuted.a == permuted.b).mean() < 0.05 and (
        permuted.a == permuted.i
    ).mean() < 0.05


def test_each_source_meets_exact_word_target(mix, capsys):
    usage = to_pandas(mix.usage(), "doc_id")
    sources = usage.groupby("source", dropna=False).agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert list(sources.index[:4]) == ["B", "a", "z", "é"] and sources["size"].equals(
        sources.source_size
    )
    np.testing.assert_allclose(
        sources.target,
        reference_capped_allocation(
            sources["size"], [5, 2, 1, 5, 2], 1.5 * usage["size"].sum()
        ),
    )
    assert (sources.taken == sources.target.round()).all() and (
        usage.taken <= 2 * usage["size"]
    ).all()
    assert not re.search(
        "Python|InArrow|Cartesian", capture_plan(mix.documents(), capsys)
    )


def test_blocks_and_documents_match_planned_word_usage(mix, rows):
    blocks = to_pandas(mix.blocks(), "shard", "slot")
    documents_df = mix.documents()
    block_word_counts = Counter(word for words in blocks.words for word in words)
    texts = tuples(documents_df.select("doc_id", "text"))
    assert (
        block_word_counts
        == Counter(word for _, text in texts for word in words_of(text))
        and max(block_word_counts.values()) == 2
    )
    assert Counter(
        int(word.split(".")[0]) for word in block_word_counts.elements()
    ) == +Counter(dict(mix.usage().select("doc_id", "taken").collect()))
    assert (
        blocks.words.map(len) != 16
    ).sum() <= 2 * 5 and documents_df.columns == mix.corpus.columns
    assert all(
        list(group.index.get_level_values("slot")) == list(range(len(group)))
        for _, group in blocks.groupby("shard")
    )
    assert all(
        text == rows[i][1]
        for i, text in texts
        if len(words_of(text)) == len(words_of(rows[i][1]))
    )


def test_plan_is_independent_of_row_order_and_size_limits(
    spark, mix, rows, either_plan
):
    reordered_mix = Mix.plan(
        local_table(spark, rows[::-1], SCHEMA).repartition(7),
        repeating_weights(5, 2, 1),
        SETTINGS,
    )
    assert tuples(reordered_mix.pieces.drop("row")) == tuples(mix.pieces.drop("row"))


def test_source_counts_per_shard_follow_multinomial_distribution(spark):
    documents_df = local_table(
        spark,
        [(0, "w " * 40_000, "a"), (1, "w " * 40_000, "b"), (2, "w", "unweighted")],
        SCHEMA,
    )
    pieces_df = Mix.plan(
        documents_df,
        {"a": 3, "b": 1},
        MixSettings(scale=0.5, block_words=2, shard_blocks=100),
    ).pieces
    counts = to_pandas(
        pieces_df.groupBy("shard").agg(
            count_if(col("key.doc_id") == 1).alias("b"), count("*").alias("n")
        )
    )
    assert counts.b.mean() == pytest.approx(25, abs=0.2)
    assert counts.b.var() == pytest.approx(100 * 0.25 * 0.75, rel=0.35)
    assert (
        counts.n.between(96, 104).all() and pieces_df.where("key.doc_id = 2").isEmpty()
    )


def test_mix_handles_nulls_empty_texts_and_duplicate_rows(spark):
    rows = [
        (1, " a b ", "s"),
        (1, " a b ", "s"),
        (None, "c d", "s"),
        (2, None, "s"),
        (3, "", "wordless"),
        (4, "e", None),
    ]
    mix = Mix.plan(
        local_table(spark, rows, SCHEMA), repeating_weights(1), MixSettings(scale=2)
    )
    assert tuples(mix.usage().select("doc_id", "size", "taken")) == [
        (None, 2, 4),
        (1, 2, 4),
        (1, 2, 4),
        (2, 0, 0),
        (3, 0, 0),
        (4, 1, 2),
    ]
    assert Counter(tuples(mix.documents())) == {rows[0]: 4, rows[2]: 2, rows[5]: 2}


def test_job_meets_source_targets(spark, medium_dir):
    usage = to_pandas(jobs.source_mix_usage(spark, medium_dir), "doc_id")
    documents = read_pandas_table(medium_dir, "documents", "doc_id")
    doc_sizes = documents.text.map(words_of).map(len)
    source_sizes = doc_sizes.groupby(documents.source).sum()
    targets = reference_capped_allocation(
        source_sizes, np.resize([5, 2, 1], len(source_sizes)), 1.5 * doc_sizes.sum()
    )
    assert usage["size"].equals(doc_sizes) and (usage.taken <= 2 * doc_sizes).all()
    np.testing.assert_allclose(usage.groupby("source").taken.sum(), targets, atol=0.5)
