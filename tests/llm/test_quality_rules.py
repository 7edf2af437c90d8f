import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from gapwright.llm import jobs
from gapwright.llm.quality import DecisionList, text_counts
from gapwright.runtime import local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    in_fold,
    capture_plan,
    texts_table,
    with_conflicting_columns,
    words_of,
)
from tests.support import NAN, from_columns, read_pandas_table, to_pandas, tuples

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted_by_hand(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def statistics():
    return {name: col(name) for name in "xyz"}


def make_labelled_dataset(spark, seed, noise):
    rng = np.random.default_rng(seed)
    x, y, z = rng.integers(-4, 9, (3, 4000)).astype(float)
    is_low_quality = ((x > 5) & (y <= 1)) | (z <= -3)
    return from_columns(
        spark,
        x=x,
        y=y,
        z=z,
        label=(is_low_quality == (rng.random(4000) < noise)).astype(int),
    )


def test_text_counts_match_brute_force(spark, capsys):
    rng = np.random.default_rng(0)
    texts = [
        "".join(
            rng.choice(
                ["a ", "b ", "a\n", "é#\t", "\n", "😀\r\n"],
                n,
                p=[0.6, 0.2, 0.1, 0.04, 0.03, 0.03],
            )
        )
        for n in range(150)
    ]
    long_text = " ".join(f"w{i % 150_000}" for i in range(200_000))
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "<a>|&\n<a>|&\n \n \n<a>|& ",
        long_text,
        "a " * 100_000,
    ]
    counts_df = (
        texts_table(spark, texts)
        .repartition(4)
        .select("doc_id", text_counts(col("text")).alias("counts"))
    )
    result_df = counts_df.select(
        "doc_id", *(f"counts.{name}" for name in COUNT_COLUMNS)
    )
    assert tuples(result_df) == [
        (i, *counted_by_hand(text)) for i, text in enumerate(texts)
    ]
    assert not re.search("Python|Generate", capture_plan(result_df, capsys))


def test_ground_truth_rules_are_recovered_from_noisy_labels(spark):
    model = DecisionList.learn(
        with_conflicting_columns(make_labelled_dataset(spark, 1, noise=0.05)),
        statistics(),
    )
    assert {frozenset(map(str, rule.conditions)) for rule in model.rules} == {
        frozenset({"z <= -2.5"}),
        frozenset({"x > 5.5", "y <= 1.5"}),
    }
    is_accepted = model.rejected_by(statistics()).isNull()
    assert (
        make_labelled_dataset(spark, 2, noise=0)
        .where(
            (is_accepted != (col("label") == 1)) | (is_accepted != expr(model.to_sql()))
        )
        .isEmpty()
    )
    assert (
        DecisionList.learn(
            make_labelled_dataset(spark, 1, noise=0.05).repartition(9), statistics()
        )
        == model
    )


def test_ties_resolve_to_first_statistic_and_missing_values_match_no_condition(spark):
    rows = [
        (float(i), float(i), None, int(i < 10)) for i in [*range(10), *range(30, 40)]
    ] * 2
    missing_value_rows = [
        (None, None, None, 1),
        (NAN, NAN, None, 1),
        (50.0, 50.0, None, None),
    ]
    examples_df = local_table(
        spark, rows + missing_value_rows, "x double, y double, z double, label int"
    )
    model = DecisionList.learn(examples_df, statistics())
    assert (
        model.to_sql() == "CASE WHEN nanvl(`x`, NULL) > 20.0 THEN false ELSE true END"
    )
    assert examples_df.where(model.rejected_by(statistics()).isNotNull()).count() == 21
    assert examples_df.where(~expr(model.to_sql())).count() == 21


@pytest.mark.parametrize("kept_rows", ["false", "label = 0", "label = 1"])
def test_accepts_all_rows_when_training_set_is_empty_or_single_class(spark, kept_rows):
    examples_df = make_labelled_dataset(spark, 3, noise=0)
    model = DecisionList.learn(examples_df.where(kept_rows), statistics())
    assert (
        model.to_sql() == "true"
        and examples_df.where(model.rejected_by(statistics()).isNotNull()).isEmpty()
    )


def test_job_counts_and_held_out_accuracy(spark, medium_dir):
    results = to_pandas(jobs.quality_rule_verdicts(spark, medium_dir), "doc_id")
    texts = read_pandas_table(medium_dir, "documents", "doc_id").text
    assert list(results[COUNT_COLUMNS].itertuples(index=False)) == list(
        map(counted_by_hand, texts)
    )
    assert results.base_failed.equals(
        results.eval("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    )
    assert not results.kept[results.base_failed].any()
    held_out = results[in_fold(results.index, 3, 1) & ~results.base_failed]
    labelled = held_out.join(
        read_pandas_table(medium_dir, "labels", "doc_id"), how="inner"
    )
    assert (
        labelled.kept[labelled.quality == 1].mean() > 0.97
        and labelled.kept[labelled.quality == 0].mean() < 0.25
    )
