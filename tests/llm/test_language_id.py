import math
import re
from collections import Counter

import numpy as np
import pytest

from gapwright.llm import jobs
from gapwright.llm.language_id import (
    UNSEEN_LOG_FREQUENCY,
    WHOLE_WORD,
    LanguageIdentifier,
)
from gapwright.runtime import local_table
from tests.llm.corpora import (
    in_fold,
    random_words,
    texts_table,
    with_conflicting_columns,
)
from tests.support import read_pandas_table, to_pandas

SCHEMA = "doc_id bigint, text string, lang string"
# Three synthetic languages that share some syllables.
SYLLABLES = {
    "aa": "ba de fi go ku".split(),
    "bb": "ba de mö ni sch".split(),
    "cc": "fi да ку жи ло".split(),
}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    return [
        (i, ", ".join(random_words(rng, 30, SYLLABLES[lang])).title(), lang)
        for i, lang in enumerate([*SYLLABLES] * 10)
    ]


@pytest.fixture(scope="module")
def identifier(spark, rows):
    invalid_rows = [(None, None, "aa"), (90, "", "bb"), (91, "ba de fi", None)]
    return LanguageIdentifier.fit(
        with_conflicting_columns(local_table(spark, rows + invalid_rows, SCHEMA))
    )


def identify_languages(spark, model, texts):
    return [
        tuple(row[1])
        for row in sorted(
            texts_table(spark, texts).select("doc_id", model.identify("text")).collect()
        )
    ]


def features(word, order):
    return (
        [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
        if order
        else [word]
    )


def tokenize(text):
    return re.findall(r"[^\W\d_]+", text.lower())


def reference_predictions(rows, texts):
    orders = (0, 5, 4, 3, 2, 1)
    counts = {
        order: [
            Counter(
                x
                for _, text, label in rows
                if label == lang
                for word in tokenize(text)
                for x in features(word, order)
            )
            for lang in SYLLABLES
        ]
        for order in orders
    }

    def score_word(word):
        for order in orders:
            if known_features := [
                x
                for x in features(word, order)
                if any(x in lang_counts for lang_counts in counts[order])
            ]:
                return [
                    np.mean(
                        [
                            (
                                math.log(lang_counts[x] / lang_counts.total())
                                if x in lang_counts
                                else UNSEEN_LOG_FREQUENCY
                            )
                            for x in known_features
                        ]
                    )
                    for lang_counts in counts[order]
                ]

    for text in texts:
        lang_scores = np.sum([score_word(word) for word in tokenize(text)], axis=0)
        yield list(SYLLABLES)[lang_scores.argmax()], pytest.approx(
            1 / np.exp(lang_scores - lang_scores.max()).sum(), abs=1e-4
        )


def test_scores_match_reference_backoff_model(spark, rows, identifier):
    texts = [
        "ba",
        "DE ba 42",
        "fi",
        "kukukukukukugo",
        "xxschxx",
        "ж",
        "badebadebadeba",
        "fi q bade",
    ]
    assert identify_languages(spark, identifier, texts) == list(
        reference_predictions(rows, texts)
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    assert set(
        identify_languages(
            spark, identifier, [None, "", " \n", "42 ... ½ 😀", "\u0301"]
        )
    ) == {("und", 0.0)}


def test_long_text_is_not_truncated(spark, identifier):
    assert identify_languages(
        spark, identifier, ["goku " * 100_000 + "дажи " * 200_000]
    ) == [("cc", 1.0)]


def test_ties_resolve_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_df = local_table(
        spark, [(1, "same words", "y"), (1, "same words", "x")] * 2, SCHEMA
    )
    assert identify_languages(spark, LanguageIdentifier.fit(tied_df), ["same"]) == [
        ("x", 0.5)
    ]
    assert identify_languages(
        spark, LanguageIdentifier.fit(tied_df.limit(0)), ["same"]
    ) == [("und", 0.0)]


def test_pruned_model_respects_max_cells_and_predicts_correctly(spark, rows):
    pruned_identifier = LanguageIdentifier.fit(
        local_table(spark, rows, SCHEMA), max_documents=6, max_cells=600
    )
    assert (
        sum(table.size for table in pruned_identifier.model.value.log_frequencies)
        <= 600
    )
    assert [
        lang
        for lang, _ in identify_languages(
            spark, pruned_identifier, [row[1] for row in rows]
        )
    ] == [row[2] for row in rows]


def test_model_retains_full_vocabulary_with_many_languages(spark):
    # Synthetic languages with 100 random words each.
    letters = np.random.default_rng(0).choice(list("abcdefgh"), (200, 100, 14))
    words_by_lang = {
        f"l{i:03}": list(map("".join, lang_letters))
        for i, lang_letters in enumerate(letters)
    }
    documents_df = local_table(
        spark,
        [(0, " ".join(words), lang) for lang, words in words_by_lang.items()],
        SCHEMA,
    )
    large_identifier = LanguageIdentifier.fit(documents_df)
    assert [
        lang
        for lang, _ in identify_languages(
            spark, large_identifier, [words[-1] for words in words_by_lang.values()]
        )
    ] == list(words_by_lang)
    assert large_identifier.model.value.log_frequencies[WHOLE_WORD].size == 200 * 100


def test_pruned_model_retains_word_in_language_where_it_is_rare(spark):
    documents_df = local_table(
        spark, [(1, "a", "x"), (2, "a " + "b " * 9, "y")], SCHEMA
    )
    pruned_identifier = LanguageIdentifier.fit(documents_df, max_cells=8)
    assert identify_languages(spark, pruned_identifier, ["a"]) == [
        ("x", pytest.approx(1 / 1.1))
    ]


def test_job_held_out_accuracy(spark, medium_dir):
    predictions = to_pandas(jobs.language_predictions(spark, medium_dir), "doc_id")
    is_correct = (
        predictions.lang_pred
        == read_pandas_table(medium_dir, "documents", "doc_id").lang
    )
    assert (
        predictions.held_out == in_fold(predictions.index, 5, 0)
    ).all() and predictions.score.between(0, 1).all()
    assert is_correct[predictions.held_out].mean() > 0.98
