from itertools import product

import numpy as np
import pytest

from gapwright.llm import jobs
from gapwright.llm.toxicity import ToxicityTagger, tagger
from gapwright.llm.toxicity.crf import forward_backward
from gapwright.runtime import local_table
from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    in_fold,
    inject_toxic_words,
    capture_plan,
    random_words,
    texts_table,
    with_conflicting_columns,
)
from tests.support import peak_megabytes, read_pandas_table, to_pandas

LABEL_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(
            inject_toxic_words(rng, random_words(rng, 80))
            if i % 4 == 0
            else random_words(rng, 80)
        )
        for i in range(200)
    ]
    # Duplicates of one toxic text must not cause its rare, benign word to be learned as toxic.
    texts += ["ba de quillow fi grobnax go zurkle ku wexvix la"] * 40 + [None, ""]
    labels = [(i, int(i % 4 == 0 or i >= 200)) for i in range(len(texts))] + [
        (None, 1),
        (1, None),
        (2, 1),
        (4, 1),
    ]
    return with_conflicting_columns(texts_table(spark, texts)), local_table(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def trained(labelled):
    return ToxicityTagger.from_labels(*labelled)


def tagged(spark, model, texts):
    return [
        row[1]
        for row in sorted(
            texts_table(spark, texts).select("doc_id", model.tag("text")).collect()
        )
    ]


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 6.0])
def test_forward_backward_matches_brute_force_enumeration(coupling):
    emission_scores = np.random.default_rng(1).normal(-coupling / 2, 2, 11)
    is_first = np.isin(np.arange(11), [0, 7, 8])
    tag_sequences = np.array(list(product([0, 1], repeat=11)))
    n_pairs = (tag_sequences[:, 1:] * tag_sequences[:, :-1]) @ ~is_first[1:]
    weights = np.exp(tag_sequences @ emission_scores + coupling * n_pairs)
    marginals, expected_pairs, log_partition = forward_backward(
        emission_scores, coupling, is_first
    )
    np.testing.assert_allclose(
        marginals, weights @ tag_sequences / weights.sum(), rtol=1e-6
    )
    np.testing.assert_allclose(
        [expected_pairs, log_partition],
        [weights @ n_pairs / weights.sum(), np.log(weights.sum())],
        rtol=1e-6,
    )


def test_toxic_spans_use_code_point_offsets(spark, trained):
    text = "😀 Bade, GROBNAX! fi é go zurkle kula (wexvix)."
    (result,) = tagged(spark, trained, [text])
    assert [
        text[span.start : span.end].lower() for span in result.spans
    ] == TOXIC_WORDS and result.score > 0.9


def test_duplicate_toxic_texts_do_not_bias_benign_words(spark, trained):
    assert tagged(spark, trained, ["quillow sa quillow te quillow"])[0].score < 0.1


def test_long_text_is_scored_without_truncation_or_length_bias(spark, trained):
    clean_text = " ".join(random_words(np.random.default_rng(2), 300_000))
    benign, toxic = tagged(
        spark, trained, [clean_text, clean_text + " grobnax ba zurkle de wexvix"]
    )
    assert (
        benign.score < 0.1
        and toxic.score > 0.9
        and toxic.spans[0].start == len(clean_text) + 1
    )


def test_edge_case_texts_are_not_flagged(spark, trained):
    results = tagged(spark, trained, EDGE_CASE_TEXTS)
    assert [result.score for result in results[:4]] == [0, 0, 0, 0]
    assert all(result.score < 0.1 and not result.spans for result in results)


def test_annotated_phrases_are_learned_as_one_span(spark):
    rng = np.random.default_rng(3)
    rows = [(None, None), ("", [])]
    for i in range(120):
        prefix = " ".join(random_words(rng, 10))
        suffix = " ".join(random_words(rng, 10))
        phrase = ["wet sock", "wet ba", "de sock"][i % 3]
        span = {"start": len(prefix) + 1, "end": len(prefix) + 9}
        rows.append((f"{prefix} {phrase} {suffix}", [span] if i % 3 == 0 else None))
    model = ToxicityTagger.from_spans(
        local_table(
            spark, rows, "text string, spans array<struct<start: int, end: int>>"
        )
    )
    adjacent, separated = tagged(
        spark, model, ["fi wet sock go", "fi wet go ku sock la"]
    )
    assert [(span.start, span.end) for span in adjacent.spans] == [
        (3, 11)
    ] and adjacent.score > 0.9
    assert not separated.spans and separated.score < 0.5


def test_filter_preserves_clean_rows_and_evaluates_udf_once(spark, trained, capsys):
    rows = [(1, "ba de"), (1, "ba de"), (None, None), (2, "grobnax zurkle ba wexvix")]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    filtered_df = trained.without_toxic(documents)
    assert filtered_df.collect() == documents.collect()[:3]
    plan = capture_plan(filtered_df, capsys)
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
    assert trained.without_toxic(documents.limit(0)).isEmpty()


@pytest.mark.parametrize("kept_labels", ["false", "label = 0", "label = 1"])
def test_predicts_non_toxic_when_training_data_lacks_a_class(
    spark, labelled, kept_labels
):
    model = ToxicityTagger.from_labels(labelled[0], labelled[1].where(kept_labels))
    assert tagged(spark, model, ["grobnax zurkle wexvix"])[0].score < 0.1


def test_training_sample_respects_document_and_character_limits(labelled, monkeypatch):
    samples = []
    original_fit = tagger._fitted_to_labels
    monkeypatch.setattr(
        tagger,
        "_fitted_to_labels",
        lambda texts, *args: samples.append(texts) or original_fit(texts, *args),
    )
    ToxicityTagger.from_labels(*labelled, max_documents=20)
    ToxicityTagger.from_labels(*labelled, max_chars=3000)
    assert (
        18 <= len(samples[0]) <= 20
        and 2000 <= len("".join(samples[1].to_pylist())) <= 3000
    )


def test_toxicity_job_held_out_accuracy(spark, medium_dir):
    scored = to_pandas(jobs.toxicity_scores(spark, medium_dir), "doc_id")
    assert scored.index.equals(
        read_pandas_table(medium_dir, "documents", "doc_id").index
    )
    assert (scored.held_out == in_fold(scored.index, 3, 1)).all() and (
        scored.predicted == (scored.score >= 0.7)
    ).all()
    held_out = scored[scored.held_out].join(
        read_pandas_table(medium_dir, "labels", "doc_id"), how="inner"
    )
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.8
        and held_out.predicted[held_out.toxic == 0].mean() < 0.02
    )


def test_training_uses_bounded_driver_memory(spark):
    # The texts and toxic words are synthetic.
    rng = np.random.default_rng(7)
    texts = [
        " ".join(
            inject_toxic_words(rng, random_words(rng, 1500))
            if i % 2
            else random_words(rng, 1500)
        )
        for i in range(300)
    ]
    documents = texts_table(spark, texts)
    labels = local_table(spark, [(i, i % 2) for i in range(300)], LABEL_SCHEMA)
    assert peak_megabytes(lambda: ToxicityTagger.from_labels(documents, labels)) < 30
