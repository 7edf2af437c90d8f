import numpy as np
import pytest

import corpus_pipeline
from gapwright.llm import jobs
from gapwright.llm.corpus import SCHEMAS, read_corpus
from gapwright.runtime import local_table
from tests.llm.corpora import (
    in_fold,
    inject_toxic_words,
    random_words,
    with_conflicting_columns,
    words_of,
    write_corpus,
)
from tests.support import settings, to_pandas, tuples

# Synthetic email address.
EMAIL_ADDRESS = "someone@example.org"


def document(doc_id, text, source="web"):
    return doc_id, text, "aa", source, None if text is None else len(text)


@pytest.fixture(scope="module")
def tables():
    """Build a corpus where every fourth of the first 160 documents is toxic and 160-163 are (near-)duplicates of 1 and 2."""
    rng = np.random.default_rng(0)
    texts = [
        " ".join(
            inject_toxic_words(rng, random_words(rng, 90))
            if i % 4 == 0
            else random_words(rng, 90)
        )
        for i in range(160)
    ]
    texts += [
        texts[1],
        texts[1].upper(),
        texts[2] + " more",
        texts[2],
        f"write to {EMAIL_ADDRESS} now",
        " ".join(random_words(rng, 30_000)),
    ]
    documents = [
        document(i, text, ["web", "books", None][i % 3]) for i, text in enumerate(texts)
    ]
    documents += [
        documents[3],
        document(200, None),
        document(201, ""),
        (None, "no id at all", None, None, None),
    ]
    return {
        "documents": documents,
        "labels": [(i, int(i % 4 != 0), int(i % 4 == 0)) for i in range(160)],
    }


@pytest.fixture(scope="module")
def corpus_dir(spark, tables, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), **tables)


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir, tmp_path):
    with settings(spark, {corpus_pipeline.BATCH_BYTES_SETTING: "48m"}):
        pieces = to_pandas(corpus_pipeline.run(spark, corpus_dir, str(tmp_path)))
        assert spark.conf.get(corpus_pipeline.BATCH_BYTES_SETTING) == "48m"
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.schema == read_corpus(spark, corpus_dir, "documents").schema
        for df in stage_dfs
    )
    filtered, deduplicated, pseudonymised, mixed = map(tuples, stage_dfs)

    non_toxic_ids = [i for i in range(160) if i % 4]
    assert [row[0] for row in filtered] == [
        None,
        *sorted([*non_toxic_ids, 3]),
        *range(160, 166),
        200,
        201,
    ]
    assert [row[0] for row in deduplicated] == [
        None,
        *non_toxic_ids,
        164,
        165,
        200,
        201,
    ]
    ((_, text, _, _, n_chars),) = set(pseudonymised) - set(deduplicated)
    assert (
        len(pseudonymised) == len(deduplicated)
        and "@" in text
        and EMAIL_ADDRESS not in text
        and n_chars == len(text)
    )
    n_words_before, n_words_after = (
        sum(len(words_of(row[1])) for row in rows) for rows in (pseudonymised, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=2) and all(
        row[4] == len(row[1]) for row in mixed
    )
    assert (
        pieces.record.nunique() == len(mixed)
        and (pieces.groupby("sequence_id").length.sum() != 2048).sum() <= 1
    )


def test_run_resumes_only_from_completed_stage(spark, corpus_dir, tmp_path):
    mixed_df = local_table(spark, [document(7, "ba de fi")], SCHEMAS["documents"])
    mixed_df.write.parquet(str(tmp_path / "mixing"))
    (tmp_path / "personal_data").mkdir()
    assert [
        row.doc_id
        for row in corpus_pipeline.run(
            spark, corpus_dir, str(tmp_path), "mixing"
        ).collect()
    ] == [7]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "mixing",
        "packing",
        "personal_data",
    ]
    for invalid_stage in ("personal_data", "toxicity", "unknown"):
        with pytest.raises(ValueError, match=invalid_stage):
            corpus_pipeline.run(spark, corpus_dir, str(tmp_path), invalid_stage)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_ignores_extra_columns_and_handles_all_null_rows(
    spark, corpus_dir, stage
):
    rows = [document(1, "ba de fi"), document(1, "ba de fi"), (None,) * 5]
    result_df = stage(
        spark,
        with_conflicting_columns(local_table(spark, rows, SCHEMAS["documents"])),
        corpus_dir,
    )
    assert "entity" not in result_df.columns and 1 in {
        row.doc_id for row in result_df.collect()
    }


@pytest.mark.parametrize(
    "job",
    [
        *(
            corpus_pipeline.run,
            jobs.maxscore_neighbours,
            jobs.toxicity_scores,
            jobs.near_duplicate_components,
        ),
        *(
            jobs.quality_scores,
            jobs.source_mix_usage,
            jobs.formatted_conversations,
            jobs.pseudonymised_documents,
        ),
        *(jobs.packed_pieces, jobs.quality_rule_verdicts, jobs.language_predictions),
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(spark, tmp_path)).collect() == []


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_held_out_labels_do_not_leak_into_scores(
    spark, tables, corpus_dir, tmp_path, job
):
    held_out = in_fold(range(160), 3, 1)
    flipped_labels = [
        (i, toxic, quality) if held_out[i] else (i, quality, toxic)
        for i, quality, toxic in tables["labels"]
    ]
    flipped_dir = write_corpus(
        spark, tmp_path, documents=tables["documents"], labels=flipped_labels
    )
    original_scores, flipped_scores = (
        sorted(to_pandas(job(spark, input_dir)).score)
        for input_dir in (corpus_dir, flipped_dir)
    )
    assert original_scores == pytest.approx(flipped_scores)
