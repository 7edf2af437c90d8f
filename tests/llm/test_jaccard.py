import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gapwright.llm import jobs, sql
from gapwright.llm.jaccard import (
    JaccardLinks,
    Similarity,
    jaccard_components,
    product,
    without_near_duplicates,
)
from gapwright.llm.jaccard.components import component_labels
from gapwright.llm.jaccard.matrix import incidence_matrix, shingle_sets
from gapwright.llm.jaccard.tiles import group_by_anchor, candidate_group_pairs
from gapwright.runtime import local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    random_words,
    texts_table,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, tuples

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sets_of(texts, n_words=5):
    word_lists = [words_of((text or "").translate(TO_LOWER)) for text in texts]
    return [
        {tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words + 1, 1))}
        - {()}
        for words in word_lists
    ]


def brute_force(texts, n_words=5, percent=75):
    shingles, components = sets_of(texts, n_words), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_label, max_label = sorted([components[a], components[b]])
            components = [
                min_label if component == max_label else component
                for component in components
            ]
    return [(i, len(shingles[i]), components[i]) for i in range(len(texts))]


def make_near_duplicate_texts(rng):
    """Generate variants above and below the similarity threshold, a long edit chain, shared passages and suffixes of one text."""
    texts, passages = [], [random_words(rng, n) for n in (12, 40, 60, 90)]
    for _ in range(25):
        original = random_words(rng, rng.integers(3, 150))
        for _ in range(rng.integers(1, 12)):
            edit_mask = rng.random(len(original)) < rng.choice([0, 0.01, 0.02, 0.04])
            texts.append(
                [
                    word + "x" * int(is_edited)
                    for word, is_edited in zip(original, edit_mask)
                ]
            )
    base_words = random_words(rng, 600)
    texts += [base_words[start : start + 100] for start in range(0, 500, 12)] + [
        base_words[-n:] for n in range(1, 30)
    ]
    for _ in range(120):
        texts.append(
            passages[rng.integers(4)]
            + random_words(rng, rng.integers(25))
            + passages[rng.integers(2)]
        )
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["Éa B", "éa b", "Éa\nb", "b Éa", "a a a a a", "a a a a a a a"]
    )
    return [texts[i] for i in rng.permutation(len(texts))]


def test_components_match_brute_force(spark, either_plan, monkeypatch):
    monkeypatch.setattr(product, "BLOCK_ENTRIES", 1500)
    texts = make_near_duplicate_texts(np.random.default_rng(0))
    assert tuples(
        jaccard_components(with_conflicting_columns(texts_table(spark, texts)))
    ) == brute_force(texts)


def test_pairs_classes_and_link_counts_match_brute_force(
    spark, either_plan, monkeypatch
):
    monkeypatch.setattr(product, "BLOCK_ENTRIES", 1500)
    texts = make_near_duplicate_texts(np.random.default_rng(3))
    shingles = sets_of(texts)
    links = JaccardLinks.of(with_conflicting_columns(texts_table(spark, texts)))
    pair_sizes = [
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
    ]
    pairs = [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in pair_sizes
        if overlap and 4 * overlap >= 3 * union
    ]
    representative_ids = [
        shingles.index(doc_shingles) if doc_shingles else None
        for doc_shingles in shingles
    ]

    assert tuples(links.membership().drop("class_id")) == list(
        enumerate(representative_ids)
    )
    assert tuples(links.pairs().drop("class_a", "class_b")) == [
        pair for pair in pairs if set(pair[:2]) <= set(representative_ids)
    ]
    assert tuples(links.counts()) == [
        (i, sum(i in pair[:2] for pair in pairs)) for i in range(len(texts))
    ]


def test_links_handle_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, "a b"),
        (7, "A B"),
        (7, "A B"),
        (7, "c"),
        (3, None),
        (3, None),
        (4, ""),
    ]
    documents_df = local_table(spark, rows, "doc_id bigint, text string")
    links = JaccardLinks.of(documents_df)
    empty_links = JaccardLinks.of(documents_df.limit(0))
    assert tuples(links.counts()) == [
        (None, 2),
        (3, 0),
        (3, 0),
        (4, 0),
        (7, 0),
        (7, 2),
        (7, 2),
    ]
    assert all(
        df.isEmpty()
        for df in (
            links.pairs(),
            empty_links.pairs(),
            empty_links.counts(),
            empty_links.membership(),
        )
    )


@pytest.mark.parametrize(("n_words", "percent"), [(1, 60), (2, 34)])
def test_custom_similarity_matches_brute_force_on_small_vocabulary(
    spark, n_words, percent
):
    rng = np.random.default_rng(percent)
    texts = [
        " ".join(
            rng.choice(
                list("abcdefghijklmnopqrstuvwx"[: 24 // n_words]), rng.integers(14)
            )
        )
        for _ in range(250)
    ]
    expected = brute_force(texts, n_words, percent)
    assert 20 < len({component for _, _, component in expected}) < 240
    assert (
        tuples(
            jaccard_components(texts_table(spark, texts), Similarity(n_words, percent))
        )
        == expected
    )


def test_long_texts_are_not_truncated_and_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(400_004)]
    texts = [" ".join(words), " ".join(words[:300_004]), " ".join(words[100_001:])]
    assert tuples(jaccard_components(texts_table(spark, texts))) == [
        (0, 400_000, 0),
        (1, 300_000, 0),
        (2, 299_999, 2),
    ]


def test_overlap_counts_match_matrix_product_across_panels(monkeypatch):
    monkeypatch.setattr(product, "PANEL_COLUMNS", 7)
    incidence = np.random.default_rng(1).random((12, 60)) < 0.3
    overlaps = product.overlap_counts(
        pa.array([np.flatnonzero(row) for row in incidence]), 5
    )
    assert (overlaps == incidence[:5].astype(int) @ incidence[5:].T).all()


def test_large_group_and_shared_passage_produce_no_candidate_pairs(spark):
    rng = np.random.default_rng(2)
    original = " ".join(random_words(rng, 100))
    passage = " ".join(random_words(rng, 84))
    texts = [f"{original} only{i}" for i in range(1500)] + [
        " ".join([passage, *(f"{i}.{j}" for j in range(20))]) for i in range(500)
    ]
    documents_df = texts_table(spark, texts).withColumn("record", col("doc_id"))
    similarity = Similarity()
    matrix = incidence_matrix(
        documents_df, shingle_sets(documents_df, similarity), similarity
    )
    members_df = group_by_anchor(matrix, similarity)
    assert (
        members_df.select("node").distinct().count() == 501
        and candidate_group_pairs(matrix, members_df, similarity).isEmpty()
    )


def test_long_path_forms_one_connected_component(spark):
    labels_df = component_labels(
        spark.range(3000).where("id != 1000").selectExpr("id AS a", "id + 1 AS b")
    ).frame
    assert tuples(
        labels_df.groupBy("label").agg(F.min("node"), count("*")).drop("label")
    ) == [(0, 1001), (1001, 2000)]


def test_components_and_deduplication_handle_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (7, "A B"),
        (7, "A B"),
        (9, "a b"),
        (9, "c"),
        (None, "d"),
        (3, None),
        (3, None),
        (4, None),
    ]
    documents_df = with_conflicting_columns(
        local_table(spark, rows, "doc_id bigint, text string")
    )
    assert tuples(jaccard_components(documents_df)) == [
        *[(None, 1, None), (None, 1, 7), (3, 0, 3), (3, 0, 3), (4, 0, 4)],
        *[(7, 1, 7), (7, 1, 7), (9, 1, 7), (9, 1, 9)],
    ]
    deduplicated_df = without_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert tuples(deduplicated_df.select("doc_id", "text")) == [
        (None, "d"),
        (3, None),
        (4, None),
        (7, "A B"),
        (9, "c"),
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.near_duplicate_components(spark, medium_dir).toArrow(),
        run_corpus_sql(medium_dir, sql.SHINGLE_COMPONENTS),
    )
