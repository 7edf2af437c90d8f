import numpy as np
import pyarrow as pa
import pytest

from gapwright.llm import jobs, maxscore, sql
from gapwright.llm.maxscore import top_k
from gapwright.runtime import local_table
from tests.llm.corpora import run_corpus_sql, with_conflicting_columns, write_corpus
from tests.support import NAN, assert_same_rows, tuples

SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"


def random_vectors(rng, n_vectors, n_terms, length_range, weight_range):
    zipf_weights = 1 / np.arange(1, n_terms + 1)
    term_arrays = [
        rng.choice(
            n_terms,
            rng.integers(*length_range),
            False,
            zipf_weights / zipf_weights.sum(),
        )
        for _ in range(n_vectors)
    ]
    return [
        (int(i), terms.tolist(), rng.integers(*weight_range, len(terms)).tolist())
        for i, terms in zip(rng.permutation(n_vectors), term_arrays)
    ]


def brute_force(queries, items, k):
    for query_id, terms, weights in queries:
        query = dict(zip(terms, weights))
        scores = [
            (-sum(query.get(t, 0) * w for t, w in zip(*item)), i)
            for i, *item in items
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    ("n_terms", "lengths", "weights"),
    [
        (300, (0, 12), (1, 50)),
        (16, (16, 17), (-100, 100)),
        (20, (0, 4), (-1, 2)),
        (4, (4, 5), (-(2**30), 2**30)),
    ],
    ids=[
        "sparse",
        "dense and signed",
        "full of ties",
        "beyond the precision of doubles",
    ],
)
def test_merged_shards_match_brute_force(spark, n_terms, lengths, weights):
    items = random_vectors(np.random.default_rng(0), 900, n_terms, lengths, weights)
    result_df = top_k(
        local_table(spark, items[:300], SCHEMA),
        local_table(spark, items, SCHEMA),
        4,
        block_bytes=30_000,
    )
    assert tuples(result_df) == sorted(brute_force(items[:300], items, 4))


def test_pruning_skips_most_postings(monkeypatch):
    items = random_vectors(np.random.default_rng(1), 6000, 500, (10, 20), (1, 3))
    items = [
        (i, terms, [w * (1 + t // 10) for t, w in zip(terms, weights)])
        for i, terms, weights in items
    ]
    table = pa.table(
        [*zip(*items), [0] * len(items)], ["id", "terms", "weights", "digest"]
    )
    read_counts = []
    original_traverse = maxscore._Postings.traverse
    original_probe = maxscore._Postings.probe

    def counting_traverse(self, n_queries, queries, terms, weights):
        read_counts.append(self._lengths[terms].sum())
        return original_traverse(self, n_queries, queries, terms, weights)

    def counting_probe(self, terms, positions):
        read_counts.append(len(terms))
        return original_probe(self, terms, positions)

    monkeypatch.setattr(maxscore._Postings, "traverse", counting_traverse)
    monkeypatch.setattr(maxscore._Postings, "probe", counting_probe)
    maxscore._search_shard(
        maxscore._Vectors.of(table[:50]), maxscore._Vectors.of(table), 5
    )
    posting_lengths = np.bincount(np.concatenate([terms for _, terms, _ in items]))
    assert sum(read_counts) < 0.25 * sum(
        posting_lengths[terms].sum() for _, terms, _ in items[:50]
    )


def test_top_k_handles_duplicate_empty_and_malformed_vectors(spark):
    valid_rows = [
        (1, [0, 0], [1, 2]),
        (2, [0], [2]),
        (2, [0], [2]),
        (3, [], []),
        (4, [0], [-1]),
    ]
    invalid_rows = [
        (None, [0], [9]),
        (5, None, [9]),
        (6, [0], None),
        (7, [None], [9]),
        (8, [0], [None]),
        (9, [0], [9, 9]),
    ]
    vectors_df = with_conflicting_columns(
        local_table(spark, valid_rows + invalid_rows, SCHEMA)
    )
    assert tuples(top_k(vectors_df.where("id < 3"), vectors_df, 9)) == [
        *[(1, 1, 2, 6), (1, 2, 3, 0), (1, 3, 4, -3)],
        *[(2, 1, 1, 6), (2, 2, 3, 0), (2, 3, 4, -2)],
    ]
    assert tuples(top_k(vectors_df.where("id = 1"), vectors_df.where("id = 3"), 9)) == [
        (1, 1, 3, 0)
    ]
    assert (
        top_k(vectors_df.limit(0), vectors_df, 3).isEmpty()
        and top_k(vectors_df, vectors_df.limit(0), 3).isEmpty()
    )


def test_top_k_raises_on_potential_score_overflow(spark):
    vectors_df = local_table(spark, [(1, [0], [2**40]), (2, [0], [2**40])], SCHEMA)
    with pytest.raises(Exception, match="64 bits"):
        top_k(vectors_df, vectors_df, 1).collect()


def test_job_matches_reference_sql(spark, small_dir, tmp_path):
    edge_case_embeddings = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, None),
        (4, [NAN, 1.0]),
        (50, [None, 1.0]),
        (5, [np.inf, 0.0]),
    ]
    for input_dir in (
        small_dir,
        write_corpus(spark, tmp_path, embeddings=edge_case_embeddings),
    ):
        assert_same_rows(
            jobs.maxscore_neighbours(spark, input_dir).toArrow(),
            run_corpus_sql(input_dir, sql.QUANTISED_NEIGHBOURS),
        )
