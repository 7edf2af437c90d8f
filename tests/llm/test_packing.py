import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gapwright.llm import jobs
from gapwright.llm.packing import PackSettings, assemble, pack
from gapwright.llm.packing.bm25 import CorpusStatistics, ShardIndex
from gapwright.llm.packing.sequences import packing_order
from gapwright.llm.packing.tokenizer import Encoder, Vocabulary
from gapwright.runtime import local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_words,
    texts_table,
    with_conflicting_columns,
)
from tests.support import settings as spark_settings
from tests.support import read_pandas_table, to_pandas, tuples

SPACES = [" ", "  ", "\n", "\t", "\r", "\u00a0", "\u2003", "\x85", "\x1c"]
EDGE_CASE_FRAGMENTS = [
    *SPACES,
    "'s",
    "'",
    "é",
    "ß",
    "я",
    "😀",
    "語",
    "a",
    "the",
    "7",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_NAME)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(Vocabulary.read(tokenizer_file))


def topical_texts(n_topics, texts_per_topic):
    """Generate texts where text ``i`` belongs to topic ``i % n_topics``."""
    rng = np.random.default_rng(0)
    return [
        " ".join(random_words(rng, 15) + [f"topic{i % n_topics}{x}" for x in "aaabc"])
        for i in range(n_topics * texts_per_topic)
    ]


def assert_contiguous(pieces, window):
    pieces = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        (end_offsets == pieces.offset + pieces.length).all()
        and end_offsets.max() <= window
        and pieces.length.min() > 0
    )


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_tokenizers_library(encoder, ids_of, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), 1)
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_vocabulary_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_scores_match_bm25_with_corpus_wide_statistics(spark):
    texts = [
        " ".join(random_words(np.random.default_rng(n), n, ["a", "b", "c"]))
        for n in range(5, 45)
    ]
    term_counts = [Counter(text.split()) for text in texts]
    doc_frequencies = Counter(term for counts in term_counts for term in counts)
    mean_length = np.mean([counts.total() for counts in term_counts])

    def score_term(term, counts):
        idf = np.log1p(
            (40 - doc_frequencies[term] + 0.5) / (doc_frequencies[term] + 0.5)
        )
        return (
            idf
            * counts[term]
            * 2.2
            / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / mean_length))
        )

    index = ShardIndex(
        pa.array(texts[:20]), CorpusStatistics.of(texts_table(spark, texts))
    )
    np.testing.assert_allclose(
        index.scores(19)[:19],
        [
            sum(score_term(term, counts) for term in term_counts[19])
            for counts in term_counts[:19]
        ],
        rtol=1e-5,
    )


def test_packing_picks_best_unused_neighbours_and_split_document_seeds_next_window(
    spark,
):
    texts = ["cat dog owl", "cat dog owl", "tax", "owl sea", "sea", "cat dog"]
    index = ShardIndex(pa.array(texts), CorpusStatistics.of(texts_table(spark, texts)))
    order = packing_order(
        index,
        np.full(6, 4),
        np.array([0, 0, 1, 2, 3, 4]),
        0,
        PackSettings(end_id=1, window=10),
    )
    assert order.tolist() == [0, 5, 3, 4, 2, 1]


def test_packing_finds_neighbour_when_most_seed_terms_match_only_a_duplicate(spark):
    seed_text = " ".join([f"rare{i}" for i in range(300)] + ["owl"])
    texts = [seed_text, seed_text, "tax law", "tax fee", "owl sea"]
    index = ShardIndex(pa.array(texts), CorpusStatistics.of(texts_table(spark, texts)))
    order = packing_order(
        index, np.full(5, 700), np.array([0, 0, 1, 2, 3]), 0, PackSettings(end_id=1)
    )
    assert order.tolist() == [0, 4, 2, 3, 1]


def test_scores_include_rare_and_common_terms_of_long_seed(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{rank}" for rank in rng.zipf(1.2, 300)) for _ in range(200)]
    statistics = CorpusStatistics.of(texts_table(spark, texts))
    doc_indices, terms, weights = statistics.weighted(pa.array(texts))
    expected = np.bincount(
        doc_indices, weights * np.isin(terms, terms[doc_indices == 0])
    )
    np.testing.assert_allclose(
        ShardIndex(pa.array(texts), statistics).scores(0)[1:], expected[1:], rtol=1e-5
    )


def test_packing_groups_related_documents_across_shards_regardless_of_row_order(
    spark, tokenizer_file
):
    documents_df = texts_table(spark, topical_texts(40, 30))
    pack_settings = PackSettings(end_id=1, window=256, shard_bytes=60_000)
    packed_df = pack(documents_df, tokenizer_file, pack_settings)
    pieces = to_pandas(packed_df)
    assert_contiguous(pieces, 256)
    n_topics = (pieces.doc_id % 40).groupby(pieces.sequence_id).nunique()
    assert n_topics.mean() < 1.5 and pieces.groupby("sequence_id").size().mean() > 4
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        assert tuples(
            pack(documents_df.repartition(7), tokenizer_file, pack_settings)
        ) == tuples(packed_df)


def test_edge_case_rows_round_trip_through_padded_sequences(
    spark, tokenizer_file, ids_of
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (20, "other"),
        (None, "no id"),
        (21, "very long " * 60_000),
    ]
    documents_df = with_conflicting_columns(
        local_table(spark, rows, "doc_id bigint, text string")
    )
    packed_df = pack(documents_df, tokenizer_file, PackSettings(end_id=1, window=500))
    pieces = to_pandas(packed_df)
    sequences = to_pandas(assemble(packed_df, 500, pad_id=7), "sequence_id")
    assert_contiguous(pieces, 500)
    padded_ids = sequences.ids.map(lambda ids: np.frombuffer(ids, "<u4").tolist())
    assert all(
        ids[n:] == [7] * (500 - n) for ids, n in zip(padded_ids, sequences.n_tokens)
    )
    pieces["read"] = [
        padded_ids[piece.sequence_id][piece.offset : piece.offset + piece.length]
        for piece in pieces.itertuples()
    ]
    assert sorted(pieces.sort_values("start").groupby("record").read.sum()) == sorted(
        ids_of(text) for _, text in rows
    )


def test_job_packs_every_token_once_with_minimal_padding(spark, medium_dir, ids_of):
    pieces = to_pandas(jobs.packed_pieces(spark, medium_dir))
    token_ids = read_pandas_table(medium_dir, "documents", "doc_id").text.map(ids_of)
    assert_contiguous(pieces, 2048)
    pieces = pieces.sort_values(["doc_id", "start"])
    assert (
        pieces.groupby("doc_id").length.cumsum() == pieces.start + pieces.length
    ).all()
    assert pieces.groupby("doc_id").length.sum().equals(token_ids.map(len))
    for piece in pieces.itertuples():
        doc_token_ids = np.array(token_ids[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(doc_token_ids[piece.start :][: piece.length]),
            len(doc_token_ids),
        )
    assert pieces.length.sum() > 0.99 * 2048 * pieces.sequence_id.nunique()
