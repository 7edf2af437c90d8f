"""Language identification that scores known words and backs off to character n-grams for out-of-vocabulary words.

Method: Jauhiainen, Lindén and Jauhiainen (2016), HeLI, a word-based backoff method for language identification.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, log

from gapwright.errors import UnsuitableDataError
from gapwright.functions.draws import uniform
from gapwright.llm.expressions import constant
from gapwright.llm.text_arrays import (
    Characters,
    Words,
    concat_ranges,
    run_starts,
    runs,
    make_text_udf,
    text_slices,
)
from gapwright.operators.joins import lookup
from gapwright.runtime import broadcast, checkpoint

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
# Sentinel order for whole-word features. The order of a character n-gram is its length.
WHOLE_WORD = 0
MAX_LANGUAGES = 2000
# Log frequency (natural log) assigned to a feature in languages where it was not seen during training.
UNSEEN_LOG_FREQUENCY = -18.0


@dataclass(frozen=True)
class _Model:
    """Feature hashes for each n-gram order, with sparse log frequencies for only the languages they were seen in.

    Uses a CSR layout: hash ``i`` maps to the slice ``bounds[i]:bounds[i + 1]`` of ``seen_in`` and ``log_frequencies``.
    """

    languages: list[str]
    hashes: list[pd.Index]
    bounds: list[np.ndarray]
    seen_in: list[np.ndarray]
    log_frequencies: list[np.ndarray]

    def table(self, order: int, rows: np.ndarray) -> np.ndarray:
        """Return a dense feature-by-language matrix of log frequencies for the hashes at indices ``rows``."""
        starts = self.bounds[order][rows]
        lengths = self.bounds[order][rows + 1] - starts
        entry_idx = concat_ranges(starts, lengths)
        row_idx = np.repeat(np.arange(len(rows)), lengths)
        table = np.full(
            (len(rows), len(self.languages)), UNSEEN_LOG_FREQUENCY, np.float32
        )
        table[row_idx, self.seen_in[order][entry_idx]] = self.log_frequencies[order][
            entry_idx
        ]
        return table


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identifier backed by a broadcast model."""

    model: Broadcast[_Model]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_documents: int = 2000,
        max_cells: int | None = None,
    ) -> LanguageIdentifier:
        """Fit the model by counting the words and n-grams in ``text`` for each non-null ``lang``.

        Languages with more than ``max_documents`` documents are downsampled to roughly that many by hashing
        ``doc_id``. The model stores every count from the sample, so it grows with the sample's vocabulary. Rows are
        not deduplicated.

        Set ``max_cells`` to limit the model size. Only the most frequent features are then retained, each with its
        counts in all languages, so that features times languages does not exceed ``max_cells``.
        """
        labelled = documents.select("doc_id", "text", "lang").where("lang IS NOT NULL")
        doc_counts = dict(
            sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise UnsuitableDataError(
                f"The column lang has more than {MAX_LANGUAGES} values."
            )
        configs = {
            lang: {"language": i, "rate": max_documents / n}
            for i, (lang, n) in enumerate(doc_counts.items())
        }
        lang_config = constant(
            configs, "map<string, struct<language: long, rate: double>>"
        )[col("lang")]
        sample = labelled.where(
            uniform(["doc_id"], 0, "language sample") < lang_config["rate"]
        )
        partial_counts = sample.select(
            lang_config["language"].alias("language"), "text"
        ).mapInArrow(_feature_counts, "language long, order long, hash long, n double")
        counts = checkpoint(
            partial_counts.groupBy("language", "order", "hash").agg(
                F.sum("n").alias("n")
            )
        )
        totals = counts.groupBy("language", "order").agg(F.sum("n").alias("total"))
        freqs = lookup(counts, totals, ["language", "order"]).withColumn(
            "share", col("n") / col("total")
        )
        if max_cells is not None:
            max_freq = freqs.groupBy("order", "hash").agg(F.max("share").alias("peak"))
            top_features = max_freq.orderBy(desc("peak"), "order", "hash").limit(
                max_cells // max(len(doc_counts), 1)
            )
            freqs = freqs.join(top_features, ["order", "hash"], "semi")
        log_frequency = (
            greatest(log("share"), lit(UNSEEN_LOG_FREQUENCY))
            .cast("float")
            .alias("log_frequency")
        )
        entries = freqs.select(
            col("language").cast("short"),
            col("order").cast("byte"),
            "hash",
            log_frequency,
        )
        model = _build_model(list(doc_counts), entries.toArrow().to_pandas())
        return cls(broadcast(documents.sparkSession, model))

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang`` for the whole text and its posterior probability as ``score``.

        The result is ``und`` with a score of 0 if the text is null or has no letters, or the model has no languages.
        Ties go to the language that sorts first.
        """
        model = self.model
        return make_text_udf(
            lambda texts: _identify_languages(model.value, texts),
            "struct<lang: string, score: double>",
        )(text)


class _Vocabulary:
    """The distinct words in a slice of texts. ``numbers`` maps each word occurrence to its vocabulary id."""

    def __init__(self, characters: Characters):
        self.words = Words(characters, _normalise_char)
        self.numbers, self.hashes = pd.factorize(self.words.hashes().view(np.int64))
        self._examples = np.empty(len(self.hashes), np.int64)
        self._examples[self.numbers] = np.arange(len(self.numbers))

    def grams(self, word_ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and word id of every n-gram in the given words, each padded with a space on both sides."""
        starts = self.words.starts[self._examples[word_ids]] - 1
        ends = self.words.ends[self._examples[word_ids]] + 1
        counts = (ends - starts - length + 1).clip(min=0)
        offsets = concat_ranges(starts, counts)
        return self.words.span_hashes(offsets, offsets + length).view(
            np.int64
        ), np.repeat(word_ids, counts)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("language")
        languages = batch["language"].to_numpy()
        for rows in runs(languages):
            counts = pd.concat(
                table
                for texts in text_slices(batch["text"][rows])
                for table in _slice_counts(texts)
            )
            totals = counts.groupby(["order", "hash"], as_index=False, sort=False).sum()
            yield pa.record_batch(
                {"language": np.full(len(totals), languages[rows.start]), **totals}
            )


def _slice_counts(texts: pa.Array) -> Iterator[pd.DataFrame]:
    vocabulary = _Vocabulary(Characters(texts))
    counts = np.bincount(vocabulary.numbers).astype(float)
    yield pd.DataFrame({"order": WHOLE_WORD, "hash": vocabulary.hashes, "n": counts})
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes, word_ids = vocabulary.grams(np.arange(len(counts)), length)
        codes, uniques = pd.factorize(hashes)
        yield pd.DataFrame(
            {
                "order": length,
                "hash": uniques,
                "n": np.bincount(codes, counts[word_ids]).astype(float),
            }
        )


def _build_model(languages: list[str], entries: pd.DataFrame) -> _Model:
    model = _Model(languages, [], [], [], [])
    for order in range(MAX_NGRAM_LENGTH + 1):
        order_entries = entries[entries["order"] == order].sort_values("hash")
        hashes = order_entries["hash"].to_numpy()
        starts = run_starts(hashes)
        model.hashes.append(pd.Index(hashes[starts]))
        model.bounds.append(np.append(starts, len(order_entries)).astype(np.int32))
        model.seen_in.append(order_entries["language"].to_numpy())
        model.log_frequencies.append(order_entries["log_frequency"].to_numpy())
    return model


def _identify_languages(model: _Model, texts: pa.Array) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        characters = Characters(texts)
        vocabulary = _Vocabulary(characters)
        by_language = _word_scores(model, vocabulary).T
        text_idx = vocabulary.words.owners
        word_ids = vocabulary.numbers
        totals = np.array(
            [
                np.bincount(text_idx, word_scores[word_ids], len(texts))
                for word_scores in by_language
            ]
        )
        has_letter = np.logical_or.reduceat(
            characters.mapped(str.isalpha, bool), characters.starts[:-1]
        )
        predictions[has_letter] = np.array(model.languages, object)[
            totals.argmax(axis=0)[has_letter]
        ]
        scores = has_letter / np.exp(totals - totals.max(axis=0)).sum(axis=0)
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), scores], ["lang", "score"]
    )


def _word_scores(model: _Model, vocabulary: _Vocabulary) -> np.ndarray:
    """Return each distinct word's log frequency by language, backing off to the mean over its longest known n-grams."""
    scores = np.zeros((len(vocabulary.hashes), len(model.languages)), np.float32)
    rows = model.hashes[WHOLE_WORD].get_indexer(vocabulary.hashes)
    needs_backoff = rows < 0
    scores[~needs_backoff] = model.table(WHOLE_WORD, rows[~needs_backoff])
    for length in range(MAX_NGRAM_LENGTH, 0, -1):
        hashes, word_ids = vocabulary.grams(np.flatnonzero(needs_backoff), length)
        rows = model.hashes[length].get_indexer(hashes)
        rows, word_ids = rows[rows >= 0], word_ids[rows >= 0]
        starts = run_starts(word_ids)
        sums = np.add.reduceat(model.table(length, rows), starts)
        scores[word_ids[starts]] = sums / np.diff(starts, append=len(word_ids))[:, None]
        needs_backoff[word_ids] = False
    return scores


def _normalise_char(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )
