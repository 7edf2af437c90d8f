"""Train the toxicity tagger on a bounded sample and run inference on full texts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64

from gapwright.llm.corpus import clean_labels
from gapwright.llm.text_arrays import make_text_udf
from gapwright.llm.toxicity.crf import CrfModel
from gapwright.llm.toxicity.scoring import (
    Calibration,
    max_passage_toxicity,
    find_toxic_spans,
)
from gapwright.llm.toxicity.tokens import Tokens
from gapwright.runtime import broadcast

MAX_DOCUMENTS = 2000
MAX_CHARS = 4_000_000
PENALTY = 0.2
TOXICITY_THRESHOLD = 0.7
RESULT_TYPE = "struct<score: double, spans: array<struct<start: long, end: long, probability: double>>>"


@dataclass(frozen=True)
class ToxicityTagger:
    """A trained toxicity tagger. Its weight table has a fixed size of 4 MB and is broadcast to the executors.

    Both training methods use a hash-based sample of full texts, capped at ``max_documents`` documents and
    ``max_chars`` characters. A tagger trained without toxic examples classifies everything as clean.
    """

    field: Broadcast[CrfModel]
    calibration: Calibration

    @classmethod
    def from_spans(
        cls,
        examples: DataFrame,
        max_documents: int = MAX_DOCUMENTS,
        max_chars: int = MAX_CHARS,
        penalty: float = PENALTY,
    ) -> ToxicityTagger:
        """Train on ``text`` annotated with toxic ``spans``, an array of ``start``/``end`` structs or null for none."""
        hashed_df = examples.select(
            "text", "spans", xxhash64("text", "spans").alias("draw")
        )
        sample = _limit_chars_per_group(
            hashed_df.orderBy("draw").limit(max_documents), [], max_chars
        )

        def fit() -> tuple:
            tokens = Tokens.of_sample(sample["text"].combine_chunks())
            return astuple(
                CrfModel.fit(
                    tokens.chains(),
                    tokens.tags_from_spans(sample["spans"].to_pylist()),
                    penalty,
                )
            )

        model = CrfModel(*_fit_on_executor(examples.sparkSession, fit))
        return cls(broadcast(examples.sparkSession, model), Calibration())

    @classmethod
    def from_labels(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_DOCUMENTS,
        max_chars: int = MAX_CHARS,
        penalty: float = PENALTY,
    ) -> ToxicityTagger:
        """Train on a document-level ``label`` (1 is toxic) joined on ``doc_id``. Each class gets half the sample.

        Token tags are inferred from the words that distinguish toxic documents. Toxic documents with no such word are
        excluded because their toxic spans cannot be located. Null and conflicting labels are also excluded.
        """
        matched_labels_df = clean_labels(labels).join(
            documents.select("doc_id"), "doc_id", "semi"
        )
        hashed_df = matched_labels_df.withColumn("draw", xxhash64("doc_id"))
        clean_df, toxic_df = (
            hashed_df.where(col("label") == x).orderBy("draw").limit(max_documents // 2)
            for x in (0, 1)
        )
        texts = (
            documents.select("doc_id", "text")
            .join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
            .distinct()
        )
        # Reapply the limit after the join, since a doc_id can match any number of texts.
        sample = _limit_chars_per_group(
            texts.orderBy("draw", "text").limit(max_documents),
            ["label"],
            max_chars // 2,
        )
        sample_texts = sample["text"].combine_chunks()
        is_toxic = sample["label"].to_numpy() == 1
        model, calibration = _fitted_to_labels(
            sample_texts, is_toxic, penalty, documents.sparkSession
        )
        return cls(broadcast(documents.sparkSession, model), calibration)

    def tag(self, text: Column | str) -> Column:
        """Return a struct column with the toxicity ``score`` (0 to 1) and toxic ``spans`` of a text of any length.

        The score increases with the expected toxic token count in the most toxic window. A span is a run of tokens
        classified as toxic, with zero-based code point offsets and the maximum token ``probability``. Null and empty
        texts score 0 and have no spans. Identical texts produce identical results.
        """
        return make_text_udf(
            lambda texts: _tag_texts(self.field.value, self.calibration, texts),
            RESULT_TYPE,
        )(text)

    def without_toxic(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows whose ``text`` scores below ``threshold``, unchanged and without a shuffle."""
        return documents.where(self.tag("text")["score"] < threshold)


def _limit_chars_per_group(
    sample_df: DataFrame, group_cols: list[str], max_chars: int
) -> pa.Table:
    """Collect the first texts in each group of a bounded sample, up to a running total of ``max_chars`` characters."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    eligible_df = sample_df.where(length("text") <= max_chars)
    cumulative_df = eligible_df.withColumn(
        "n_chars", F.sum(length("text")).over(window)
    )
    table = cumulative_df.where(col("n_chars") <= max_chars).toArrow()
    return table.sort_by([("draw", "ascending"), ("text", "ascending")])


def _tag_texts(
    model: CrfModel, calibration: Calibration, texts: pa.Array
) -> pa.StructArray:
    tokens = Tokens.of(texts)
    marginals = model.marginals(tokens.chains())
    has_tokens = np.bincount(tokens.owners, minlength=len(texts)) > 0
    scores = (
        calibration(max_passage_toxicity(tokens.owners, marginals, len(texts)))
        * has_tokens
    )
    return pa.StructArray.from_arrays(
        [scores, find_toxic_spans(tokens, marginals, len(texts))], ["score", "spans"]
    )


def _fit_on_executor[Numbers](
    spark: SparkSession, fit: Callable[[], Numbers]
) -> Numbers:
    """Run ``fit`` on an executor, because training needs many times the memory of the bounded sample."""

    def run_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch({"numbers": [pickle.dumps(fit())]})

    return pickle.loads(
        spark.range(0, 1, numPartitions=1)
        .mapInArrow(run_fit, "numbers binary")
        .collect()[0]
        .numbers
    )


def _fitted_to_labels(
    texts: pa.Array, is_toxic: np.ndarray, penalty: float, spark: SparkSession
) -> tuple[CrfModel, Calibration]:
    crf_params, calibration_params = _fit_on_executor(
        spark,
        lambda: [astuple(model) for model in _fit_model(texts, is_toxic, penalty)],
    )
    return CrfModel(*crf_params), Calibration(*calibration_params)


def _fit_model(
    texts: pa.Array, is_toxic: np.ndarray, penalty: float
) -> tuple[CrfModel, Calibration]:
    tokens = Tokens.of_sample(texts)
    tags = tokens.tags_from_labels(is_toxic)
    is_usable = ~is_toxic | (np.bincount(tokens.owners[tags], minlength=len(texts)) > 0)
    token_mask = is_usable[tokens.owners]
    chains = tokens.chains(token_mask)
    model = CrfModel.fit(chains, tags[token_mask], penalty)
    raw_scores = max_passage_toxicity(
        tokens.owners[token_mask], model.marginals(chains), len(texts)
    )
    return model, Calibration.fit(raw_scores[is_usable], is_toxic[is_usable])
