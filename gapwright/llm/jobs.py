"""Corpus jobs. Each runs one operator with production settings over the full tables in a data directory."""

from __future__ import annotations

import logging
import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, forall, transform, when

from gapwright.llm.chat import ChatTemplate, best_branches, turns_as_replies
from gapwright.llm.corpus import is_held_out, read_corpus, clean_labels
from gapwright.llm.jaccard import JaccardLinks, jaccard_components
from gapwright.llm.language_id import LanguageIdentifier
from gapwright.llm.maxscore import top_k
from gapwright.llm.mixing import Mix, MixSettings, repeating_weights
from gapwright.llm.packing import PackSettings, pack
from gapwright.llm.quality import (
    DecisionList,
    QualityClassifier,
    base_failed,
    document_statistics,
    rule_statistics,
    text_counts,
)
from gapwright.llm.surrogates import GIVEN_NAMES, with_more_names, with_surrogates
from gapwright.llm.toxicity.tagger import TOXICITY_THRESHOLD, ToxicityTagger
from gapwright.runtime import checkpoint

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.gapwright.surrogateSecret"
PUBLIC_SECRET = "gapwright"
QUANTISATION_STEPS = 256
QUERY_SAMPLE_INTERVAL = 50
N_NEIGHBOURS = 5
QUALITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = repeating_weights(5, 2, 1)
MIX_SETTINGS = MixSettings(scale=1.5, max_epochs=2)
PACK_SETTINGS = PackSettings(end_id=1, window=2048)
TOKENIZER_NAME = "byte_bpe_50k.json"


def maxscore_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by integer-quantised inner product, excluding itself."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    quantised = transform(
        "embedding", lambda x: floor(x.cast("double") * QUANTISATION_STEPS)
    )
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"),
        transform("embedding", lambda _, position: position).alias("terms"),
        when(is_finite, quantised).alias("weights"),
    )
    neighbours = top_k(
        vectors.where(col("id") % QUERY_SAMPLE_INTERVAL == 0), vectors, N_NEIGHBOURS
    )
    return neighbours.withColumnRenamed("item_id", "vec_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A third of the documents are held out of training."""
    tagged = toxicity_tagger(spark, data_dir).tag("text").alias("tagged")
    scored = (
        read_corpus(spark, data_dir, "documents")
        .select("doc_id", tagged)
        .select("doc_id", "tagged.*")
    )
    return scored.select(*_prediction_columns(TOXICITY_THRESHOLD), "spans")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using a Jaccard threshold of 75%.

    Return each document's five-word shingle count and the smallest id in its component.
    """
    return jaccard_components(read_corpus(spark, data_dir, "documents"))


def near_duplicate_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's near-duplicates (at least 75% Jaccard similarity over five-word shingles)."""
    return JaccardLinks.of(read_corpus(spark, data_dir, "documents")).counts()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. A third of the documents are held out of training."""
    documents = read_corpus(spark, data_dir, "documents")
    features = checkpoint(
        documents.select("doc_id", document_statistics("text").alias("statistics"))
    )
    classifier = QualityClassifier.fit(
        features.join(_training_labels(spark, data_dir, "quality"), "doc_id")
    )
    return features.withColumn("score", classifier.score("statistics")).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used from each document in a mix 1.5 times the corpus size, capped at two epochs per source."""
    return source_mix(read_corpus(spark, data_dir, "documents")).usage()


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single text, with the spans that the loss is computed on."""
    return format_turns(read_corpus(spark, data_dir, "conversations"))


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, names_path: str | None = None
) -> DataFrame:
    """Replace PII in each document with surrogates, and return the new text with the surrogate positions.

    ``names_path`` is a Parquet table of additional given names to detect, with ``name``, ``script`` and ``gender``.
    """
    name_lists = (
        with_more_names(spark.read.parquet(names_path)) if names_path else GIVEN_NAMES
    )
    texts = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return with_surrogates(texts, surrogate_secret(spark), name_lists)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into 2,048-token sequences and return the position of each document chunk."""
    return with_checksums(
        pack_corpus(read_corpus(spark, data_dir, "documents"), tokenizer_dir)
    ).drop("ids")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the base checks and a learned decision list to each document.

    Return its text counts, whether it passed, and the rejection reason, if any.
    """
    documents = read_corpus(spark, data_dir, "documents")
    counts = col("counts")
    doc_counts = checkpoint(
        documents.select("doc_id", text_counts(col("text")).alias("counts"))
    )
    examples = doc_counts.where(~base_failed(counts)).join(
        _training_labels(spark, data_dir, "quality"), "doc_id"
    )
    rules = DecisionList.learn(examples, rule_statistics(counts))
    log.info("A document that passes the base checks is kept if %s", rules.to_sql())
    rejected_by = when(base_failed(counts), "base checks").otherwise(
        rules.rejected_by(rule_statistics(counts))
    )
    return doc_counts.select(
        "doc_id",
        *(
            counts[name].alias(name)
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        base_failed(counts).alias("base_failed"),
        rejected_by.isNull().alias("kept"),
        rejected_by.alias("rejected_by"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language. A fifth of the documents are held out of training."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = is_held_out(n_folds=5, fold=0)
    prediction = (
        LanguageIdentifier.fit(documents.where(~held_out))
        .identify("text")
        .alias("found")
    )
    scored = documents.select("doc_id", held_out.alias("held_out"), prediction)
    return scored.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def toxicity_tagger(spark: SparkSession, data_dir: str) -> ToxicityTagger:
    """Train a toxicity tagger on the corpus's training labels."""
    documents = read_corpus(spark, data_dir, "documents")
    return ToxicityTagger.from_labels(
        documents, _training_labels(spark, data_dir, "toxic")
    )


def source_mix(documents: DataFrame) -> Mix:
    """Plan a source mix for ``documents`` with the production settings."""
    return Mix.plan(documents, SOURCE_WEIGHTS, MIX_SETTINGS)


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations given as numbered turns, using the production chat template by default."""
    return template.format(best_branches(turns_as_replies(turns)))


def pack_corpus(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``documents`` with the production settings. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env var."""
    return pack(
        documents,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
        PACK_SETTINGS,
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed chunk."""
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "record",
        "ids",
    )


def surrogate_secret(spark: SparkSession) -> str:
    """Read the surrogate secret from the session config, falling back to a public value suitable only for testing."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if secret is None:
        log.warning(
            "%s isn't set, so anyone can check a guess at what a surrogate stands for.",
            SECRET_SETTING,
        )
    return secret or PUBLIC_SECRET


def _is_label_held_out() -> Column:
    return is_held_out(n_folds=3, fold=1)


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels").where(~_is_label_held_out())
    return clean_labels(labels.select("doc_id", col(label_col).alias("label")))


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", _is_label_held_out().alias("held_out"), "score", predicted]
