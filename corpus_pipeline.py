"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
return the ``documents`` schema and ignore extra columns. Stages that pass text to Python workers lower the session's
Arrow batch size, and ``run`` restores it.

From the command line: ``python corpus_pipeline.py run --data-dir tables --out-dir out --no-result``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from gapwright.cli import main
from gapwright.llm import jobs
from gapwright.llm.corpus import read_corpus
from gapwright.llm.jaccard import without_near_duplicates
from gapwright.llm.surrogates import with_surrogates
from gapwright.runtime import list_committed_dirs
from gapwright.sources.outputs import Outputs

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Executors retain the buffers of their largest batch and are shared by all stages. Spark's default is 64 MB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a tagger trained on the corpus labels. Keeps null, empty and duplicate texts."""
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return jobs.toxicity_tagger(spark, sf_dir).without_toxic(docs.select(COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest id per near-duplicate cluster. Texts without words are not clustered."""
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return without_near_duplicates(docs.select(COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. All rows are kept, and rows without PII are unchanged."""
    replaced = with_surrogates(docs.select(COLUMNS), jobs.surrogate_secret(spark))
    n_chars = when(size("surrogates") > 0, length("text")).otherwise(col("n_chars"))
    return replaced.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words by repeating, truncating or dropping documents.

    Repeated documents keep their id. Null is treated as a separate source, and texts without words are excluded.
    """
    return (
        jobs.source_mix(docs.select(COLUMNS))
        .documents()
        .withColumn("n_chars", length("text").cast("long"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the pieces with their token ids. Null text counts as empty."""
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return jobs.with_checksums(jobs.pack_corpus(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    resume_after: str | None = None,
) -> DataFrame:
    """Run the pipeline on ``documents``. Each stage's output is written as Parquet under ``out_dir`` and read back.

    ``resume_after`` names a stage that a previous run completed in ``out_dir``. If set, only later stages are run.
    """
    outputs = Outputs(spark, "corpus_pipeline", out_dir)
    if resume_after is None:
        docs = read_corpus(spark, sf_dir, "documents")
        stages = STAGES
    else:
        stage_names = [name for name, _ in STAGES]
        if resume_after not in stage_names or resume_after not in list_committed_dirs(
            spark, outputs.folder
        ):
            raise ValueError(
                f"{outputs.folder} holds no finished stage named {resume_after}."
            )
        docs = spark.read.parquet(outputs.path(resume_after))
        stages = STAGES[stage_names.index(resume_after) + 1 :]
    original_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING)
    try:
        for name, stage in stages:
            docs = outputs.write(name, stage(spark, docs, sf_dir))
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, original_batch_bytes)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
