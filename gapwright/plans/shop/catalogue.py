"""Product catalogue jobs: CSV export, text preparation and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwright.operators.search.encoders import (
    Encoder,
    TokenVectorEncoder,
    TransformerEncoder,
)
from gapwright.runtime import spread
from gapwright.sources.csv_files import read_csv
from gapwright.sources.outputs import Outputs
from gapwright.sources.tables import read_table


def product_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate title, description, brand and tags into the encoder input, which is null if any field is null."""
    text_expr = "title || '. ' || description || '. Brand: ' || brand || '. Tags: ' || replace(tags, ',', ', ')"
    return read_table(spark, data_dir, "products").selectExpr(
        "item_id", f"{text_expr} AS item_text"
    )


def load_token_encoder(spark: SparkSession, data_dir: str) -> Encoder:
    """Load an encoder that uses the ``token_vectors`` table as its weights."""
    return TokenVectorEncoder(read_table(spark, data_dir, "token_vectors"))


def embed_products(texts_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Return ``item_id``, ``n_tokens`` and ``embedding`` for each product with non-null text."""
    return encoder.encode(spread(texts_df.where("item_text IS NOT NULL")), "item_text")


def product_embedding_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode product texts with the token vectors and write the unit-length embeddings for reuse in searches."""
    embeddings_df = embed_products(
        product_texts(spark, data_dir), load_token_encoder(spark, data_dir)
    )
    return Outputs(spark, "product_embedding_build", out_dir).write(
        "product_vectors", embeddings_df
    )


def product_transformer_embeddings(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode product texts with a user-supplied pretrained transformer and write the unit-length embeddings.

    ``model_dir`` must contain ``model.onnx`` and ``tokenizer.json``.
    """
    embeddings_df = embed_products(
        product_texts(spark, data_dir), TransformerEncoder.load(spark, model_dir)
    )
    return Outputs(spark, "product_transformer_embeddings", out_dir).write(
        "product_vectors", embeddings_df
    )


def product_csv_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the catalogue to CSV and read it back. Values are preserved, except that empty strings become null."""
    products_df = read_table(spark, data_dir, "products")
    path = Outputs(spark, "product_csv_roundtrip", out_dir).export(
        "products", products_df
    )
    return read_csv(spark, path, products_df.schema)
