"""Frozen text encoders for batch inference on the executors. Each outputs unit vectors in ``embedding``."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode_outer, expr

from gapwright.functions.text import words
from gapwright.functions.vectors import unit_length
from gapwright.operators.arrays import from_matrix, to_matrix
from gapwright.operators.joins import lookup
from gapwright.runtime import checkpoint_with_size
from gapwright.session import get_broadcast_threshold

# Maximum input sequence length of the encoders.
MAX_TOKENS = 256
MODEL_FILES = ("model.onnx", "tokenizer.json")
ENCODED_SCHEMA = "n_tokens int, embedding array<float>"


class Encoder(Protocol):
    """Interface for encoding text as unit-length embeddings."""

    def encode(self, df: DataFrame, text_col: str) -> DataFrame:
        """Replace the non-null ``text_col`` with ``n_tokens`` and ``embedding``. The other columns must form a key."""


class TokenVectorEncoder:
    """Embeds text by summing word vectors from a table of ``token`` and ``weights``. Unknown words are skipped.

    The vocabulary is broadcast once if it fits within the broadcast threshold, and joined otherwise.
    """

    def __init__(self, token_vectors: DataFrame, max_tokens: int = MAX_TOKENS):
        spark = token_vectors.sparkSession
        self._max_tokens = max_tokens
        self._vocabulary = checkpoint_with_size(
            token_vectors.select("token", "weights")
        )
        if self._vocabulary.n_rows == 0:
            raise ValueError("The encoder has no token vectors.")
        self._shared = None
        if self._vocabulary.n_bytes <= get_broadcast_threshold(spark):
            self._shared = spark.sparkContext.broadcast(
                self._vocabulary.frame.toArrow().combine_chunks()
            )

    def encode(self, df: DataFrame, text_col: str) -> DataFrame:
        """See ``Encoder.encode``. Text with no in-vocabulary words is encoded as the zero vector."""
        tokenized = df.withColumn(
            text_col, F.slice(words(F.col(text_col)), 1, self._max_tokens)
        )
        return (
            self._by_join(tokenized, text_col)
            if self._shared is None
            else self._in_place(tokenized, text_col)
        )

    def _in_place(self, df: DataFrame, tokens_col: str) -> DataFrame:
        broadcast_vocab = self._shared

        def encode_batch(texts):
            weights = to_matrix(broadcast_vocab.value["weights"])
            token_ids = pc.index_in(texts.flatten(), broadcast_vocab.value["token"])
            rows = np.repeat(np.arange(len(texts)), texts.value_lengths())[
                np.asarray(token_ids.is_valid())
            ]
            token_ids = token_ids.drop_null().to_numpy()
            sums = np.column_stack(
                [
                    np.bincount(rows, col[token_ids], len(texts))
                    for col in weights.T.copy()
                ]
            )
            return _to_embedding_struct(np.bincount(rows, minlength=len(texts)), sums)

        encoded = df.withColumn(
            tokens_col, arrow_udf(encode_batch, ENCODED_SCHEMA)(tokens_col)
        )
        return encoded.select(
            *(name for name in df.columns if name != tokens_col), f"{tokens_col}.*"
        )

    def _by_join(self, df: DataFrame, tokens_col: str) -> DataFrame:
        key_cols = [name for name in df.columns if name != tokens_col]
        n_dims = len(self._vocabulary.frame.first().weights)
        sum_exprs = ", ".join(
            f"coalesce(sum(weights[{dim}]), 0)" for dim in range(n_dims)
        )
        joined = lookup(
            df.select(*key_cols, explode_outer(tokens_col).alias("token")),
            self._vocabulary,
            ["token"],
        )
        summed = joined.groupBy(*key_cols).agg(
            expr("int(count(weights)) AS n_tokens"),
            expr(f"array({sum_exprs}) AS embedding"),
        )
        return summed.withColumn(
            "embedding", unit_length(F.col("embedding")).cast("array<float>")
        )


class TransformerEncoder:
    """Embeds text with a pretrained ONNX transformer, using first-token (CLS) pooling.

    The model takes ``input_ids`` and ``attention_mask``, and its first output is the last hidden state. It is
    broadcast once; the ONNX format limits it to 2 GB. Executors must have onnxruntime and tokenizers installed.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: bytes,
        tokenizer: str,
        max_tokens: int = MAX_TOKENS,
        texts_per_call: int = 32,
    ):
        self._shared = spark.sparkContext.broadcast((model, tokenizer))
        self._max_tokens = max_tokens
        self._texts_per_call = texts_per_call

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, **options: int
    ) -> TransformerEncoder:
        """Read ``model.onnx`` and ``tokenizer.json`` from a folder on any file system that Spark can read."""
        reader = spark.read.format("binaryFile")
        model, tokenizer = (
            reader.load(f"{model_dir}/{name}").first().content for name in MODEL_FILES
        )
        return cls(spark, bytes(model), tokenizer.decode(), **options)

    def encode(self, df: DataFrame, text_col: str) -> DataFrame:
        """See ``Encoder.encode``. The model is initialized once per task."""

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model, tokenizer = self._start()
            for texts in batches:
                token_ids = [
                    encoding.ids
                    for encoding in tokenizer.encode_batch(texts.to_pylist())
                ]
                lengths = np.array([len(row) for row in token_ids])
                # Batch texts of similar length together to minimize padding.
                order = lengths.argsort()
                chunks = np.split(
                    order, range(self._texts_per_call, len(order), self._texts_per_call)
                )
                states = np.vstack(
                    [
                        _first_token_states(model, [token_ids[i] for i in chunk])
                        for chunk in chunks
                    ]
                )
                yield _to_embedding_struct(lengths, states[order.argsort()])

        encoded = df.withColumn(
            text_col, arrow_udf(encode_batches, ENCODED_SCHEMA)(text_col)
        )
        return encoded.select(
            *(name for name in df.columns if name != text_col), f"{text_col}.*"
        )

    def _start(self):
        import onnxruntime
        import tokenizers

        model, tokenizer_json = self._shared.value
        tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        tokenizer.enable_truncation(self._max_tokens)
        tokenizer.no_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(model, options), tokenizer


def _first_token_states(model, token_ids: list[list[int]]) -> np.ndarray:
    lengths = np.array([len(row) for row in token_ids])
    mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
    padded = np.zeros(mask.shape, np.int64)
    padded[mask] = np.concatenate(token_ids)
    inputs = {
        "input_ids": padded,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(padded),
    }
    states = model.run(
        None,
        {input_spec.name: inputs[input_spec.name] for input_spec in model.get_inputs()},
    )[0]
    return states[:, 0] * mask[:, :1]


def _to_embedding_struct(n_tokens: np.ndarray, vectors: np.ndarray) -> pa.StructArray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    normed = (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)
    return pa.StructArray.from_arrays(
        [pa.array(n_tokens, pa.int32()), from_matrix(normed)], ["n_tokens", "embedding"]
    )
