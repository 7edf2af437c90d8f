"""Content-based product recommendations, ranked by text similarity to each user's recent engagement history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapwright.functions.vectors import is_finite_vector, unit_length
from gapwright.operators.search.encoders import Encoder, TransformerEncoder
from gapwright.operators.search.vector_index import (
    ProbeSettings,
    VectorIndex,
    approximate_index,
    exact_index,
)
from gapwright.plans.shop.catalogue import (
    embed_products,
    product_texts,
    load_token_encoder,
)
from gapwright.plans.shop.histories import (
    HISTORY_LENGTH,
    build_history_texts,
    extract_engagement_events,
    keep_latest_events,
)
from gapwright.runtime import (
    SizedTable,
    checkpoint,
    run_concurrently,
    checkpoint_with_size,
    spread,
)
from gapwright.session import default_task_count
from gapwright.sources.tables import read_table

N_RECOMMENDATIONS = 3
EMBEDDING_SIZE = 64

IndexFactory = Callable[[DataFrame, int, int], VectorIndex]


@dataclass(frozen=True)
class Recommender:
    """A recommender that encodes and indexes the catalogue once for reuse across users and batches."""

    texts: SizedTable
    encoder: Encoder
    index: VectorIndex

    @classmethod
    def build(
        cls,
        texts_df: DataFrame,
        encoder: Encoder,
        history_length: int = HISTORY_LENGTH,
        list_length: int = N_RECOMMENDATIONS,
        make_index: IndexFactory = exact_index,
        embeddings_df: DataFrame | None = None,
    ) -> Recommender:
        """Build a recommender from a DataFrame with ``item_id`` and ``item_text`` columns.

        Pass ``embeddings_df`` to reuse precomputed product embeddings. They must come from the same encoder.
        """
        if min(history_length, list_length) < 1:
            raise ValueError(
                "The history length and the list length must be at least 1."
            )
        if embeddings_df is None:
            embeddings_df = embed_products(texts_df, encoder)
        items_df = embeddings_df.selectExpr("item_id", "embedding AS vector")
        checkpointed_texts, index = run_concurrently(
            texts_df.sparkSession,
            lambda: checkpoint_with_size(texts_df),
            lambda: make_index(items_df, list_length, history_length),
        )
        return cls(checkpointed_texts, encoder, index)

    def recommend(self, latest_df: DataFrame) -> DataFrame:
        """Return ranked recommendations for each user in ``keep_latest_events`` output, excluding recent items."""
        # Repartition explicitly: user rows are small but expensive to score, so Spark mustn't size tasks by bytes.
        users_df = build_history_texts(latest_df, self.texts).repartition(
            default_task_count(latest_df.sparkSession)
        )
        queries_df = self.encoder.encode(
            users_df.drop("n_texts"), "user_text"
        ).selectExpr(
            "user_id AS query_id", "embedding AS vector", "seen_items AS excluded"
        )
        return self.index.search(queries_df).toDF(
            "user_id", "rec_rank", "item_id", "score"
        )


def user_recommendations(
    spark: SparkSession,
    data_dir: str,
    history_length: int = HISTORY_LENGTH,
    list_length: int = N_RECOMMENDATIONS,
    model_dir: str | None = None,
    vectors_dir: str | None = None,
) -> DataFrame:
    """Recommend the unseen products most similar to each user's recent items, using exact search.

    Texts are encoded with the token vectors, or with the transformer in ``model_dir`` if set. To skip re-encoding the
    products, set ``vectors_dir`` to the output of an embedding job that used the same encoder.
    """
    return _recommend_for_all_users(
        spark,
        data_dir,
        exact_index,
        history_length,
        list_length,
        model_dir,
        vectors_dir,
    )


def user_recommendations_approx(
    spark: SparkSession,
    data_dir: str,
    history_length: int = HISTORY_LENGTH,
    list_length: int = N_RECOMMENDATIONS,
    model_dir: str | None = None,
    vectors_dir: str | None = None,
    recall: float = ProbeSettings.recall,
    n_trial_queries: int = ProbeSettings.n_trial_queries,
    popular_share: float = ProbeSettings.popular_share,
) -> DataFrame:
    """Recommend products from very large catalogues by approximate search of each user's nearest clusters.

    The number of clusters to probe is tuned to roughly reach ``recall`` on a sample of about ``n_trial_queries`` users.
    Histories shared by more than ``popular_share`` of all users use exact search. See ``user_recommendations``
    for the other options.
    """
    make_index = partial(
        approximate_index, probing=ProbeSettings(recall, n_trial_queries, popular_share)
    )
    return _recommend_for_all_users(
        spark, data_dir, make_index, history_length, list_length, model_dir, vectors_dir
    )


def embedding_top_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find each embedding's exact top-k neighbours by cosine similarity, excluding itself and malformed vectors."""
    items_df = (
        spread(read_table(spark, data_dir, "embeddings"))
        .where(is_finite_vector(col("embedding"), EMBEDDING_SIZE))
        .select(
            col("vec_id").alias("item_id"),
            unit_length(col("embedding")).alias("vector"),
        )
    )
    checkpointed_df = checkpoint(items_df)
    queries_df = checkpointed_df.selectExpr(
        "item_id AS query_id", "vector", "array(item_id) AS excluded"
    )
    neighbours_df = exact_index(checkpointed_df, k, max_excluded=1).search(queries_df)
    return neighbours_df.toDF("vec_id", "neighbor_rank", "neighbor_id", "score")


def _recommend_for_all_users(
    spark: SparkSession,
    data_dir: str,
    make_index: IndexFactory,
    history_length: int,
    list_length: int,
    model_dir: str | None,
    vectors_dir: str | None,
) -> DataFrame:
    texts_df = product_texts(spark, data_dir)
    encoder = (
        TransformerEncoder.load(spark, model_dir)
        if model_dir
        else load_token_encoder(spark, data_dir)
    )
    embeddings_df = spark.read.parquet(vectors_dir) if vectors_dir else None
    recommender = Recommender.build(
        texts_df, encoder, history_length, list_length, make_index, embeddings_df
    )
    events_df = extract_engagement_events(read_table(spark, data_dir, "shop_events"))
    return recommender.recommend(keep_latest_events(events_df, history_length))
