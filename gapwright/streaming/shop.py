"""Incrementally update user histories and recommendations from the event log.

The only state is the history table, which holds each user's latest events. Each micro-batch is merged with its users'
stored events and trimmed to the history length, so late events are ordered by event time regardless of their delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwright.plans.shop.catalogue import product_texts, load_token_encoder
from gapwright.plans.shop.histories import extract_engagement_events, keep_latest_events
from gapwright.plans.shop.recommendations import Recommender
from gapwright.runtime import checkpoint
from gapwright.sources.outputs import Outputs
from gapwright.sources.tables import stream_table
from gapwright.streaming.upserts import KeyedTable, run_until_caught_up

HISTORY_SCHEMA = "user_id string, seq_no int, item_id string, ts timestamp_ntz"
RECOMMENDATION_SCHEMA = "user_id string, rec_rank int, item_id string, score double"


def stream_user_recent_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each user's three latest click, add-to-cart or purchase events."""
    outputs = Outputs(spark, "stream_user_recent_events", out_dir)
    histories = KeyedTable(spark, outputs, "histories", HISTORY_SCHEMA, "user_id")
    events = extract_engagement_events(
        stream_table(spark, data_dir, "shop_events", files_per_batch)
    ).where("ts IS NOT NULL")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _update_histories(histories, batch_df, batch_id)

    run_until_caught_up(events.writeStream.foreachBatch(upsert_batch), outputs)
    return histories.read()


def stream_user_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh the top three recommendations for each user with new events. Products are encoded once, up front."""
    outputs = Outputs(spark, "stream_user_recommendations", out_dir)
    histories = KeyedTable(spark, outputs, "histories", HISTORY_SCHEMA, "user_id")
    recs = KeyedTable(
        spark, outputs, "recommendations", RECOMMENDATION_SCHEMA, "user_id"
    )
    recommender = Recommender.build(
        product_texts(spark, data_dir), load_token_encoder(spark, data_dir)
    )
    events = extract_engagement_events(
        stream_table(spark, data_dir, "shop_events", files_per_batch)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        users = _update_histories(histories, batch_df, batch_id)
        # The left join gives a user who has seen every product a row of nulls, replacing their stale recommendations.
        recs.upsert(
            batch_id,
            lambda: users.join(
                recommender.recommend(histories.rows_of(users)), "user_id", "left"
            ),
        )

    run_until_caught_up(events.writeStream.foreachBatch(upsert_batch), outputs)
    return recs.read().where("rec_rank IS NOT NULL")


def _update_histories(
    histories: KeyedTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a micro-batch of events into the history table and return the affected users."""
    latest_events = checkpoint(keep_latest_events(batch_df))
    users = latest_events.where("coalesce(seq_no, 1) = 1").select("user_id")
    histories.upsert(
        batch_id,
        lambda: keep_latest_events(latest_events.unionByName(histories.rows_of(users))),
    )
    return users
