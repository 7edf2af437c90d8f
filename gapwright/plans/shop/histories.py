"""Build each user's recent engagement history from the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    when,
)

from gapwright.functions.parsing import parse_timestamp
from gapwright.operators.joins import lookup
from gapwright.plans.shop.catalogue import product_texts
from gapwright.runtime import SizedTable
from gapwright.sources.outputs import Outputs
from gapwright.sources.tables import read_raw, read_table

# Event types that count as engagement. A view alone doesn't indicate interest in an item.
ENGAGEMENT_EVENT_TYPES = ("click", "add_to_cart", "purchase")
HISTORY_LENGTH = 3
NO_HISTORY = "no history"


def extract_engagement_events(events_df: DataFrame) -> DataFrame:
    """Return ``user_id``, ``item_id`` and the parsed ``ts`` for each event with a non-null user.

    Non-engagement events and events with an unparseable timestamp are kept, with null ``item_id`` and ``ts``.
    """
    ts = when(
        col("event_type").isin(*ENGAGEMENT_EVENT_TYPES), parse_timestamp(col("ts"))
    )
    parsed_df = events_df.where("user_id IS NOT NULL").select(
        "user_id", "item_id", ts.alias("ts")
    )
    return parsed_df.withColumn("item_id", when(col("ts").isNotNull(), col("item_id")))


def keep_latest_events(
    events_df: DataFrame, history_length: int = HISTORY_LENGTH
) -> DataFrame:
    """Keep each user's latest ``history_length`` events from the output of ``extract_engagement_events``.

    ``seq_no`` numbers them oldest first, with ties broken by item id. A user with no engagement events keeps one
    row with nulls in the other columns. Spark applies the limit within each input partition before the
    shuffle, so even the most active user contributes only a few rows per partition.
    """
    newest_first = Window.partitionBy("user_id").orderBy(
        desc_nulls_last("ts"), desc_nulls_last("item_id")
    )
    latest_df = events_df.withColumn("age", row_number().over(newest_first)).where(
        col("age") <= history_length
    )
    seq_no = count("ts").over(Window.partitionBy("user_id")) - col("age") + 1
    return latest_df.where("ts IS NOT NULL OR age = 1").select(
        "user_id",
        when(col("ts").isNotNull(), seq_no.cast("int")).alias("seq_no"),
        "item_id",
        "ts",
    )


def build_history_texts(
    latest_events_df: DataFrame, item_texts: DataFrame | SizedTable
) -> DataFrame:
    """Aggregate ``keep_latest_events`` output into ``user_text``, ``n_texts`` and ``seen_items`` per user.

    Items without text are skipped after the history is truncated, so older events don't replace them.
    """
    histories_df = (
        lookup(latest_events_df, item_texts, ["item_id"])
        .groupBy("user_id")
        .agg(
            expr(
                "sort_array(collect_list(nvl2(item_text, struct(seq_no, item_text), NULL))) AS texts"
            ),
            expr("sort_array(collect_set(item_id)) AS items"),
        )
    )
    return histories_df.selectExpr(
        "user_id",
        f"if(array_size(texts) > 0, array_join(texts.item_text, ' '), '{NO_HISTORY}') AS user_text",
        "array_size(texts) AS n_texts",
        "if(array_size(texts) > 0, items, array()) AS seen_items",
    )


def shop_event_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse event timestamps and quarantine the raw records whose timestamp can't be parsed."""
    ts = parse_timestamp(col("ts"))
    invalid_df = read_raw(spark, data_dir, "shop_events").where(ts.isNull())
    Outputs(spark, "shop_event_ingest", out_dir).write("set_aside", invalid_df)
    return (
        read_table(spark, data_dir, "shop_events")
        .withColumn("ts", ts)
        .where("ts IS NOT NULL")
    )


def user_recent_events(
    spark: SparkSession, data_dir: str, history_length: int = HISTORY_LENGTH
) -> DataFrame:
    """Return each user's latest clicks, cart additions or purchases, flagging items still in the catalogue."""
    engagement_df = extract_engagement_events(
        read_table(spark, data_dir, "shop_events")
    ).where("ts IS NOT NULL")
    items_df = read_table(spark, data_dir, "products").select(
        "item_id", lit(True).alias("in_catalog")
    )
    return lookup(
        keep_latest_events(engagement_df, history_length), items_df, ["item_id"]
    ).fillna({"in_catalog": False})


def user_history_texts(
    spark: SparkSession, data_dir: str, history_length: int = HISTORY_LENGTH
) -> DataFrame:
    """Concatenate the item texts of each user's recent events, oldest first, falling back to 'no history'."""
    latest_df = keep_latest_events(
        extract_engagement_events(read_table(spark, data_dir, "shop_events")),
        history_length,
    )
    return build_history_texts(latest_df, product_texts(spark, data_dir))
