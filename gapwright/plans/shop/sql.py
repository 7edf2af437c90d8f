"""DuckDB reference queries for the shop jobs, run against a view of each table."""

PRODUCT_TEXTS = """
    SELECT item_id, title || '. ' || description || '. Brand: ' || brand || '. Tags: ' || replace(tags, ',', ', ')
        AS item_text
    FROM products"""

PRODUCTS_AFTER_CSV = """
    SELECT nullif(item_id, '') AS item_id, nullif(title, '') AS title, nullif(description, '') AS description,
           nullif(category, '') AS category, nullif(brand, '') AS brand, if(isnan(price), NULL, price) AS price,
           nullif(tags, '') AS tags
    FROM products"""

PARSED_EVENTS = """
    SELECT * REPLACE (ts::TIMESTAMP AS ts, if(isnan(price_at_event), NULL, price_at_event) AS price_at_event)
    FROM shop_events
    WHERE strftime(try_strptime(ts, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = ts AND ts >= '0001'"""

LATEST_EVENTS = f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id NULLS FIRST)::INT AS seq_no,
           item_id, ts
    FROM (FROM ({PARSED_EVENTS}) WHERE user_id IS NOT NULL AND event_type IN ('click', 'add_to_cart', 'purchase')
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_id DESC NULLS LAST) <= 3)"""

LATEST_EVENTS_IN_CATALOGUE = f"""
    SELECT *, coalesce(item_id IN (SELECT item_id FROM products), false) AS in_catalog FROM ({LATEST_EVENTS})"""

HISTORY_TEXTS = f"""
    SELECT user_id, coalesce(string_agg(item_text, ' ' ORDER BY seq_no), 'no history') AS user_text,
           count(item_text)::INT AS n_texts,
           if(count(item_text) > 0, list_sort(list_distinct(list(item_id))), []) AS seen_items
    FROM (SELECT DISTINCT user_id FROM shop_events WHERE user_id IS NOT NULL)
    LEFT JOIN ({LATEST_EVENTS}) USING (user_id) LEFT JOIN ({PRODUCT_TEXTS}) USING (item_id)
    GROUP BY user_id"""


def _normalize(vector: str) -> str:
    return f"list_transform({vector}, lambda x: coalesce(x / nullif(sqrt(list_dot_product({vector}, {vector})), 0), 0))"


def _encode(table: str, key: str, text: str) -> str:
    return rf"""
        SELECT {key}, n_tokens, {_normalize("total")}::FLOAT[] AS embedding
        FROM (SELECT {key}, count(weights)::INT AS n_tokens,
                     [{", ".join(f"coalesce(sum(weights[{axis}]), 0)" for axis in range(1, 65))}] AS total
              FROM (SELECT {key},
                           unnest(regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')[:256] || [NULL]) AS token
                    FROM ({table}) WHERE {text} IS NOT NULL)
              LEFT JOIN token_vectors USING (token) GROUP BY {key})"""


PRODUCT_VECTORS = _encode(PRODUCT_TEXTS, "item_id", "item_text")

USER_ITEM_SCORES = f"""
    SELECT user_id, item_id, list_dot_product(users.embedding::DOUBLE[], items.embedding::DOUBLE[]) AS score
    FROM ({_encode(HISTORY_TEXTS, "user_id", "user_text")}) users JOIN ({HISTORY_TEXTS}) USING (user_id)
    JOIN ({PRODUCT_VECTORS}) items ON NOT list_contains(seen_items, item_id)"""

RECOMMENDATIONS = f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rec_rank,
           item_id, score
    FROM ({USER_ITEM_SCORES}) QUALIFY rec_rank <= 3"""

NEAREST_VECTORS = f"""
    WITH units AS (
        SELECT vec_id, {_normalize("embedding::DOUBLE[]")} AS unit FROM embeddings
        WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)
    SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, neighbor_id)::INT AS neighbor_rank,
           neighbor_id, score
    FROM (SELECT a.vec_id, b.vec_id AS neighbor_id, list_dot_product(a.unit, b.unit) AS score
          FROM units a JOIN units b ON a.vec_id != b.vec_id)
    QUALIFY neighbor_rank <= 3"""
