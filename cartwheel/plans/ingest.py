"""Landed feeds -> rows of the loaded model.

The catalogue and cart feeds are normalised the way an insert-if-absent
load in pull order would store them: the first pull of each id wins.
Rows of appended tables are written once and numbered by the tasks that
wrote them (``functions.ordinal``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.ordinal import number_rows
from cartwheel.operators import feeds, normalize
from cartwheel.sources.tables import ShopTables


def product_candidates(product_feed: DataFrame) -> DataFrame:
    """products rows: one per feed id, first pull wins; title and price exactly as sent."""
    return feeds.catalogue(product_feed, ["title", "price"]).select("id", "title", "price")


def review_candidates(t: ShopTables, seed: int = 42, stored_max_id: int | F.Column = 0) -> DataFrame:
    """reviews rows from the first pull of each product, reviewer resolved by e-mail."""
    rows = normalize.resolve_reviewers(feeds.review_elements(feeds.catalogue(t.product_feed)), t.shop_users, seed)
    rows = number_rows(rows, "id", stored_max_id)
    return rows.select("id", "product_id", "position", "user_id", "rating", "comment", "review_date", "matched")


def cart_candidates(cart_feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """carts rows: one per distinct cart id (first pull), stamped with the load time."""
    return feeds.carts(cart_feed, ["userId"]).select(
        "id", F.col("userId").alias("user_id"), F.lit(as_of).cast("timestamp_ntz").alias("updated_at"))


def cart_line_candidates(cart_feed: DataFrame, stored_max_id: int | F.Column = 0) -> DataFrame:
    """cart_items rows: one per element of each cart's first-pulled products array."""
    lines = feeds.cart_lines(feeds.carts(cart_feed, ["userId", "products"])).select("cart_id", "position", "product_id", "quantity")
    return number_rows(lines, "id", stored_max_id).select(
        "id", "cart_id", "position", "product_id", "quantity")


INGEST_PRODUCT_FEED_SQL = """
SELECT id, arg_min(title, fetched_at) AS title, arg_min(price, fetched_at) AS price
FROM product_feed GROUP BY id
"""

INFER_PLACEHOLDER_USERS_SQL = """
SELECT DISTINCT userId AS id, 'Unknown' AS first_name, 'User' AS last_name,
       'unknown_' || CAST(userId AS VARCHAR) || '@placeholder.com' AS email,
       'hashed_placeholder' AS password_hash, TIMESTAMP '2026-01-05 00:00:00' AS created_at
FROM cart_feed WHERE userId IS NOT NULL AND userId NOT IN (SELECT id FROM shop_users)
"""

BACKFILL_PRODUCTS_SQL = """
WITH carts AS (SELECT id, arg_min(products, fetched_at) AS products FROM cart_feed GROUP BY id),
lines AS (
  SELECT c.id AS cart_id, g.i - 1 AS position, c.products[g.i] AS line
  FROM carts c, LATERAL (SELECT unnest(range(1, len(c.products) + 1)) AS i) g),
ranked AS (
  SELECT line.id AS id, line.title AS title, line.price AS price,
         row_number() OVER (PARTITION BY line.id ORDER BY cart_id, position) AS rn
  FROM lines WHERE line.id IS NOT NULL)
SELECT id, title, price FROM ranked
WHERE rn = 1 AND id NOT IN (SELECT id FROM product_feed)
"""
