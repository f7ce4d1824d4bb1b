"""Lifecycle and sampling jobs over the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import feeds
from cartwheel.operators import lifecycle as L
from cartwheel.operators import sampling as S
from cartwheel.session import fresh_run_dir
from cartwheel.sinks.snapshots import SnapshotStore
from cartwheel.sources.tables import ShopTables

SEED = 42
AS_OF = dt.datetime(2026, 1, 5, 0, 0, 0)


def sample_exact_fraction(spark: SparkSession, root: str, fraction: float = 0.7, seed: int = SEED) -> DataFrame:
    """Exactly floor(0.7 n) of the n distinct carts, repeatably."""
    carts = ShopTables(spark, root).cart_feed.select("id")
    return S.sample_exact_fraction(carts, "id", fraction, seed, "cart-sample").select(F.col("id").alias("cart_id"))


def sample_per_key(spark: SparkSession, root: str, k: int = 1, seed: int = SEED) -> DataFrame:
    """One delivery address per user, repeatably."""
    picked = S.sample_per_key(ShopTables(spark, root).addresses, "user_id", "id", k, seed, "delivery-address")
    return picked.select("user_id", F.col("id").alias("address_id"))


def assign_weighted_category(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Each order labelled with a status drawn by the order-status weights."""
    orders = ShopTables(spark, root).shop_orders.select("id")
    return S.assign_weighted_category(orders, "id", L.ORDER_STATUS_WEIGHTS, seed, "order-status")


def derive_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Cart lines priced from the current catalogue, falling back to the line's price."""
    t = ShopTables(spark, root)
    return L.derive_order_items(t.cart_feed, t.product_feed)


def derive_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders from a repeatable 70% sample of carts whose owners have an address.

    The orders and their order items are written together as one published
    version of a fresh store, so a reader never sees orders without their
    lines; the orders are returned as written.
    """
    t = ShopTables(spark, root)
    orders, _ = L.derive_orders(t.cart_feed, t.addresses, t.product_feed, AS_OF, 0.7, SEED)
    store = SnapshotStore(spark, fresh_run_dir(spark, "derived-orders"))
    version = store.new_version()
    store.write(version, "orders", orders)
    written = store.read("orders", version)
    # The lines follow the written orders, so the sample is not drawn a second time.
    store.write(version, "order_items",
                L.lines_of_orders(written, L.priced_cart_lines(t.cart_feed, t.product_feed)))
    store.publish(version)
    return written


def derive_payments(spark: SparkSession, root: str) -> DataFrame:
    """One payment per order, its status following the order status."""
    return L.derive_payments(ShopTables(spark, root).shop_orders, SEED)


def derive_shipments(spark: SparkSession, root: str) -> DataFrame:
    """One shipment per shipped or delivered order."""
    t = ShopTables(spark, root)
    return L.derive_shipments(t.shop_orders, t.couriers, t.warehouses, SEED)


def derive_shipment_items(spark: SparkSession, root: str) -> DataFrame:
    """Every line of a shipped order, under each of its shipments."""
    t = ShopTables(spark, root)
    return L.derive_shipment_items(t.shipments, t.order_items)


def derive_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Tracking events generated for every shipment."""
    t = ShopTables(spark, root)
    return L.derive_status_timeline(t.shipments, t.shop_orders, SEED)


def augment_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order table enlarged with perturbed copies of its paid, shipped and delivered orders."""
    return L.augment_orders(ShopTables(spark, root).shop_orders, SEED)


def _u_sql(tag: str, key: str) -> str:
    return f"(('0x' || substr(md5('{SEED}:{tag}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


SAMPLE_EXACT_FRACTION_SQL = f"""
WITH k AS (SELECT DISTINCT id FROM cart_feed WHERE id IS NOT NULL),
r AS (SELECT id, row_number() OVER (ORDER BY {_u_sql('cart-sample', 'id')}, id) AS rn FROM k)
SELECT id AS cart_id FROM r WHERE rn <= (SELECT floor(count(*) * 0.7) FROM k)
"""

SAMPLE_PER_KEY_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, id FROM addresses WHERE user_id IS NOT NULL AND id IS NOT NULL),
r AS (SELECT user_id, id, row_number() OVER (PARTITION BY user_id ORDER BY {_u_sql('delivery-address', 'id')}, id)
        AS rn FROM p)
SELECT user_id, id AS address_id FROM r WHERE rn <= 1
"""

ASSIGN_WEIGHTED_CATEGORY_SQL = f"""
SELECT id, CASE WHEN u < 0.1 THEN 'pending' WHEN u < 0.25 THEN 'paid' WHEN u < 0.35 THEN 'cancelled'
                WHEN u < 0.6 THEN 'shipped' ELSE 'delivered' END AS label
FROM (SELECT id, {_u_sql('order-status', 'id')} AS u FROM shop_orders)
"""

DERIVE_ORDER_ITEMS_SQL = """
WITH carts AS (SELECT id, arg_min(products, fetched_at) AS products FROM cart_feed GROUP BY id),
cat AS (SELECT id, arg_min(price, fetched_at) AS price FROM product_feed GROUP BY id),
lines AS (
  SELECT c.id AS cart_id, CAST(g.i - 1 AS INTEGER) AS position, c.products[g.i] AS line
  FROM carts c, LATERAL (SELECT unnest(range(1, len(c.products) + 1)) AS i) g)
SELECT cart_id, position, line.id AS product_id, line.quantity AS quantity,
       coalesce(cat.price, line.price) AS price
FROM lines LEFT JOIN cat ON cat.id = line.id
"""

DERIVE_SHIPMENT_ITEMS_SQL = """
SELECT s.id AS shipment_id, oi.id AS order_item_id, oi.quantity
FROM shipments s JOIN order_items oi ON oi.order_id = s.order_id
"""
