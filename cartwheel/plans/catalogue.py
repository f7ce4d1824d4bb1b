"""The catalogue over time: prices in force, changes between versions, and what is bought with what."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.as_of import latest_before
from cartwheel.operators.baskets import closest_companions, shared_baskets
from cartwheel.operators.changes import row_changes
from cartwheel.session import fresh_run_dir
from cartwheel.sinks.snapshots import SnapshotStore
from cartwheel.sources.tables import ShopTables, read_table


def prices_in_force(order_items: DataFrame, orders: DataFrame, history: DataFrame, feed: DataFrame,
                    pieces: int | None = None) -> DataFrame:
    """The price paid on each order line beside the catalogue's latest one at the time of the order.

    Where both ``history`` and ``feed`` have a record of that time, the feed's counts.
    """
    lines = order_items.join(orders.select(F.col("id").alias("order_id"), "created_at"), "order_id").select(
        F.col("id").alias("order_item_id"), "product_id", F.col("price").alias("paid_price"), "created_at")
    records = history.select("id", "fetched_at", "price", F.lit(0).alias("newer")).unionByName(
        feed.select("id", "fetched_at", "price", F.lit(1).alias("newer"))).withColumnRenamed("id", "product_id")
    found = latest_before(lines, records, "product_id", "created_at", "fetched_at", ["fetched_at", "price"], "record",
                          F.col("newer"), pieces)
    return found.select("order_item_id", "paid_price", "record.fetched_at", F.col("record.price").alias("catalogue_price"),
                        (F.col("paid_price") - F.col("record.price")).alias("difference"))


def price_at_order_time(spark: SparkSession, root: str) -> DataFrame:
    """Compare the price paid on every order line with the catalogue price in force when the order was placed."""
    t = ShopTables(spark, root)
    return prices_in_force(t.order_items, t.shop_orders, read_table(spark, root, "product_history"), t.product_feed)


def latest_catalogue(records: DataFrame) -> DataFrame:
    """``id``, ``title`` and ``price`` of each product as last fetched."""
    return (records.groupBy("id").agg(F.max_by(F.struct("title", "price"), "fetched_at").alias("r"))
            .select("id", "r.title", "r.price"))


def snapshot_changes(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish the catalogue of the monthly pulls, then that of the current feed, and list what changed between the two."""
    store, versions = SnapshotStore(spark, store_root or fresh_run_dir(spark, "catalogue")), []
    for source in ("product_history", "product_feed"):
        versions.append(store.new_version())
        store.write(versions[-1], "catalogue", latest_catalogue(read_table(spark, root, source)))
        store.publish(versions[-1])
    return row_changes(*(store.read("catalogue", v) for v in versions), "id", ["title", "price"]).select(
        "id", "change", "old_title", "old_price", "new_title", "new_price")


def bought_together(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every product, the ``k`` other products that most often share an order with it."""
    pairs = shared_baskets(ShopTables(spark, root).order_items, "order_id", "product_id")
    return closest_companions(pairs, k).select(F.col("item").alias("product_id"), F.col("place").alias("companion_rank"),
                                               F.col("companion").alias("companion_id"), F.col("shared").alias("shared_orders"))


PRICE_AT_ORDER_TIME_SQL = """
WITH r AS (SELECT id, fetched_at, price, row_number() OVER (PARTITION BY id, fetched_at ORDER BY newer DESC) AS n
           FROM (SELECT id, fetched_at, price, 0 AS newer FROM product_history
                 UNION ALL SELECT id, fetched_at, price, 1 FROM product_feed)),
l AS (SELECT i.id, i.product_id, i.price, o.created_at FROM order_items i JOIN shop_orders o ON o.id = i.order_id)
SELECT l.id AS order_item_id, l.price AS paid_price, r.fetched_at, r.price AS catalogue_price, l.price - r.price AS difference
FROM l ASOF LEFT JOIN (SELECT * FROM r WHERE n = 1) r ON r.id = l.product_id AND r.fetched_at <= l.created_at
"""

SNAPSHOT_CHANGES_SQL = """
WITH o AS (SELECT id, arg_max({'t': title, 'p': price}, fetched_at) AS r FROM product_history GROUP BY id),
n AS (SELECT id, arg_max({'t': title, 'p': price}, fetched_at) AS r FROM product_feed GROUP BY id)
SELECT id, CASE WHEN o.r IS NULL THEN 'insert' WHEN n.r IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.r.t AS old_title, o.r.p AS old_price, n.r.t AS new_title, n.r.p AS new_price
FROM o FULL JOIN n USING (id)
WHERE o.r IS NULL OR n.r IS NULL OR o.r.t IS DISTINCT FROM n.r.t OR o.r.p IS DISTINCT FROM n.r.p
"""

BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_items),
p AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_orders
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, companion_id) AS INTEGER)
       AS companion_rank, companion_id, shared_orders
FROM p QUALIFY companion_rank <= 5
"""
