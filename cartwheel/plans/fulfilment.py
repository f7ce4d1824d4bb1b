"""Money and goods that orders are owed: payments against orders, stock against demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators.as_of import latest_before
from cartwheel.operators.ordered_groups import running_sum
from cartwheel.session import fresh_run_dir, written
from cartwheel.sinks.snapshots import SnapshotStore
from cartwheel.sources.tables import ShopTables


def payment_differences(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose completed payments differ from their discounted total, in either table.

    Only orders that were paid, shipped or delivered should have brought in
    anything; a payment of an unknown order is a surplus.
    """
    due = F.when(F.col("status").isin(*schemas.VALID_ORDER_STATUSES), F.col("discounted_total")).otherwise(0)
    expected = orders.select(F.col("id").alias("order_id"), due.cast("decimal(10,2)").alias("expected"), F.lit(True).alias("_known"))
    received = (payments.groupBy("order_id")
                .agg(F.sum(F.when(F.col("status") == "completed", F.col("amount"))).cast("decimal(20,2)").alias("received")))
    both = expected.join(received, "order_id", "full_outer").select(
        "order_id", F.when(F.col("_known"), F.col("expected")).otherwise(0).cast("decimal(10,2)").alias("expected"),
        F.coalesce("received", F.lit(0).cast("decimal(20,2)")).alias("received"))
    return (both.where("expected is null or expected <> received")
            .withColumn("difference", (F.col("received") - F.col("expected")).cast("decimal(21,2)")))


def reconcile_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Find every order whose completed payments differ from what it should have brought in."""
    t = ShopTables(spark, root)
    return payment_differences(t.shop_orders, t.payments)


def allocations(demand: DataFrame, supply: DataFrame, pieces: int | None = None) -> DataFrame:
    """Match demand with supply per product, first come, first served.

    ``demand`` has ``line``, ``product_id``, ``quantity`` and ``turn``;
    ``supply`` has ``source``, ``product_id``, ``quantity`` and ``turn``;
    quantities are above 0.  Laid end to end in their turns, lines and stock
    rows are stretches of one product's axis, and a line takes from a stock
    row what their stretches share.  A shared stretch begins where one of the
    two does, so two as-of joins find them all: the stock in force where each
    line begins, and the line in force where each stock row begins.
    """
    def stretches(rows: DataFrame, name: str) -> DataFrame:
        laid = running_sum(rows, ["product_id"], [F.col("turn")], "quantity", "until", pieces=pieces)
        return written(laid.select(name, "product_id", (F.col("until") - F.col("quantity")).alias("since"), "until"), "stretches")

    wanted, there = stretches(demand, "line"), stretches(supply, "source")
    from_line = latest_before(wanted, there, "product_id", "since", "since", ["source", "since", "until"], "other", pieces=pieces)
    from_stock = latest_before(there, wanted, "product_id", "since", "since", ["line", "since", "until"], "other", pieces=pieces)
    shared = F.least("until", "other.until") - F.col("since")
    return (from_line.select("line", F.col("other.source").alias("source"), shared.alias("quantity"))
            .unionByName(from_stock.where("other.since < since").select(F.col("other.line").alias("line"), "source", shared.alias("quantity")))
            .where("line is not null and source is not null and quantity > 0"))


def allocate_stock(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Give free stock to paid orders that wait for shipment, oldest order first, and publish what is missing as back orders."""
    t = ShopTables(spark, root)
    paid = t.shop_orders.where("status = 'paid'").select(F.col("id").alias("order_id"), "created_at")
    demand = t.order_items.where("quantity > 0").join(paid, "order_id").select(
        F.col("id").alias("line"), "product_id", F.col("quantity").cast("bigint").alias("quantity"),
        F.struct("created_at", "order_id", "id").alias("turn"))
    free = F.col("stock_level").cast("bigint") - F.coalesce("reserved_quantity", F.lit(0))
    supply = t.inventory.select(F.col("id").alias("source"), "product_id", free.alias("quantity"), F.col("id").alias("turn")).where("quantity > 0")
    store = SnapshotStore(spark, store_root or fresh_run_dir(spark, "allocation"))
    version = store.new_version()
    places = t.inventory.select(F.col("id").alias("source"), "warehouse_id")
    store.write(version, "allocations", allocations(demand, supply).join(places, "source").select(
        F.col("line").alias("order_item_id"), F.col("source").alias("inventory_id"), "warehouse_id", "quantity"))
    given = store.read("allocations", version)
    taken = given.groupBy(F.col("order_item_id").alias("line")).agg(F.sum("quantity").alias("taken"))
    store.write(version, "back_orders", demand.join(taken, "line", "left").select(
        F.col("line").alias("order_item_id"), "product_id", (F.col("quantity") - F.coalesce("taken", F.lit(0))).alias("missing")).where("missing > 0"))
    store.publish(version)
    return given


RECONCILE_ORDER_PAYMENTS_SQL = """
WITH p AS (SELECT order_id, sum(CASE WHEN status = 'completed' THEN amount END) AS received FROM payments GROUP BY 1),
b AS (SELECT coalesce(o.id, p.order_id) AS order_id,
             CASE WHEN o.status IN ('paid', 'shipped', 'delivered') THEN o.discounted_total ELSE 0 END AS expected,
             coalesce(p.received, 0) AS received
      FROM shop_orders o FULL JOIN p ON p.order_id = o.id)
SELECT *, received - expected AS difference FROM b WHERE expected IS NULL OR expected <> received
"""

ALLOCATE_STOCK_SQL = """
WITH d AS (SELECT i.id, i.product_id, i.quantity AS q, sum(i.quantity) OVER (PARTITION BY i.product_id ORDER BY o.created_at, o.id, i.id) AS upto
           FROM order_items i JOIN shop_orders o ON o.id = i.order_id WHERE o.status = 'paid' AND i.quantity > 0),
s AS (SELECT id, product_id, warehouse_id, q, sum(q) OVER (PARTITION BY product_id ORDER BY id) AS upto
      FROM (SELECT *, stock_level - coalesce(reserved_quantity, 0) AS q FROM inventory) WHERE q > 0)
SELECT d.id AS order_item_id, s.id AS inventory_id, s.warehouse_id,
       CAST(least(d.upto, s.upto) - greatest(d.upto - d.q, s.upto - s.q) AS BIGINT) AS quantity
FROM d JOIN s ON s.product_id = d.product_id AND d.upto - d.q < s.upto AND s.upto - s.q < d.upto
"""
