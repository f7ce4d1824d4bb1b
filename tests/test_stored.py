"""Jobs that write to a store: what is stored after one run and after a second, and the content of order documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.plans import operations, stored
from cartwheel.sinks.snapshots import SnapshotStore


def test_feeds_are_merged_and_serial_rows_appended(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    store = SnapshotStore(spark, root)
    lines = stored.ingest_cart_feed(spark, sf001, root, strict=True)
    n, users = lines.count(), store.read("users").count()
    assert store.read("cart_items").count() == n > 0
    again = stored.ingest_cart_feed(spark, sf001, root, strict=True)
    kept = store.read("cart_items")
    assert kept.count() == 2 * n == kept.select("id").distinct().count()
    assert again.agg(F.min("id")).first()[0] == n + 1
    assert store.read("users").count() == users

    reviews = stored.ingest_product_reviews(spark, sf001, root, strict=True)
    assert store.read("reviews").count() == reviews.count() > 0
    assert store.read("cart_items").count() == 2 * n  # a table that a load does not touch stays readable


def test_order_documents(spark, sf001, tmp_path):
    root = str(tmp_path / "documents")
    docs = stored.order_documents(spark, sf001, root)
    assert stored.order_documents(spark, sf001, root).exceptAll(docs).isEmpty()
    payments = spark.read.parquet(f"{sf001}/payments.parquet").groupBy("order_id").agg(F.min_by("transaction_id", "id").alias("t"))
    paid = docs.join(payments, F.col("source_id") == F.col("order_id"), "left")
    assert paid.where(~F.col("payment.transaction_id").eqNullSafe(F.col("t"))).isEmpty()
    history = docs.where("shipment is not null").select(F.transform("shipment.status_history", lambda e: e["updated_at"]).alias("t"))
    assert history.count() > 0 and history.where(F.col("t") != F.array_sort("t")).isEmpty()
    places = docs.where("shipment is not null").select(F.explode("shipment.items.order_item_index").alias("i"), F.size("items").alias("n"))
    assert places.where("i < 0 or i >= n").isEmpty()


def test_delivery_hours(spark):
    day = dt.datetime(2024, 3, 10)
    shipments = spark.createDataFrame([(i, 7, day) for i in range(1, 5)] + [(5, None, day), (6, 8, day), (7, 9, day)],
                                      "id bigint, courier_id bigint, created_at timestamp_ntz")
    at = lambda hours: day + dt.timedelta(hours=hours)
    events = spark.createDataFrame(
        [(1, "delivered", at(1)), (1, "delivered", at(90)), (2, "delivered", at(2)), (3, "delivered", at(4)),
         (4, "delivered", at(11)), (5, "delivered", at(1)), (6, "delivered", at(-0.5)), (7, "pending", at(1))],
        "shipment_id bigint, status string, updated_at timestamp_ntz")
    got = {r["courier_id"]: tuple(r)[1:] for r in operations.delivery_hours(shipments, events).collect()}
    assert got.keys() == {7, 8}
    assert got[7][0] == 4 and got[7][1] == 3.0 and abs(got[7][2] - 8.9) < 1e-9
    assert got[8] == (1, -0.5, -0.5)


def test_cart_conversion(spark):
    carts = spark.createDataFrame([(1, dt.datetime(2024, 1, 31)), (1, dt.datetime(2024, 2, 1)), (2, dt.datetime(2024, 1, 2)),
                                   (3, dt.datetime(2024, 2, 2))], "id bigint, fetched_at timestamp_ntz")
    orders = spark.createDataFrame([(1,), (1,), (9,), (None,)], "cart_id bigint")
    got = sorted(map(tuple, operations.cart_conversion(carts, orders).collect()))
    assert got == [("2024-01", 2, 1, 0.5), ("2024-02", 1, 0, 0.0)]


def test_low_stock_matches_sql(spark, sf01):
    import duckdb

    want = duckdb.sql(f"""SELECT warehouse_id, count(*) FROM read_parquet('{sf01}/inventory.parquet')
                          WHERE stock_level - reserved_quantity < min_stock_level GROUP BY 1""").fetchall()
    assert sorted(map(tuple, operations.low_stock_by_warehouse(spark, sf01).collect())) == sorted(want)
