"""Questions over a small shop made up for these tests, with answers worked out by hand, in order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel import schemas
from cartwheel.plans import load
from cartwheel.plans.document_questions import above_average_spenders_doc, above_user_spenders_doc, monthly_sales_doc
from cartwheel.sinks.snapshots import SnapshotStore
from cartwheel.streaming import tracking

DAY = {1: (1, 10), 2: (1, 10), 3: (3, 5), 4: (3, 6), 5: (3, 7)}
SHOP = {
    "shop_users": (["id", "first_name", "last_name"], [(1, "Ana", "Pop"), (2, "Ion", "Stan"), (3, "Ion", "Stan"), (4, "Unknown", "User")]),
    "addresses": (["id", "user_id", "city"], [(1, 1, "A"), (2, 1, "A"), (3, 2, "B"), (4, 3, "C"), (5, 3, "D")]),
    "warehouses": (["id", "name", "city"], [(1, "North", "A"), (2, "South", "B")]),
    "couriers": (["id", "full_name", "company"], [(1, "Dan", (1, "Swift", None)), (2, "Eva", (1, "Swift", None))]),
    "shop_orders": (["id", "user_id", "total", "discounted_total", "status", "created_at"], [
        (i, u, Decimal(t), Decimal(d), s, dt.datetime(2024, *DAY[i])) for i, u, t, d, s in [
            (1, 1, "300", "270", "delivered"), (2, 1, "20", "18", "shipped"), (3, 2, "30", "27.5", "delivered"),
            (4, 3, "500", "450", "paid"), (5, 4, "5", "4", "cancelled")]]),
    "order_items": (["id", "order_id", "product_id", "quantity", "price"], [
        (i, i, p, q, Decimal(c)) for i, p, q, c in [(1, 1, 3, 100), (2, 2, 2, 10), (3, 2, 3, 10), (4, 3, 100, 5), (5, 3, 1, 5)]]),
    "payments": (["id", "order_id", "amount", "method", "status"], [
        (i, i, Decimal(a), m, s) for i, a, m, s in [(1, "270", "cash", "completed"), (2, "18", "card", "completed"),
                                                    (3, "27.5", "cash", "completed"), (4, "450", "cash", "completed"), (5, "4", "card", "refunded")]]),
    "shipments": (["id", "order_id", "courier_id", "origin_warehouse_id"], [(1, 1, 1, 1), (2, 2, 1, 1), (3, 3, 2, 2)]),
    "shipment_status": (["id", "shipment_id", "status", "updated_at"], [
        (10 * s + n, s, status, dt.datetime(2024, 4, s, n)) for s in (1, 2, 3)
        for n, status in enumerate(["pending", "picked_up", "in_transit"] + ["delivered"] * (s != 2))]),
    "inventory": (["id", "product_id", "warehouse_id"], []), "product_feed": (["id"], []), "cart_feed": (["id"], []),
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("shop"))
    for name, (columns, rows) in SHOP.items():
        schema = schemas.source_schema(name)
        full = [tuple(dict(zip(columns, r)).get(f.name) for f in schema) for r in rows]
        spark.createDataFrame(full, schema).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root


def plain(df, *columns: str) -> list[tuple]:
    rows = df.select(*columns).collect() if columns else df.collect()
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in rows]


def test_streams_read_tables_kept_as_folders(spark, shop, tmp_path):
    assert sorted(plain(tracking.stream_monthly_sales(spark, shop))) == [("2024-01", 2, 288.0), ("2024-03", 3, 481.5)]
    assert tracking.stream_shipment_tracking(spark, shop).count() == 3
    schema = schemas.source_schema("shop_orders")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/shop_orders.parquet")
    assert tracking.stream_monthly_sales(spark, str(tmp_path)).count() == 0


def test_second_load_keeps_stored_rows(spark, tmp_path):
    def batch(ids: range, name: str):
        return {t: spark.createDataFrame([(i, name) for i in ids], "id bigint, name string") for t in ("people", "notes")}

    no_faults = spark.createDataFrame([], "fault string")
    for ids, name in ((range(1, 5), "first"), (range(3, 7), "second")):
        load.publish_validated(spark, batch(ids, name), str(tmp_path / "store"), no_faults, appended=frozenset({"notes"}))
    store = SnapshotStore(spark, str(tmp_path / "store"))
    assert sorted(plain(store.read("people"))) == [(i, "first" if i < 5 else "second") for i in range(1, 7)]
    assert sorted(r["id"] for r in store.read("notes").collect()) == [*range(1, 5), *range(7, 11)]
