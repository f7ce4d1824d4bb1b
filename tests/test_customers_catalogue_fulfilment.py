"""Jobs over customers, the catalogue's history, stock and payments: answers worked out by hand, and SQL over whole tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.as_of import latest_before
from cartwheel.operators.baskets import closest_companions, shared_baskets
from cartwheel.operators.changes import apply_changes
from cartwheel.plans import audit, catalogue, customers, fulfilment, load, pulls
from cartwheel.sinks.snapshots import SnapshotStore
from cartwheel.sources.tables import ShopTables
from tests.compare import assert_same, rows_of
from tests.conftest import data_root, duck_views

SQL = [(customers, "customer_retention"), (customers, "merge_duplicate_users"), (catalogue, "price_at_order_time"),
       (catalogue, "snapshot_changes"), (catalogue, "bought_together"), (fulfilment, "reconcile_order_payments"),
       (fulfilment, "allocate_stock")]


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def values(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("plans,name", SQL, ids=[n for _, n in SQL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, plans, name, folder):
    root = f"{data_root()}/{folder}"
    assert_same(getattr(plans, name)(spark, root), duck_views(root), getattr(plans, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("pieces", [1, 7])
def test_latest_record_before_each_row(spark, pieces):
    records = [(7, n, f"r{n}") for n in range(0, 60, 4)] + [(7, 8, "later copy"), (8, 5, None), (None, 1, "no key")]
    rows = [(i, 7, i) for i in range(-2, 60)] + [(100, 8, 4), (101, 8, 5), (102, 9, 50), (103, None, 50), (104, 7, None)] + [(105, 7, 30)] * 40
    found = latest_before(spark.createDataFrame(rows, "id int, k int, t int"), spark.createDataFrame(records, "k int, t int, name string"),
                          "k", "t", "t", ["t", "name"], "record", F.length("name"), pieces).collect()
    assert len(found) == len(rows)
    for r in found:
        known = [(t, len(n or ""), n) for k, t, n in records if r["k"] is not None and k == r["k"] and r["t"] is not None and t <= r["t"]]
        assert (r["record"] and tuple(r["record"])) == (max(known)[::2] if known else None)


def test_companions_do_not_depend_on_blocks(spark):
    lines = [(1, p) for p in range(40)] + [(2, 1), (2, 2), (2, 2), (3, 2), (3, 1), (4, 3), (5, None), (None, 3)]
    df = spark.createDataFrame(lines, "o int, p int")
    whole, cut = shared_baskets(df, "o", "p"), shared_baskets(df, "o", "p", items_per_block=3)
    assert rows_of(whole) == rows_of(cut) and whole.count() == 40 * 39 // 2
    top = {(r["item"], r["place"]): (r["companion"], r["shared"]) for r in closest_companions(cut, 2).collect()}
    assert (top[1, 1], top[1, 2], top[2, 1], top[0, 2]) == ((2, 3), (0, 1), (1, 3), (2, 1))


def test_customers_return(spark):
    orders = [(1, "paid", 0), (1, "delivered", 20), (1, "shipped", 40), (1, "cancelled", 70), (2, "paid", 5), (3, "Paid", 1), (4, "shipped", 370)]
    df = spark.createDataFrame([(u, s, day(n)) for u, s, n in orders], "user_id int, status string, created_at timestamp_ntz")
    assert values(customers.retention(df)) == [("2024-01", 0, 2, 2, 1.0), ("2024-01", 1, 1, 2, 0.5), ("2025-01", 0, 1, 1, 1.0)]


def test_duplicate_accounts_keep_the_latest(spark, sf01, tmp_path):
    users = [(1, "a@x"), (2, " A@x "), (3, None), (4, None), (5, "  "), (6, "a @x"), (7, "3")]
    accounts = customers.surviving_accounts(spark.createDataFrame(users, "id bigint, email string"))
    assert values(accounts) == [(1, 2, 2), (2, 2, 2), (3, 3, 1), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 1)]
    orders = spark.createDataFrame([(10, 1), (11, 2), (12, 99)], "id bigint, user_id bigint")
    assert values(customers.moved_to_survivors(orders, accounts)) == [(10, 2), (11, 2), (12, 99)]

    customers.merge_duplicate_users(spark, sf01, str(tmp_path / "store"))
    stored, given = SnapshotStore(spark, str(tmp_path / "store")), ShopTables(spark, sf01)
    for name, before in (("orders", given.shop_orders), ("addresses", given.addresses)):
        after = stored.read(name)
        assert after.columns == before.columns and rows_of(after.drop("user_id")) == rows_of(before.drop("user_id"))
        assert after.exceptAll(before).count() > 0


def test_payments_and_orders_without_each_other(spark):
    orders = [(1, "paid", "10"), (2, "paid", "10"), (3, "pending", "10"), (4, "shipped", None), (5, "delivered", "10"), (6, None, "10")]
    payments = [(1, "completed", "10"), (2, "completed", "10"), (2, "completed", "10"), (3, "failed", "10"), (4, "completed", None), (6, "completed", "3"), (9, "completed", "4"), (8, "refunded", "4")]
    money = lambda rows: [(i, s, v and Decimal(v)) for i, s, v in rows]
    found = fulfilment.payment_differences(spark.createDataFrame(money(orders), "id int, status string, discounted_total decimal(10,2)"),
                                           spark.createDataFrame(money(payments), "order_id int, status string, amount decimal(10,2)"))
    assert values(found) == [(2, 10, 20, 10), (4, None, 0, None), (5, 10, 0, -10), (6, 0, 3, 3), (9, 0, 4, 4)]


@pytest.mark.parametrize("pieces", [1, 5])
def test_stock_goes_to_the_first_who_ask(spark, pieces):
    demand = [(1, 7, 4, 10), (2, 7, 3, 20), (3, 7, 9, 30), (4, 7, 1, 40), (5, 8, 2, 5), (6, 9, 1, 1)]
    supply = [(100, 7, 5, 1), (101, 7, 2, 2), (102, 7, 6, 3), (103, 8, 9, 1), (104, 10, 1, 1)]
    found = fulfilment.allocations(spark.createDataFrame(demand, "line int, product_id int, quantity bigint, turn int"),
                                   spark.createDataFrame(supply, "source int, product_id int, quantity bigint, turn int"), pieces)
    assert values(found) == [(1, 100, 4), (2, 100, 1), (2, 101, 2), (3, 102, 6), (5, 103, 2)]


def test_back_orders_are_what_is_missing(spark, sf01, tmp_path):
    given = fulfilment.allocate_stock(spark, sf01, str(tmp_path / "store"))
    missing = SnapshotStore(spark, str(tmp_path / "store")).read("back_orders")
    t = ShopTables(spark, sf01)
    wanted = t.order_items.join(t.shop_orders.where("status = 'paid'").select(F.col("id").alias("order_id")), "order_id").agg(F.sum("quantity")).first()[0]
    assert given.agg(F.sum("quantity")).first()[0] + missing.agg(F.sum("missing")).first()[0] == wanted and missing.where("missing <= 0").isEmpty()


def test_changes_lead_from_one_catalogue_to_the_next(spark, sf01, tmp_path):
    changes = catalogue.snapshot_changes(spark, sf01, str(tmp_path / "store"))
    store = SnapshotStore(spark, str(tmp_path / "store"))
    new, old = (store.read("catalogue", v) for v in store.versions())
    assert rows_of(apply_changes(old, changes, "id", ["title", "price"])) == rows_of(new)


def test_cart_pulls_rise_and_stay(spark, tmp_path):
    line = lambda *ids: [(i, f"p{i}", Decimal(1), 2) for i in ids]
    feed = [(day(1), 5, 1, line(7, 7)), (day(1), 5, 1, line(7, 7)), (day(1), 6, 2, []), (day(0), 5, 1, line(9)), (day(2), 5, 3, line(7, 8)), (day(3), 4, 1, [])]
    schema = "fetched_at timestamp_ntz, id bigint, userId bigint, products array<struct<id:bigint,title:string,price:decimal(12,2),quantity:int>>"
    spark.createDataFrame(feed, schema).write.parquet(f"{tmp_path}/cart_feed.parquet")
    stored = pulls.append_cart_pulls(spark, str(tmp_path), f"{tmp_path}/store")
    assert values(stored.select("id", "fetched_at", "cart_id", "product_id").orderBy("id")) == [
        (1, day(0), 5, 9), (2, day(1), 5, 7), (3, day(1), 5, 7), (4, day(2), 5, 7), (5, day(2), 5, 8)]
    carts = SnapshotStore(spark, f"{tmp_path}/store").read_all("carts")
    assert values(carts) == [(4, 1, day(3)), (5, 1, day(0)), (6, 2, day(1))]
    again = pulls.append_cart_pulls(spark, str(tmp_path), f"{tmp_path}/store")
    assert sorted(r["id"] for r in again.collect()) == list(range(1, 11))


def test_cart_pulls_match_sql(spark, sf001):
    assert_same(pulls.append_cart_pulls(spark, sf001).drop("id"), duck_views(sf001), pulls.APPEND_CART_PULLS_SQL)


def test_audit_counts_what_is_stored(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    load.migrate_documents_into(spark, sf001, root)
    rows = {(r["collection"], r["part"]): r for r in audit.audit_documents(ShopTables(spark, sf001), root).collect()}
    assert len(rows) == 14 and all(r["missing_rows"] == r["source_rows"] - r["stored_rows"] >= 0 for r in rows.values())
    t = ShopTables(spark, sf001)
    assert rows["couriers", "document"]["missing_rows"] == t.couriers.where("company is null").count()
    assert rows["orders", "payment"]["missing_rows"] == t.payments.count() - t.payments.select("order_id").distinct().count()
    assert rows["users", "addresses"]["missing_rows"] == t.addresses.join(t.shop_users, t.addresses["user_id"] == t.shop_users["id"], "left_anti").count()
