"""Jobs beyond the questions: checks, ingest, lifecycle and streams against SQL or their stated laws."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import checks, ingest, lifecycle, load
from cartwheel.plans import sketches, stored
from cartwheel.streaming import tracking

from tests.compare import assert_same
from tests.conftest import data_root, duck_views

SQL_CASES = {
    "check_primary_keys": (checks.check_primary_keys, checks.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (checks.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
    "check_enum_domains": (checks.check_enum_domains, checks.CHECK_ENUM_DOMAINS_SQL),
    "check_column_types": (checks.check_column_types, checks.CHECK_COLUMN_TYPES_SQL),
    "ingest_product_feed": (stored.ingest_product_feed, ingest.INGEST_PRODUCT_FEED_SQL),
    "infer_placeholder_users": (stored.infer_placeholder_users, ingest.INFER_PLACEHOLDER_USERS_SQL),
    "backfill_products": (stored.backfill_products, ingest.BACKFILL_PRODUCTS_SQL),
    "sample_exact_fraction": (lifecycle.sample_exact_fraction, lifecycle.SAMPLE_EXACT_FRACTION_SQL),
    "sample_per_key": (lifecycle.sample_per_key, lifecycle.SAMPLE_PER_KEY_SQL),
    "assign_weighted_category": (lifecycle.assign_weighted_category, lifecycle.ASSIGN_WEIGHTED_CATEGORY_SQL),
    "derive_order_items": (lifecycle.derive_order_items, lifecycle.DERIVE_ORDER_ITEMS_SQL),
    "derive_shipment_items": (lifecycle.derive_shipment_items, lifecycle.DERIVE_SHIPMENT_ITEMS_SQL),
    "stream_shipment_tracking": (tracking.stream_shipment_tracking, tracking.STREAM_SHIPMENT_TRACKING_SQL),
    "stream_courier_status_counts": (tracking.stream_courier_status_counts,
                                     tracking.STREAM_COURIER_STATUS_COUNTS_SQL),
    "stream_monthly_sales": (tracking.stream_monthly_sales, tracking.STREAM_MONTHLY_SALES_SQL),
    "load_validated_snapshot": (load.load_validated_snapshot, load.LOAD_VALIDATED_SNAPSHOT_SQL),
}


def _root(folder: str) -> str:
    root = f"{data_root()}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    return root


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder):
    root = _root(folder)
    run, sql = SQL_CASES[name]
    assert_same(run(spark, root), duck_views(root), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_derive_payments_follow_order_status(spark, folder):
    root = _root(folder)
    pays = lifecycle.derive_payments(spark, root).toPandas()
    orders = duck_views(root).execute("SELECT id, status, discounted_total, created_at FROM shop_orders").df()
    assert len(pays) == len(orders) and pays["order_id"].is_unique and pays["id"].is_unique
    assert pays["transaction_id"].is_unique
    m = pays.merge(orders, left_on="order_id", right_on="id", suffixes=("", "_o"))
    done = m["status_o"].isin(["paid", "shipped", "delivered"])
    assert (m.loc[done, "status"] == "completed").all()
    assert m.loc[m["status_o"] == "cancelled", "status"].isin(["failed", "refunded"]).all()
    assert (m.loc[~done & (m["status_o"] != "cancelled"), "status"] == "pending").all()
    assert set(m["method"]) <= {"card", "cash", "transfer"}
    hours = (m.loc[done, "paid_at"] - m.loc[done, "created_at"]).dt.total_seconds() / 3600
    assert hours.between(1, 24).all() and (hours == hours.round()).all()
    assert m.loc[~done, "paid_at"].isna().all()
    same = m["amount"].isna() == m["discounted_total"].isna()
    assert same.all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_derive_shipments_one_per_shipped_order(spark, folder):
    root = _root(folder)
    ships = lifecycle.derive_shipments(spark, root).toPandas()
    con = duck_views(root)
    expected = con.execute("SELECT count(*) FROM shop_orders WHERE status IN ('shipped', 'delivered')").fetchone()[0]
    assert len(ships) == expected and ships["order_id"].is_unique and ships["id"].is_unique
    assert ships["tracking_number"].map(lambda s: re.fullmatch(r"TRK-[0-9A-F]{8}", s) is not None).all()
    couriers = set(con.execute("SELECT id FROM couriers").df()["id"])
    warehouses = set(con.execute("SELECT id FROM warehouses").df()["id"])
    assert set(ships["courier_id"]) <= couriers and set(ships["origin_warehouse_id"]) <= warehouses
    created = con.execute("SELECT id, created_at FROM shop_orders").df()
    m = ships.merge(created, left_on="order_id", right_on="id", suffixes=("", "_o"))
    hours = (m["created_at"] - m["created_at_o"]).dt.total_seconds() / 3600
    assert hours.between(2, 48).all() and (hours == hours.round()).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_timeline_steps(spark, folder):
    root = _root(folder)
    events = lifecycle.derive_status_timeline(spark, root).toPandas()
    con = duck_views(root)
    expected = con.execute("""
        SELECT count(*) * 3 + count(*) FILTER (WHERE o.status = 'delivered')
        FROM shipments s LEFT JOIN shop_orders o ON o.id = s.order_id""").fetchone()[0]
    assert len(events) == expected
    names = {0: "pending", 1: "picked_up", 2: "in_transit", 3: "delivered"}
    assert (events["status"] == events["step"].map(names)).all()
    assert events["observation"].isna().all()
    events = events.sort_values(["shipment_id", "step"])
    gaps = events.groupby("shipment_id")["updated_at"].diff().dropna().dt.total_seconds() / 3600
    assert gaps.between(4, 24).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_augment_orders_copies_sold_orders(spark, folder):
    root = _root(folder)
    out = lifecycle.augment_orders(spark, root).toPandas()
    con = duck_views(root)
    n, sold, top = con.execute("""SELECT count(*), count(*) FILTER (WHERE status IN ('paid','shipped','delivered')),
                                  max(id) FROM shop_orders""").fetchone()
    assert len(out) == n + sold and out["id"].is_unique
    copies = out[out["copied_from"].notna()]
    assert len(copies) == sold and (copies["id"] > top).all()
    assert copies["status"].isin(["paid", "shipped", "delivered"]).all()
    orig = out[out["copied_from"].isna()].set_index("id")
    base = orig.loc[copies["copied_from"].astype("int64")]
    stored = base["total"].astype(float).values
    ok = ~base["total"].isna().values & (stored > 1)
    ratio = copies["total"].astype(float).values[ok] / stored[ok]
    assert ((ratio >= 0.8 - 0.01) & (ratio <= 1.2 + 0.01)).all()
    assert (copies["total"].isna().values == base["total"].isna().values).all()
    days = (copies["created_at"].values - base["created_at"].values) / 86_400_000_000_000
    assert ((days >= 0) & (days <= 180)).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_derive_orders_sample_and_totals(spark, folder):
    root = _root(folder)
    orders = lifecycle.derive_orders(spark, root).toPandas()
    con = duck_views(root)
    carts = con.execute("SELECT count(DISTINCT id) FROM cart_feed").fetchone()[0]
    sampled = lifecycle.sample_exact_fraction(spark, root).count()
    assert sampled == int(carts * 0.7)
    assert len(orders) <= sampled and orders["cart_id"].is_unique and orders["id"].is_unique
    addrs = con.execute("SELECT id, user_id FROM addresses").df()
    owned = set(zip(addrs["id"], addrs["user_id"]))
    assert all((a, u) in owned for a, u in zip(orders["delivery_address_id"], orders["user_id"]))
    ratio = orders["discounted_total"].astype(float) / orders["total"].astype(float)
    nz = orders["total"].astype(float) > 1
    assert ratio[nz].between(0.75 - 0.01, 0.95 + 0.01).all()
    assert orders["status"].isin(["pending", "paid", "cancelled", "shipped", "delivered"]).all()
    again = lifecycle.derive_orders(spark, root).toPandas()
    cols = list(orders.columns)
    assert orders.sort_values("cart_id")[cols].reset_index(drop=True).equals(
        again.sort_values("cart_id")[cols].reset_index(drop=True))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_buyers_within_error(spark, folder):
    root = _root(folder)
    got = {r["month"]: (r["order_count"], r["buyers"]) for r in sketches.approx_distinct_buyers_by_month(spark, root).collect()}
    exact = duck_views(root).execute("""
        SELECT strftime(created_at, '%Y-%m') AS month, count(*), count(DISTINCT user_id)
        FROM shop_orders GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for month, orders, buyers in exact:
        assert got[month][0] == orders
        if buyers < 100:
            assert got[month][1] == buyers
        else:
            assert abs(got[month][1] - buyers) <= 0.05 * buyers


def test_sketches_merge_across_batches(spark):
    root = _root("sf0.01")
    orders = spark.read.parquet(f"{root}/shop_orders.parquet")
    early = sketches.monthly_buyer_sketches(orders.where(F.col("id") < 1000))
    late = sketches.monthly_buyer_sketches(orders.where(F.col("id") >= 1000))
    merged = (early.unionByName(late).groupBy("month")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers_sketch")).alias("b")))
    whole = sketches.monthly_buyer_sketches(orders).select(
        "month", F.hll_sketch_estimate("buyers_sketch").alias("b"))
    assert sorted(merged.collect()) == sorted(whole.collect())


EARLIEST_CARTS_SQL = """
WITH c AS (SELECT id, arg_min(products, fetched_at) AS products FROM cart_feed GROUP BY id)
SELECT c.id AS cart_id, CAST(g.i - 1 AS INTEGER) AS position, c.products[g.i].id AS product_id,
       c.products[g.i].quantity AS quantity
FROM c, LATERAL (SELECT unnest(range(1, len(c.products) + 1)) AS i) g
"""

REVIEWS_SQL = """
WITH p AS (SELECT id, arg_min(reviews, fetched_at) AS reviews FROM product_feed GROUP BY id),
r AS (SELECT p.id AS product_id, CAST(g.i - 1 AS INTEGER) AS position, p.reviews[g.i] AS e
      FROM p, LATERAL (SELECT unnest(range(1, coalesce(len(p.reviews), 0) + 1)) AS i) g),
owner AS (SELECT email, max(id) AS uid FROM shop_users WHERE email IS NOT NULL GROUP BY email)
SELECT product_id, position, e.rating AS rating, e.comment AS comment,
       CASE WHEN regexp_full_match(e.date, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}Z')
            THEN try_cast(replace(replace(e.date, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS review_date,
       o.uid IS NOT NULL AS matched, o.uid AS owner
FROM r LEFT JOIN owner o ON o.email = e.reviewerEmail
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_cart_feed_lines(spark, folder):
    root = _root(folder)
    lines = stored.ingest_cart_feed(spark, root)
    assert lines.columns == ["id", "cart_id", "position", "product_id", "quantity"]
    assert lines.select("id").distinct().count() == lines.count()
    assert_same(lines.select("cart_id", "position", "product_id", "quantity"), duck_views(root), EARLIEST_CARTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_product_reviews(spark, folder):
    root = _root(folder)
    got = stored.ingest_product_reviews(spark, root)
    assert got.select("id").distinct().count() == got.count()
    con = duck_views(root)
    real = {r[0] for r in con.execute(
        "SELECT id FROM shop_users WHERE first_name IS DISTINCT FROM 'Unknown'").fetchall()}
    chosen = {(r.product_id, r.position): r.user_id for r in got.collect()}
    want = con.execute(REVIEWS_SQL).fetchall()
    for product_id, position, _, _, _, matched, owner in want:
        user = chosen[(product_id, position)]
        assert user == owner if matched else user in real
    assert_same(got.select("product_id", "position", "rating", "comment", "review_date", "matched"), con,
                REVIEWS_SQL.replace(", o.uid AS owner", ""))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_documents_embed_every_child(spark, folder):
    from cartwheel.operators import documents as D
    from cartwheel.sources.tables import ShopTables

    root = _root(folder)
    docs = D.docs_products(ShopTables(spark, root))
    got = docs.select("source_id", F.size("reviews").alias("r"), F.size("inventory").alias("i"),
                      F.length("_id").alias("n"))
    assert_same(got, duck_views(root), """
        WITH p AS (SELECT id, arg_min(reviews, fetched_at) AS reviews FROM product_feed GROUP BY id),
        inv AS (SELECT product_id, count(*) AS c FROM inventory GROUP BY product_id)
        SELECT p.id AS source_id, CAST(coalesce(len(p.reviews), 0) AS INTEGER) AS r,
               CAST(coalesce(inv.c, 0) AS INTEGER) AS i, 24 AS n
        FROM p LEFT JOIN inv ON inv.product_id = p.id""")
