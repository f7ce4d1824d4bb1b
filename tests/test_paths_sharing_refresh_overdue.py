"""Order paths, the shared copy, refreshed documents and overdue shipments: SQL over whole tables, and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import re

import pytest
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators.documents import docs_carts, docs_orders
from cartwheel.plans import order_paths, sharing
from cartwheel.sinks.revisions import read_refreshed, refresh_collection
from cartwheel.sinks.snapshots import SnapshotStore
from cartwheel.sources.tables import ShopTables
from cartwheel.streaming import overdue
from tests.compare import assert_same, rows_of
from tests.conftest import data_root, duck_views


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, folder):
    root = f"{data_root()}/{folder}"
    assert_same(order_paths.order_paths(spark, root), duck_views(root), order_paths.ORDER_PATHS_SQL)
    assert_same(overdue.stream_overdue_shipments(spark, root), duck_views(root), overdue.STREAM_OVERDUE_SHIPMENTS_SQL)
    shared = sharing.share_shop_data(spark, root)
    assert_same(shared.drop("email_alias"), duck_views(root), sharing.REVIEWS_BY_ADDRESS_SQL)


def test_aliases_are_keyed_hashes(spark):
    texts = ["a@example.com", "A@example.com", " a@example.com", "", "ș@example.com", None]  # made-up addresses
    secret = b"made up for this test"
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", sharing.keyed_alias(F.col("t"), secret)).collect()
    assert [r[1] for r in rows] == [t if t is None else hmac.new(secret, t.encode(), hashlib.sha256).hexdigest() for t in texts]


def test_shared_copy_names_nobody(spark, sf001, tmp_path):
    sharing.share_shop_data(spark, sf001, str(tmp_path / "copy"))
    store = SnapshotStore(spark, str(tmp_path / "copy"))
    given = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("shop_users", "addresses", "product_feed")}
    assert store.read("shop_users").columns == ["id", "email", "created_at"]
    assert store.read("addresses").columns == ["id", "user_id", "city", "country"]
    assert all(store.read(n).count() == df.count() for n, df in given.items())
    assert store.read("shop_users").where("email like '%@%'").isEmpty()
    plain = lambda df: df.select("id", "title", "price", "reviews.rating", "reviews.comment", "reviews.date")
    assert rows_of(plain(store.read("product_feed"))) == rows_of(plain(given["product_feed"]))


def test_refresh_writes_only_what_differs(spark, tmp_path):
    schema = "source_id bigint, name string, parts array<struct<n:int>>"
    docs = lambda *rows: spark.createDataFrame(rows, schema)
    store = SnapshotStore(spark, str(tmp_path / "store"))
    first = docs((1, "a", [(1,)]), (2, None, None), (3, "c", []), (4, "gone", [(None,)]))
    assert {r["change"] for r in refresh_collection(store, "d", first).collect()} == {"new"}
    second = docs((1, "a", [(1,)]), (2, "b", None), (3, "c", [(None,)]), (5, "e", None))
    written = refresh_collection(store, "d", second)
    assert sorted((r["source_id"], r["change"]) for r in written.collect()) == [(2, "changed"), (3, "changed"), (5, "new")]
    assert rows_of(read_refreshed(store, "d")) == rows_of(second.unionByName(first.where("source_id = 4")))
    store.write(store.new_version(), "d", written)  # a refresh that stopped before it was published
    assert refresh_collection(store, "d", second).isEmpty()
    assert refresh_collection(store, "d", first).count() == 2
    assert rows_of(read_refreshed(store, "d").where("source_id < 5")) == rows_of(first)


def test_order_documents_are_merged_where_they_are(spark, sf001):
    """A merge by key must not shuffle whole documents again."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = docs_orders(ShopTables(spark, sf001), checked=True)
        moves = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        assert moves(docs.groupBy("source_id").agg(F.first(F.struct("*")))) == moves(docs)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cart_documents_read_only_what_they_keep(spark, sf001):
    """Titles and prices come from the catalogue, so those of the cart lines are neither read nor shuffled."""
    plan = docs_carts(ShopTables(spark, sf001), dt.datetime(2026, 1, 5))._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"ReadSchema: (struct<.*products:.*>)", plan)
    assert scans == ["struct<fetched_at:timestamp_ntz,id:bigint,products:array<struct<id:bigint,quantity:int>>>"]


def at(hours: float) -> dt.datetime:
    return dt.datetime(2025, 3, 1) + dt.timedelta(hours=hours)


#: Made-up tracking events (id, shipment, status, hour) in five arrivals, and which shipments are overdue after each.
ARRIVALS = [
    ([(1, 10, "picked_up", 0), (2, 20, "picked_up", 5), (3, 30, "picked_up", 1), (4, 40, "delivered", 3)], set()),
    ([(5, 30, "delivered", 20), (6, 99, "pending", 50)], {10}),  # another shipment's event moves time on
    ([(1, 10, "picked_up", 0), (7, 10, "delivered", 48), (8, 99, "in_transit", 54)], {20}),  # a late delivery event clears 10
    ([(9, 50, "picked_up", 60), (10, 50, "delivered", 70), (11, 20, "delivered", 80)], {20}),
    ([(12, 50, "picked_up", 21), (13, 99, "rejected", 200), (14, 40, "picked_up", 4)], {20, 50}),  # an earlier pick-up of 50 arrives late
]


def test_overdue_reports_follow_the_streams_time(spark, tmp_path):
    log, given = str(tmp_path / "log"), []
    for n, (events, expected) in enumerate(ARRIVALS):
        rows = [(i, s, status, None, at(h), None) for i, s, status, h in events]
        spark.createDataFrame(rows, schemas.source_schema("shipment_status")).coalesce(1).write.parquet(f"{tmp_path}/in/shipment_status-{n}.parquet")
        overdue.report_overdue(spark, f"{tmp_path}/in", log, str(tmp_path / "progress"))
        given += events
        found = {r["shipment_id"]: r for r in overdue.read_overdue(spark, log).collect()}
        assert found.keys() == expected, n
    assert found[20]["delivered_at"] == at(80) and found[50]["due_at"] == at(21 + 48)
    reports = spark.read.parquet(f"{log}/reports")
    assert reports.where("shipment_id = 20").count() == 2  # when it fell due, and when it was delivered after all
    before = rows_of(overdue.read_overdue(spark, log))
    overdue.report_overdue(spark, f"{tmp_path}/in", log, str(tmp_path / "progress"))
    assert rows_of(overdue.read_overdue(spark, log)) == before


def test_a_batch_that_runs_twice_reports_the_same(spark, tmp_path):
    sink = overdue.OverdueReport(str(tmp_path))
    batches = [overdue.delivery_state(spark.createDataFrame([(s, k, at(h)) for s, k, h in rows], "shipment_id bigint, status string, updated_at timestamp_ntz"))
               for rows in ([(1, "picked_up", 0), (2, "picked_up", 40)], [(3, "picked_up", 49)], [(3, "picked_up", 49), (4, "pending", 90)])]
    for n, batch in enumerate(batches):
        sink(batch, n)
        once = rows_of(overdue.read_overdue(spark, str(tmp_path)))
        sink(batch, n)
        assert rows_of(overdue.read_overdue(spark, str(tmp_path))) == once
    assert {r[0] for r in once} == {1, 2}


def test_a_batch_adds_one_file_per_day(spark, tmp_path):
    events = spark.createDataFrame([(n, "picked_up", at(n % 120)) for n in range(600)], "shipment_id bigint, status string, updated_at timestamp_ntz")
    overdue.OverdueReport(str(tmp_path))(overdue.delivery_state(events).repartition(8), 0)
    days = list((tmp_path / "waiting").glob("batch_id=0/*/due_day=*"))
    assert len(days) == 5 and all(len(list(day.glob("*.parquet"))) == 1 for day in days)
