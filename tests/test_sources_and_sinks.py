"""Readers and writers: JSON envelopes, JDBC split sizing, snapshots, merges and the table catalog."""

from __future__ import annotations

import json
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartwheel.sinks import merge
from cartwheel.sinks.catalog import create_table_catalog
from cartwheel.sinks.snapshots import SnapshotStore
from cartwheel.sources.envelopes import parse_envelopes, read_envelope, read_raw_users
from cartwheel.sources.relational_db import partitions_for

from tests.compare import rows_of


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cartwheel-test-", dir="/tmp")


def test_read_envelope_declared_schema(spark, scratch):
    # Made-up API responses: one file with two users and an unknown key, one with an empty array.
    with open(os.path.join(scratch, "a.json"), "w") as f:
        json.dump({"users": [{"id": 1, "firstName": "Ana", "lastName": "Pop", "email": "a@x.ro", "age": 3},
                             {"id": 2, "firstName": "Ion", "lastName": None}], "total": 2}, f, indent=2)
    with open(os.path.join(scratch, "b.json"), "w") as f:
        json.dump({"users": [], "total": 0}, f, indent=2)
    users = read_raw_users(spark, scratch)
    assert users.columns == ["id", "firstName", "lastName", "email"]
    assert sorted(users.collect()) == [(1, "Ana", "Pop", "a@x.ro"), (2, "Ion", None, None)]


def test_parse_envelopes_from_bodies(spark):
    # Made-up response bodies, one of them not JSON at all.
    bodies = spark.createDataFrame([('{"carts": [{"id": 5, "userId": 9}]}',), ("not json",)], "body string")
    carts = parse_envelopes(bodies, "body", "carts", "id bigint, userId bigint")
    assert carts.collect() == [(5, 9)]


def test_envelope_line_mode(spark, scratch):
    path = os.path.join(scratch, "lines.json")
    with open(path, "w") as f:
        f.write(json.dumps({"products": [{"id": 1, "title": "t"}]}) + "\n")
        f.write(json.dumps({"products": [{"id": 2}]}) + "\n")
    got = read_envelope(spark, path, "products", "id bigint, title string", multi_line=False)
    assert sorted(got.collect()) == [(1, "t"), (2, None)]


def test_partitions_for():
    assert partitions_for(0) == 1
    assert partitions_for(5_000_000, 2_000_000) == 3
    assert partitions_for(10**13) == 4096


def test_snapshot_store_publishes_whole_versions(spark, scratch):
    store = SnapshotStore(spark, scratch)
    assert store.current() is None
    v1 = store.new_version()
    store.write(v1, "t", spark.range(3))
    assert store.current() is None
    store.publish(v1)
    v2 = store.new_version()
    store.write(v2, "t", spark.range(5))
    assert store.current() == v1 and store.read("t").count() == 3
    store.publish(v2)
    assert store.read("t").count() == 5 and store.read("t", v1).count() == 3


def test_upsert_documents_laws(spark):
    stored = spark.createDataFrame([("a1", 1, "pending", 5), ("a2", 2, "pending", 6)],
                                   "_id string, source_id bigint, status string, total int")
    batch = spark.createDataFrame([(2, "paid", None), (3, "shipped", 7)], "source_id bigint, status string, total int")
    once = merge.upsert_documents(stored, batch, "orders")
    got = {r.source_id: r for r in once.collect()}
    assert got[1] == ("a1", 1, "pending", 5)
    assert got[2] == ("a2", 2, "paid", None)
    assert got[3]._id is not None and len(got[3]._id) == 24 and got[3].status == "shipped"
    twice = merge.upsert_documents(once, batch, "orders")
    assert rows_of(twice) == rows_of(once)


def test_insert_if_absent_first_batch_row_wins(spark):
    stored = spark.createDataFrame([(1, "kept")], "id bigint, v string")
    batch = spark.createDataFrame([(2, "first", 0), (2, "second", 1), (1, "ignored", 2)], "id bigint, v string, pos int")
    out = merge.insert_if_absent(stored, batch.select("id", "v", "pos"), "id", F.col("pos")).select("id", "v")
    assert sorted(out.collect()) == [(1, "kept"), (2, "first")]


def test_column_defaults_fill_only_omitted(spark):
    import datetime as dt

    batch = spark.createDataFrame([(1, 2, 3, 4, None)], "id bigint, product_id bigint, warehouse_id bigint, "
                                                         "stock_level int, reserved_quantity int")
    out = merge.apply_column_defaults(batch, "inventory", dt.datetime(2026, 1, 1)).collect()
    assert out == [(1, 2, 3, 4, None, 10)]


def test_catalog_declares_each_table_once(spark, scratch):
    first = create_table_catalog(spark, "shop_test_catalog", scratch)
    again = create_table_catalog(spark, "shop_test_catalog", scratch)
    assert len(first) == 16 and again == []
    spark.sql("INSERT INTO shop_test_catalog.inventory (id, product_id, warehouse_id, stock_level) VALUES (1, 2, 3, 4)")
    row = spark.table("shop_test_catalog.inventory").first()
    assert (row.reserved_quantity, row.min_stock_level) == (0, 10)
    assert spark.table("shop_test_catalog.users").schema["created_at"].dataType.simpleString() == "timestamp_ntz"


def test_unfinished_attempt_is_ignored(spark, scratch):
    store = SnapshotStore(spark, scratch)
    v = store.new_version()
    # A stopped write: an attempt folder without the success marker.
    os.makedirs(os.path.join(scratch, "versions", v, "t", "attempt-000000000000"))
    assert not store.has_table(v, "t")
    store.write(v, "t", spark.range(4))
    assert store.has_table(v, "t") and store.read("t", v).count() == 4


def test_load_waves_put_parents_first():
    from cartwheel import schemas
    from cartwheel.sinks.snapshots import load_waves

    waves = load_waves(schemas.LOAD_ORDER, schemas.LOADED_FOREIGN_KEYS)
    level = {name: i for i, wave in enumerate(waves) for name in wave}
    assert sorted(level) == sorted(schemas.LOAD_ORDER)
    for child, _, parent, _ in schemas.LOADED_FOREIGN_KEYS:
        assert level[parent] < level[child]


def test_migration_resumes_after_a_stop(spark, scratch):
    from cartwheel.plans import load
    from cartwheel.sources.tables import ShopTables
    from tests.conftest import data_root

    root = f"{data_root()}/sf0.001"
    store = SnapshotStore(spark, scratch)
    # A run that stopped after writing two of the six collections.
    pending = store.new_version()
    store.mark_pending(pending)
    built = load.build_collections(ShopTables(spark, root))
    store.write(pending, "warehouses", built["warehouses"])
    store.write(pending, "users", built["users"])
    first_users = store.table_path(pending, "users")
    assert store.current() is None and store.pending() == pending
    version = load.migrate_documents_into(spark, root, scratch)
    assert version == pending and store.current() == pending and store.pending() is None
    assert store.table_path(pending, "users") == first_users
    for name in load.COLLECTIONS:
        assert store.read(name).count() == built[name].count()
    from cartwheel import schemas
    from cartwheel.sources.collections import read_collection

    orders = read_collection(spark, scratch, "orders")
    assert orders.schema == schemas.collection_schema("orders")
    assert orders.count() == built["orders"].count()
    again = load.migrate_documents_into(spark, root, scratch)
    assert again != pending
    assert rows_of(store.read("orders")) == rows_of(store.read("orders", pending))


def test_responses_become_feed_tables(spark, scratch):
    """The records are made up for this test."""
    from cartwheel.plans.pulls import ingest_responses

    files = [("2026-01-03T00:00:00.000001", [{"id": 1, "title": " Căni \n\"two\" ", "price": 10.1, "reviews": [], "brand": "x"}]),
             ("2026-01-03T00:00:00.000001", [{"id": 2}, {"id": 2}]), ("2026-01-04", [])]
    os.makedirs(f"{scratch}/products")
    for i, (at, records) in enumerate(files):
        with open(f"{scratch}/products/{i}.json", "w", encoding="utf-8") as out:
            json.dump({"total": 3, "products": records, "fetched_at": at}, out, ensure_ascii=i % 2 == 0, indent=i)
    stored = ingest_responses(spark, {"product_feed": f"{scratch}/products"}, f"{scratch}/store").read("product_feed")
    rows = sorted((r["id"], r["title"], str(r["price"]), r["reviews"], r["fetched_at"].microsecond) for r in stored.collect())
    assert rows == [(1, " Căni \n\"two\" ", "10.10", [], 1), (2, None, "None", None, 1), (2, None, "None", None, 1)]
    with open(f"{scratch}/products/cut.json", "w", encoding="utf-8") as out:
        out.write('{"products": [{"id": 3')
    with pytest.raises(Exception, match="(?i)malformed"):
        ingest_responses(spark, {"product_feed": f"{scratch}/products"}, f"{scratch}/store")


def test_batch_order_decides_which_row_is_added(spark, scratch):
    from cartwheel.sources.tables import file_order

    for i, rows in enumerate([[(1, "first")], [(1, "second" * 900), (2, "a"), (2, "b")]]):  # the later file is larger, so Spark reads it first
        spark.createDataFrame(rows, "id bigint, v string").coalesce(1).write.parquet(f"{scratch}/batch/part={i}")
    batch = spark.read.schema("id bigint, v string").parquet(f"{scratch}/batch/part=*").where("id > 0")
    assert sorted(map(tuple, merge.insert_if_absent(None, batch, "id", file_order()).collect())) == [(1, "first"), (2, "a")]


def test_migration_keeps_every_stored_document(spark, scratch):
    from cartwheel.plans import load, stored
    from cartwheel.sources.collections import read_collection
    from cartwheel.sources.tables import ShopTables
    from tests.conftest import data_root

    large, small = f"{data_root()}/sf0.01", f"{data_root()}/sf0.001"
    load.migrate_documents_into(spark, large, scratch)
    before = {name: {r["source_id"] for r in read_collection(spark, scratch, name).select("source_id").collect()} for name in load.COLLECTIONS}
    stored.warehouse_documents(spark, small, scratch)  # the newest version now holds one collection
    assert read_collection(spark, scratch, "users").count() == len(before["users"])
    load.migrate_documents_into(spark, small, scratch)
    brought = load.build_collections(ShopTables(spark, small))
    for name in load.COLLECTIONS:
        after = {r["source_id"] for r in read_collection(spark, scratch, name).select("source_id").collect()}
        assert after == before[name] | {r["source_id"] for r in brought[name].select("source_id").collect()}


def test_loads_check_references_to_stored_tables(spark, scratch):
    from cartwheel import schemas
    from cartwheel.plans import load

    products = spark.createDataFrame([(1, "Lamp", None)], schemas.loaded_schema("products"))
    review = lambda product: {"reviews": spark.createDataFrame([(product, product, None, 5, None, None)], schemas.loaded_schema("reviews"))}
    publish = lambda tables: load.publish_validated(spark, tables, scratch, load.loaded_report, edges=schemas.LOADED_FOREIGN_KEYS)
    publish({"products": products})
    publish(review(1))
    with pytest.raises(load.LoadRejected):
        publish(review(2))
    assert sorted(r["id"] for r in SnapshotStore(spark, scratch).read("reviews").collect()) == [1]


def test_published_tables_show_in_the_catalog(spark, scratch):
    from hashlib import md5

    from cartwheel.plans import load
    from tests.conftest import data_root

    load.ingest_shop_data_into(spark, f"{data_root()}/sf0.001", scratch, strict=False)
    namespace = "shop_" + md5(scratch.encode()).hexdigest()[:12]
    published = SnapshotStore(spark, scratch).read("orders")
    assert len(spark.catalog.listTables(namespace)) == 16
    assert spark.table(f"{namespace}.orders").count() == (published.count() if published is not None else 0)


def test_stored_document_ids_take_little_more_than_their_bits(spark, tmp_path):
    from cartwheel.functions.draws import document_id

    store = SnapshotStore(spark, str(tmp_path / "store"))
    path = store.write(store.new_version(), "orders", spark.range(0, 50_000, 1, 1).select(document_id("orders", F.col("id")).alias("_id")))
    assert sum(f.stat().st_size for f in Path(path).glob("*.parquet")) < 50_000 * 16
    assert spark.read.parquet(path).distinct().count() == 50_000
