"""Successive pulls of the shop's API: landed responses into feed tables, and cart pulls onto the stored carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.functions.ordinal import number_rows
from cartwheel.session import fresh_run_dir, written
from cartwheel.sinks.snapshots import SnapshotStore
from cartwheel.sources.envelopes import read_pulls
from cartwheel.sources.tables import ShopTables


def append_cart_pull(store: SnapshotStore, pull: DataFrame) -> None:
    """Add one pull of the cart feed to the stored carts and cart lines; nothing stored is written again.

    Every line is added under a new id above all stored ones, also when its
    cart was sent before.  The carts table gets only the carts it lacks.  Both
    parts are published together.
    """
    carts = written(pull.dropDuplicates(["id"]), "cart-pull")
    lines = carts.select("fetched_at", F.col("id").alias("cart_id"), F.posexplode("products").alias("position", "line"))
    stored, lines_stored = store.read_all("carts"), store.read_all("cart_items")
    last = lines_stored.agg(F.coalesce(F.max("id"), F.lit(0))).scalar() if lines_stored else 0
    headers = carts.select("id", F.col("userId").alias("user_id"), "fetched_at")
    version = store.new_version()
    store.write_all(version, {
        "carts": headers.join(stored.select("id"), "id", "left_anti") if stored else headers,
        "cart_items": number_rows(lines, "id", last).select(
            "id", "fetched_at", "cart_id", F.col("position").cast("int").alias("position"),
            F.col("line.id").alias("product_id"), F.col("line.quantity").alias("quantity"))})
    store.publish(version)


def append_cart_pulls(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the pulls of the cart feed oldest first, each onto what the earlier ones left; return all stored lines."""
    feed = ShopTables(spark, root).cart_feed
    store = SnapshotStore(spark, store_root or fresh_run_dir(spark, "cart-pulls"))
    pulls = feed.select("fetched_at").distinct().orderBy("fetched_at")
    for pull in pulls.toLocalIterator():
        append_cart_pull(store, feed.where(F.col("fetched_at") == F.lit(pull["fetched_at"]).cast("timestamp_ntz")))
    stored = store.read_all("cart_items")
    return stored if stored is not None else spark.createDataFrame(
        [], "id bigint, fetched_at timestamp_ntz, cart_id bigint, position int, product_id bigint, quantity int")


#: Landed table and the key of its records in a response.
RESPONSES = {"product_feed": "products", "cart_feed": "carts"}


def ingest_responses(spark: SparkSession, folders: dict[str, str], store_root: str | None = None) -> SnapshotStore:
    """Write the records of all landed API responses as feed tables; ``folders`` names each table's response files."""
    store = SnapshotStore(spark, store_root or fresh_run_dir(spark, "responses"))
    version = store.new_version()
    tables = {}
    for name, folder in folders.items():
        schema = schemas.source_schema(name)
        record = T.StructType([f for f in schema if f.name != "fetched_at"])
        tables[name] = read_pulls(spark, folder, RESPONSES[name], record).select(*schema.fieldNames())
    store.write_all(version, tables)
    store.publish(version)
    return store


APPEND_CART_PULLS_SQL = """
WITH c AS (SELECT fetched_at, id, any_value(products) AS products FROM cart_feed GROUP BY fetched_at, id)
SELECT fetched_at, id AS cart_id, CAST(i - 1 AS INTEGER) AS position, products[i].id AS product_id, products[i].quantity AS quantity
FROM c, LATERAL (SELECT unnest(range(1, len(products) + 1)) AS i)
"""
