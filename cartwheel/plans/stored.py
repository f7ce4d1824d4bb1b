"""Jobs that bring one feed or one document collection into a store.

Each job merges its rows into the store at ``store_root`` (a new one when
none is given) and returns the rows it brought.  Feed jobs validate first:
if any row breaks a constraint, nothing is published, and with ``strict``
the job fails after writing the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators import documents as D
from cartwheel.operators import normalize
from cartwheel.plans import ingest
from cartwheel.plans.document_questions import monthly_sales_from
from cartwheel.plans.load import AS_OF, loaded_report, loaded_tables, publish_validated
from cartwheel.session import fresh_run_dir, written
from cartwheel.sinks.merge import merge_into_store, upsert_documents
from cartwheel.sinks.snapshots import SnapshotStore
from cartwheel.sources.tables import ShopTables


# Feeds -> tables -------------------------------------------------------------------------

def _publish(spark: SparkSession, tables: dict[str, DataFrame], store_root: str | None, strict: bool) -> None:
    publish_validated(spark, tables, store_root or fresh_run_dir(spark, "feeds"), loaded_report, strict,
                      schemas.LOADED_FOREIGN_KEYS)


def _last_id(spark: SparkSession, store_root: str | None, table: str) -> int | Column:
    """The largest id the stored table holds, so that appended rows are numbered after it."""
    stored = SnapshotStore(spark, store_root).read(table) if store_root else None
    return 0 if stored is None else stored.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()


def ingest_product_feed(spark: SparkSession, root: str, store_root: str | None = None, strict: bool = False) -> DataFrame:
    """Merge the product feed into the products table; stored products stay as they are."""
    rows = written(ingest.product_candidates(ShopTables(spark, root).product_feed), "product-rows")
    _publish(spark, {"products": rows}, store_root, strict)
    return rows


def ingest_product_reviews(spark: SparkSession, root: str, store_root: str | None = None, strict: bool = False) -> DataFrame:
    """Append the reviews nested in the product feed; a second run appends them again."""
    rows = ingest.review_candidates(ShopTables(spark, root), stored_max_id=_last_id(spark, store_root, "reviews"))
    _publish(spark, {"reviews": rows.select("id", "product_id", "user_id", "rating", "comment", F.col("review_date").alias("date"))},
             store_root, strict)
    return rows


def ingest_cart_feed(spark: SparkSession, root: str, store_root: str | None = None, strict: bool = False) -> DataFrame:
    """Load the users and products that carts name, then the carts, then append their lines, which are returned."""
    t = ShopTables(spark, root)
    lines = ingest.cart_line_candidates(t.cart_feed, _last_id(spark, store_root, "cart_items"))
    _publish(spark, loaded_tables(t, ["users", "products", "carts"]) | {"cart_items": lines.drop("position")}, store_root, strict)
    return lines


def infer_placeholder_users(spark: SparkSession, root: str, store_root: str | None = None, strict: bool = False) -> DataFrame:
    """Add a placeholder to the users table for every cart owner it does not know."""
    t = ShopTables(spark, root)
    rows = written(normalize.placeholder_users(t.cart_feed, t.shop_users, AS_OF), "placeholder-users")
    _publish(spark, {"users": rows}, store_root, strict)
    return rows


def backfill_products(spark: SparkSession, root: str, store_root: str | None = None, strict: bool = False) -> DataFrame:
    """Add the products that appear only in cart lines, as their first line has them."""
    t = ShopTables(spark, root)
    rows = written(normalize.backfill_products(t.product_feed, t.cart_feed), "backfilled-products")
    _publish(spark, {"products": rows}, store_root, strict)
    return rows


# Tables -> document collections --------------------------------------------------------------

def _upsert(spark: SparkSession, name: str, batch: DataFrame, store_root: str | None) -> DataFrame:
    """Upsert documents into their collection by ``source_id``; the whole collection, read back."""
    store = SnapshotStore(spark, store_root or fresh_run_dir(spark, "documents"))
    return merge_into_store(store, name, lambda stored: upsert_documents(stored, batch, name))


def warehouse_documents(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return _upsert(spark, "warehouses", D.docs_warehouses(ShopTables(spark, root).warehouses), store_root)


def courier_documents(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return _upsert(spark, "couriers", D.docs_couriers(ShopTables(spark, root).couriers), store_root)


def product_documents(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return _upsert(spark, "products", D.docs_products(ShopTables(spark, root)), store_root)


def user_documents(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    t = ShopTables(spark, root)
    return _upsert(spark, "users", D.docs_users(t.shop_users, t.addresses), store_root)


def cart_documents(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return _upsert(spark, "carts", D.docs_carts(ShopTables(spark, root), AS_OF), store_root)


def order_documents(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Orders with their address, items, payment, and shipment with its tracking history."""
    return _upsert(spark, "orders", D.docs_orders(ShopTables(spark, root), checked=True), store_root)


def stored_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales asked of the stored order documents instead of the tables."""
    return monthly_sales_from(order_documents(spark, root))
