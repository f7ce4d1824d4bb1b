"""Does the document store hold what the tables hold?  Counts of every part of every collection, beside its source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import feeds
from cartwheel.plans.load import migrate_documents_into
from cartwheel.session import fresh_run_dir
from cartwheel.sources.collections import read_collection
from cartwheel.sources.tables import ShopTables


#: What counts as stored, per collection and embedded part: elements of an array, or embedded structs.
ELEMENTS = "coalesce(sum(greatest(size({0}), 0)), 0)"
STORED_PARTS = {
    "warehouses": {}, "couriers": {},
    "products": {"reviews": ELEMENTS.format("reviews"), "inventory": ELEMENTS.format("inventory")},
    "users": {"addresses": ELEMENTS.format("addresses")},
    "carts": {"items": ELEMENTS.format("items")},
    "orders": {"items": ELEMENTS.format("items"), "payment": "count(payment)", "shipment": "count(shipment)",
               "status_history": ELEMENTS.format("shipment.status_history")},
}


def source_counts(t: ShopTables) -> dict[tuple[str, str], DataFrame]:
    """One count of source rows for each part; feeds count each id once, as first fetched."""
    rows = lambda df: df.agg(F.count(F.lit(1)).alias("source_rows"))
    first = lambda feed, array: (feeds.earliest_records(feed.select("id", "fetched_at", F.size(array).alias("n")))
                                 .agg(F.count(F.lit(1)).alias("document"), F.coalesce(F.sum(F.greatest("n", F.lit(0))), F.lit(0)).alias("elements")))
    products, carts = first(t.product_feed, "reviews"), first(t.cart_feed, "products")
    return {
        ("warehouses", "document"): rows(t.warehouses), ("couriers", "document"): rows(t.couriers),
        ("products", "document"): products.select(F.col("document").alias("source_rows")),
        ("products", "reviews"): products.select(F.col("elements").alias("source_rows")),
        ("products", "inventory"): rows(t.inventory),
        ("users", "document"): rows(t.shop_users), ("users", "addresses"): rows(t.addresses),
        ("carts", "document"): carts.select(F.col("document").alias("source_rows")),
        ("carts", "items"): carts.select(F.col("elements").alias("source_rows")),
        ("orders", "document"): rows(t.shop_orders), ("orders", "items"): rows(t.order_items),
        ("orders", "payment"): rows(t.payments), ("orders", "shipment"): rows(t.shipments),
        ("orders", "status_history"): rows(t.shipment_status),
    }


def stored_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """``collection``, ``part`` and ``stored_rows``, counted in the collections as stored, each read once."""
    counts = []
    for name, parts in STORED_PARTS.items():
        counted = read_collection(spark, store_root, name).agg(F.count(F.lit(1)).alias("document"), *[F.expr(count).alias(part) for part, count in parts.items()])
        each = F.explode(F.array(*[F.struct(F.lit(p).alias("part"), F.col(p).cast("bigint").alias("stored_rows")) for p in ("document", *parts)]))
        counts.append(counted.select(F.lit(name).alias("collection"), each.alias("c")).select("collection", "c.*"))
    return reduce(DataFrame.unionByName, counts)


def audit_documents(t: ShopTables, store_root: str) -> DataFrame:
    """How many rows of each part the document store lacks."""
    source = reduce(DataFrame.unionByName, [count.select(F.lit(c).alias("collection"), F.lit(p).alias("part"), "source_rows")
                                            for (c, p), count in source_counts(t).items()])
    return source.join(stored_counts(t.spark, store_root), ["collection", "part"]).select(
        "collection", "part", "source_rows", "stored_rows", (F.col("source_rows") - F.col("stored_rows")).alias("missing_rows"))


def audit_document_store(spark: SparkSession, root: str) -> DataFrame:
    """Migrate the tables into an empty document store and report what the migration left behind."""
    store_root = fresh_run_dir(spark, "audited-documents")
    migrate_documents_into(spark, root, store_root)
    return audit_documents(ShopTables(spark, root), store_root)
