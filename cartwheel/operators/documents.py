"""The six document collections, denormalised from the loaded tables.

Every document carries ``_id`` (a stable 24-hex id computed from collection
and source key) and ``source_id`` (the table key).  References between
collections are document ids computed the same way, so no collection waits
for another to be written and a rerun reproduces every id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.draws import document_id
from cartwheel.operators import feeds
from cartwheel.operators.nesting import drop_dangling, embed_first, embed_many, remap_keys
from cartwheel.operators.normalize import resolve_reviewers
from cartwheel.sources.tables import ShopTables


def _ids(collection: str) -> list:
    return [document_id(collection, F.col("id")).alias("_id"), F.col("id").alias("source_id")]


def docs_warehouses(warehouses: DataFrame) -> DataFrame:
    """A flat copy of each warehouse."""
    return warehouses.select(*_ids("warehouses"), "name", "city", "address")


def docs_couriers(couriers: DataFrame) -> DataFrame:
    """Couriers with their company embedded; a courier without a company is left out."""
    return (couriers.where(F.col("company").isNotNull())
            .select(*_ids("couriers"), "full_name", "phone", "vehicle_type",
                    F.struct(F.col("company.name").alias("name"),
                             F.col("company.contact_email").alias("contact_email")).alias("company")))


def review_rows(t: ShopTables, seed: int = 42) -> DataFrame:
    """Review elements of the catalogue with their resolved reviewer (user_id, matched)."""
    return resolve_reviewers(feeds.review_elements(feeds.catalogue(t.product_feed)), t.shop_users, seed)


def docs_products(t: ShopTables, seed: int = 42, ratings_only: bool = False) -> DataFrame:
    """Products (first pull) embedding their reviews in array order and stock per warehouse.

    With ``ratings_only`` a review is its rating: no text is read and no reviewer looked up.
    """
    if ratings_only:
        rated = feeds.rated_catalogue(t.product_feed).withColumn("reviews", F.coalesce("reviews", F.array()))
        return _with_stock(rated.select(*_ids("products"), "title", "price", "id", "reviews"), t)
    cat = feeds.catalogue(t.product_feed, ["title", "price"]).select(*_ids("products"), "title", "price", "id")
    reviews = review_rows(t, seed)
    with_reviews = embed_many(
        cat, "id", reviews, "product_id", "reviews", [F.col("position")],
        [F.col("user_id").alias("user_source_id"), "rating", "comment", F.col("review_date").alias("date")])
    return _with_stock(with_reviews, t)


def _with_stock(products: DataFrame, t: ShopTables) -> DataFrame:
    stock = remap_keys(t.inventory, "warehouse_id", "warehouses", t.warehouses)
    out = embed_many(
        products, "id", stock, "product_id", "inventory", [F.col("id")],
        ["warehouse_id", "stock_level", "reserved_quantity", "min_stock_level"])
    return out.select("_id", "source_id", "title", "price", "reviews", "inventory")


def docs_users(users: DataFrame, addresses: DataFrame) -> DataFrame:
    """Users embedding their addresses, ordered by address id, without address ids."""
    base = users.select(*_ids("users"), "first_name", "last_name", "email", "password_hash", "created_at", "id")
    out = embed_many(base, "id", addresses, "user_id", "addresses", [F.col("id")],
                     ["street", "city", "postal_code", "country"])
    return out.drop("id")


def docs_carts(t: ShopTables, as_of: dt.datetime) -> DataFrame:
    """Carts (first pull) embedding the lines of known products with the catalogue's title and price.

    Headers and lines are picked apart, each with only the fields it needs,
    and travel with their short table keys, which become document ids at the end.
    Lines meet their header before they are gathered: they travel as plain rows,
    which are smaller than arrays of one line each.
    """
    base = drop_dangling(feeds.carts(t.cart_feed.select("id", "fetched_at", "userId"), ["userId"]), "userId", t.shop_users)
    cat = feeds.catalogue(t.product_feed, ["title", "price"]).withColumnRenamed("id", "product_id")
    lines = feeds.cart_quantities(t.cart_feed).join(cat, "product_id")
    line = F.when(F.col("cart_id").isNotNull(), F.struct("position", "product_id", "title", "price", "quantity"))
    out = (base.select("id", "userId").join(lines, F.col("id") == F.col("cart_id"), "left")
           .groupBy("id", "userId").agg(F.sort_array(F.collect_list(line)).alias("items")))
    item = lambda x: F.struct(document_id("products", x["product_id"]).alias("product_id"), x["title"].alias("title"),
                              x["price"].alias("price"), x["quantity"].alias("quantity"))
    return out.select(*_ids("carts"), document_id("users", F.col("userId")).alias("user_id"),
                      F.lit(as_of).cast("timestamp_ntz").alias("updated_at"), F.transform("items", item).alias("items"))


ADDRESS_FIELDS = ["street", "city", "postal_code", "country"]


def order_lines(t: ShopTables, items: bool = True, shipped: bool = True) -> DataFrame:
    """Per order, from one pass over its lines: ``items`` as its document embeds them, and ``shipped`` as its shipment does.

    Lines of unknown products are no items, but they are shipped; a shipped
    line refers to its item by place (``order_item_index``), else by null.
    """
    known = feeds.catalogue(t.product_feed, ["title"]).select(F.col("id").alias("product_id"), "title", F.lit(1).alias("known"))
    lines = t.order_items.where(F.col("order_id").isNotNull()).join(known, "product_id", "left")
    carried = ["id", "quantity"] + (["known", "product_id", "title", "price"] if items else [])
    if shipped:
        so_far = Window.partitionBy("order_id").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        lines = lines.withColumn("place", F.when(F.col("known").isNotNull(), F.count("known").over(so_far) - 1).cast("int"))
        places = F.when(F.col("id").isNotNull(), F.collect_list("place").over(Window.partitionBy("order_id", "id")))
        lines = lines.withColumn("places", F.when(F.size(places) > 0, places).otherwise(F.array(F.lit(None).cast("int"))))
        carried.append("places")
    item = lambda x: F.struct(document_id("products", x["product_id"]).alias("product_id"), x["title"].alias("title"),
                              x["quantity"].alias("quantity"), x["price"].alias("price"))
    shipped_line = lambda x: F.transform(x["places"], lambda place: F.struct(
        x["id"].alias("k"), F.struct(place.alias("order_item_index"), x["quantity"].alias("quantity")).alias("v")))
    by_id = lambda pairs: F.transform(F.sort_array(pairs), lambda e: e["v"])
    parts = []
    if items:
        sold = F.filter("lines", lambda x: x["known"].isNotNull())
        parts.append(by_id(F.transform(sold, lambda x: F.struct(x["id"].alias("k"), item(x).alias("v")))).alias("items"))
    if shipped:
        parts.append(by_id(F.flatten(F.transform("lines", shipped_line))).alias("shipped"))
    return lines.groupBy("order_id").agg(F.collect_list(F.struct(*carried)).alias("lines")).select("order_id", *parts)


def docs_orders(t: ShopTables, items: bool = True, payment: bool = True, shipment: bool = True,
                history: bool = True, address: bool = True, checked: bool = False) -> DataFrame:
    """Orders embedding address, items at purchase price, first payment and first shipment.

    The flags leave out parts a caller does not read, so a question asked of
    the documents assembles only the arrays it needs.  An order keeps its
    lowest-id payment and lowest-id shipment (with that shipment's lines and
    its full, time-ordered tracking history).  With ``checked``, references
    to documents that do not exist are null, at the cost of a join each;
    questions that join the referenced documents anyway need no check.

    Rows travel with their short table keys, which become document ids at the
    end.  The parts are joined on ``source_id``, so the documents come out
    partitioned by it and a merge by that key moves none of them again.
    """
    def referring(df: DataFrame, column: str, documents: DataFrame) -> DataFrame:
        return drop_dangling(df, column, documents) if checked else df

    def attach(df: DataFrame, part: DataFrame) -> DataFrame:
        return df.join(part, df["source_id"] == part["order_id"], "left").drop("order_id")

    def or_empty(name: str, part: DataFrame) -> Column:
        return F.coalesce(F.col(name), F.array().cast(part.schema[name].dataType))

    base = referring(referring(t.shop_orders, "user_id", t.shop_users), "cart_id", t.cart_feed)
    base = base.select(F.col("id").alias("source_id"), "user_id", "cart_id", "delivery_address_id", "total", "discounted_total",
                       "status", "created_at")
    cols = [document_id("orders", F.col("source_id")).alias("_id"), "source_id", document_id("users", F.col("user_id")).alias("user_id"),
            document_id("carts", F.col("cart_id")).alias("cart_id")]
    if address:
        addr = t.addresses.select(F.col("id").alias("_addr_id"), *ADDRESS_FIELDS)
        base = base.join(addr, base["delivery_address_id"] == addr["_addr_id"], "left")
        cols.append(F.struct(*ADDRESS_FIELDS).alias("delivery_address"))
    cols += ["total", "discounted_total", "status", "created_at"]

    if items or shipment:
        lines = order_lines(t, items, shipment)
        base = attach(base, lines)
    if items:
        cols.append(or_empty("items", lines).alias("items"))
    if payment:
        base = embed_first(base, "source_id", t.payments, "order_id", "payment", F.col("id"),
                           ["amount", "method", "transaction_id", "status", "paid_at"])
        cols.append("payment")
    if shipment:
        first = (t.shipments.groupBy("order_id")
                 .agg(F.min_by(F.struct("id", "courier_id", "origin_warehouse_id", "tracking_number",
                                        "created_at"), F.col("id")).alias("s"))
                 .select("order_id", "s.*"))
        first = first.select("order_id", F.col("id").alias("shipment_id"), "courier_id",
                             F.col("origin_warehouse_id").alias("warehouse_id"), "tracking_number", "created_at")
        first = referring(referring(first, "courier_id", t.couriers.where("company is not null")), "warehouse_id", t.warehouses)
        if history:
            first = embed_many(first, "shipment_id", t.shipment_status, "shipment_id", "status_history",
                               [F.col("updated_at"), F.col("id")],
                               ["status", "location", "updated_at", "observation"])
        base = attach(base, first.select("order_id", F.struct(*[c for c in first.columns if c != "order_id"]).alias("sent")))
        fields = [document_id("couriers", F.col("sent.courier_id")).alias("courier_id"),
                  document_id("warehouses", F.col("sent.warehouse_id")).alias("warehouse_id"),
                  "sent.tracking_number", "sent.created_at", or_empty("shipped", lines).alias("items")]
        if history:
            fields.append("sent.status_history")
        cols.append(F.when(F.col("sent").isNotNull(), F.struct(*fields)).alias("shipment"))
    return base.select(*cols)
