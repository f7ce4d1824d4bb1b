"""Order lifecycle derivations: carts -> orders -> payments, shipments, tracking events.

A value that an operational system would draw at random (status, discount,
delay, courier) is a repeatable draw over (seed, tag, key), so reruns and
different partitionings produce the same rows.  One-to-one children reuse
their parent's id.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.draws import hash_bits, uniform, uniform_int, weighted_choice
from cartwheel.functions.ordinal import hash_spread, with_ordinal
from cartwheel.operators import feeds
from cartwheel.operators.sampling import sample_exact_fraction, sample_per_key

ORDER_STATUS_WEIGHTS = [("pending", 0.10), ("paid", 0.15), ("cancelled", 0.10), ("shipped", 0.25),
                        ("delivered", 0.40)]
VEHICLE_WEIGHTS = [("bike", 0.15), ("car", 0.40), ("van", 0.30), ("truck", 0.15)]
PAYMENT_METHOD_WEIGHTS = [("card", 1.0), ("cash", 1.0), ("transfer", 1.0)]
SHIPPED_STATUSES = ["shipped", "delivered"]
COMPLETED_ORDER_STATUSES = ["paid", "shipped", "delivered"]


def hours(n: Column) -> Column:
    return F.make_dt_interval(F.lit(0), n)


def days(n: Column) -> Column:
    return F.make_dt_interval(n)


def price_lines(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Price each cart line from the catalogue, falling back to the line's own price."""
    cat = catalogue.select(F.col("id").alias("product_id"), F.col("price").alias("_cat_price"))
    return (lines.join(cat, "product_id", "left")
            .withColumn("price", F.coalesce(F.col("_cat_price"), F.col("price"))).drop("_cat_price"))


def derive_order_items(cart_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """cart_id, position, product_id, quantity, price for every line of each first-pulled cart."""
    lines = feeds.cart_lines(feeds.carts(cart_feed, ["userId", "products"]))
    return price_lines(lines, feeds.catalogue(product_feed, ["price"])).select(
        "cart_id", "position", "product_id", "quantity", "price")


def derive_orders(cart_feed: DataFrame, addresses: DataFrame, product_feed: DataFrame, as_of: dt.datetime,
                  fraction: float = 0.7, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Orders from a repeatable sample of carts whose owners have an address, and their lines.

    The sample is drawn first and owners without an address dropped after,
    so fewer than ``fraction`` of the carts may become orders.  Returns
    ``(orders, order_lines)``; both are meant to be written together.
    """
    carts = feeds.carts(cart_feed, ["userId", "products"])
    sampled = sample_exact_fraction(carts, "id", fraction, seed, "cart-sample")
    chosen = carts.join(sampled, "id", "left_semi")
    address = sample_per_key(addresses, "user_id", "id", 1, seed, "delivery-address").select(
        F.col("user_id").alias("userId"), F.col("id").alias("delivery_address_id"))
    headers = chosen.select("id", "userId").join(address, "userId")
    lines = price_lines(feeds.cart_lines(chosen), feeds.catalogue(product_feed, ["price"]))
    totals = lines.groupBy(F.col("cart_id").alias("id")).agg(
        F.sum(F.col("price") * F.col("quantity")).alias("_total"))
    discount = (F.lit(Decimal("0.05")) + uniform_int(seed, "discount", 0, 2000, F.col("id")).cast("decimal(10,0)")
                / F.lit(Decimal("10000")))
    total = F.coalesce(F.col("_total"), F.lit(Decimal("0"))).cast("decimal(20,2)")
    created = (F.lit(as_of).cast("timestamp_ntz")
               - F.make_dt_interval(uniform_int(seed, "age-days", 0, 364, F.col("id")),
                                    F.lit(0), F.lit(0), uniform_int(seed, "age-secs", 0, 86399, F.col("id"))))
    orders = headers.join(totals, "id", "left").select(
        F.col("id"), F.col("id").alias("cart_id"), F.col("userId").alias("user_id"), "delivery_address_id",
        total.alias("total"),
        F.bround(total * (F.lit(Decimal("1")) - discount), 2).cast("decimal(20,2)").alias("discounted_total"),
        weighted_choice(uniform(seed, "order-status", F.col("id")), ORDER_STATUS_WEIGHTS).alias("status"),
        created.alias("created_at"))
    return orders, lines_of_orders(orders, lines)


def lines_of_orders(orders: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """The priced cart lines of the carts that became ``orders`` (an order's id is its cart's id)."""
    return priced_lines.join(orders.select(F.col("cart_id")), "cart_id", "left_semi").select(
        F.col("cart_id").alias("order_id"), "position", "product_id", "quantity", "price")


def priced_cart_lines(cart_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Every line of each first-pulled cart, priced from the catalogue."""
    lines = feeds.cart_lines(feeds.carts(cart_feed, ["userId", "products"]))
    return price_lines(lines, feeds.catalogue(product_feed, ["price"]))


def _uuid_text(seed: int, tag: str, key: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), key.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def derive_payments(orders: DataFrame, seed: int = 42) -> DataFrame:
    """One payment per order whose status follows the order status."""
    oid = F.col("id")
    completed = F.col("status").isin(*COMPLETED_ORDER_STATUSES)
    cancelled = F.col("status") == "cancelled"
    status = (F.when(completed, "completed")
              .when(cancelled, F.when(uniform(seed, "refund", oid) < 0.5, "failed").otherwise("refunded"))
              .otherwise("pending"))
    return orders.select(
        oid.alias("id"), oid.alias("order_id"), F.col("discounted_total").alias("amount"),
        weighted_choice(uniform(seed, "method", oid), PAYMENT_METHOD_WEIGHTS).alias("method"),
        _uuid_text(seed, "transaction", oid).alias("transaction_id"),
        status.alias("status"),
        F.when(completed, F.col("created_at") + hours(uniform_int(seed, "paid-after", 1, 24, oid)))
        .alias("paid_at"))


def pick_from(rows: DataFrame, draw: Column, id_col: str, name: str) -> tuple[DataFrame, Column]:
    """Join target for a uniform pick among ``rows``: (numbered rows, index column to join on)."""
    ids = rows.select(F.col(id_col).alias(name)).where(F.col(name).isNotNull()).distinct()
    numbered = with_ordinal(ids, hash_spread(F.col(name)), [F.col(name)], f"_{name}_pick")
    n = ids.agg(F.count(F.lit(1))).scalar()
    return numbered, F.when(n > 0, F.pmod(draw, n))


def derive_shipments(orders: DataFrame, couriers: DataFrame, warehouses: DataFrame, seed: int = 42) -> DataFrame:
    """One shipment per shipped or delivered order; courier and warehouse drawn uniformly."""
    shipped = orders.where(F.col("status").isin(*SHIPPED_STATUSES)).select("id", "created_at")
    cour, cour_pick = pick_from(couriers, hash_bits(seed, "courier", F.col("id")), "id", "courier_id")
    ware, ware_pick = pick_from(warehouses, hash_bits(seed, "warehouse", F.col("id")), "id", "origin_warehouse_id")
    drawn = (shipped.withColumn("_courier_id_pick", cour_pick)
             .withColumn("_origin_warehouse_id_pick", ware_pick)
             .join(cour, "_courier_id_pick", "left").join(ware, "_origin_warehouse_id_pick", "left"))
    tracking = F.concat(F.lit("TRK-"), F.upper(F.substring(
        F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("tracking"), F.col("id").cast("string"))), 1, 8)))
    return drawn.select(
        F.col("id"), F.col("id").alias("order_id"), "courier_id", "origin_warehouse_id",
        tracking.alias("tracking_number"),
        (F.col("created_at") + hours(uniform_int(seed, "ship-after", 2, 48, F.col("id")))).alias("created_at"))


def derive_shipment_items(shipments: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every line of a shipped order under each of its shipments, at full quantity."""
    s = shipments.select(F.col("id").alias("shipment_id"), "order_id")
    lines = order_items.select(F.col("id").alias("order_item_id"), "order_id", "quantity")
    return s.join(lines, "order_id").select("shipment_id", "order_item_id", "quantity")


EVENT_STEPS = ["pending", "picked_up", "in_transit", "delivered"]


def derive_status_timeline(shipments: DataFrame, orders: DataFrame, seed: int = 42) -> DataFrame:
    """pending, picked_up, in_transit (and delivered for delivered orders), 4 to 24 hours apart."""
    status = orders.select(F.col("id").alias("order_id"), F.col("status").alias("_order_status"))
    s = shipments.select(F.col("id").alias("shipment_id"), "order_id", "created_at").join(status, "order_id", "left")
    sid = F.col("shipment_id")
    gap = [uniform_int(seed, f"gap-{i}", 4, 24, sid) for i in (1, 2, 3)]
    at = [F.col("created_at"), F.col("created_at") + hours(gap[0]),
          F.col("created_at") + hours(gap[0] + gap[1]), F.col("created_at") + hours(gap[0] + gap[1] + gap[2])]
    where = [F.lit("warehouse"), F.lit("warehouse"), F.lit("in transit"), F.lit("destination")]
    events = [F.struct(F.lit(i).alias("step"), F.lit(EVENT_STEPS[i]).alias("status"), at[i].alias("updated_at"),
                       where[i].alias("location")) for i in range(4)]
    steps = F.when(F.col("_order_status") == "delivered", F.array(*events)).otherwise(F.array(*events[:3]))
    return s.select(sid, F.inline(steps)).select(
        "shipment_id", F.col("step").cast("int").alias("step"), "status", "updated_at", "location",
        F.lit(None).cast("string").alias("observation"))


def augment_orders(orders: DataFrame, seed: int = 42) -> DataFrame:
    """All orders plus one perturbed copy of each paid, shipped or delivered order.

    A copy's id is the maximum id plus its original's offset from the minimum,
    so new ids are distinct and above every existing id without a global sort.
    """
    bounds = orders.agg(F.max("id").alias("hi"), F.min("id").alias("lo"))
    hi, lo = bounds.select("hi").scalar(), bounds.select("lo").scalar()
    oid = F.col("id")
    factor = lambda tag: (F.lit(Decimal("0.8")) + uniform_int(seed, tag, 0, 4000, oid).cast("decimal(10,0)")
                          / F.lit(Decimal("10000")))
    copies = orders.where(F.col("status").isin(*COMPLETED_ORDER_STATUSES)).select(
        (hi + 1 + (oid - lo)).alias("id"), "user_id", "cart_id", "delivery_address_id",
        F.round(F.col("total") * factor("total-factor"), 2).cast("decimal(10,2)").alias("total"),
        F.round(F.col("discounted_total") * factor("discount-factor"), 2).cast("decimal(10,2)")
        .alias("discounted_total"),
        weighted_choice(uniform(seed, "copy-status", oid),
                        [("paid", 1.0), ("shipped", 1.0), ("delivered", 1.0)]).alias("status"),
        (F.col("created_at") + days(uniform_int(seed, "copy-days", 0, 180, oid))).alias("created_at"),
        oid.alias("copied_from"))
    originals = orders.select("id", "user_id", "cart_id", "delivery_address_id", "total", "discounted_total",
                              "status", "created_at", F.lit(None).cast("bigint").alias("copied_from"))
    return originals.unionByName(copies)
