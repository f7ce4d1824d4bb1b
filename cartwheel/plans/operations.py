"""Questions of daily operations: delivery times, stock to reorder, carts that became orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.ordered_groups import running_sum
from cartwheel.sources.tables import ShopTables

MICROS_PER_HOUR = 3_600_000_000


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds of wall-clock time from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end)


def percentile(value: str, p: float) -> Column:
    """An exact percentile of a group whose values have their ``place`` among ``n`` by ascending order."""
    before, rest = F.floor(p * (F.col("n") - 1)), F.pmod(p * (F.col("n") - 1), F.lit(1.0))
    share = F.when(F.col("place") == before + 1, 1 - rest).when(F.col("place") == before + 2, rest)
    return F.sum(F.col(value) * share)


def delivery_hours(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Per courier: delivered shipments, and median and 90th-percentile hours from creation to delivery.

    Percentiles are exact and interpolated between neighbours.  They are
    picked by place in the sorted hours, so no courier's hours are gathered
    in one task.
    """
    delivered = (events.where(F.col("status") == "delivered")
                 .groupBy(F.col("shipment_id").alias("id")).agg(F.min("updated_at").alias("delivered_at")))
    hours = (shipments.where(F.col("courier_id").isNotNull()).select("id", "courier_id", "created_at").distinct()
             .join(delivered, "id")
             .select("courier_id", (micros_between(F.col("created_at"), F.col("delivered_at")) / MICROS_PER_HOUR).alias("hours"))
             .withColumn("known", F.when(F.col("hours").isNotNull(), 1)))
    placed = running_sum(hours, ["courier_id"], [F.asc_nulls_last("hours")], "known", "place", group_sum="n")
    return placed.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("delivered_shipments"), percentile("hours", 0.5).alias("median_hours"), percentile("hours", 0.9).alias("p90_hours"))


def courier_delivery_hours(spark: SparkSession, root: str) -> DataFrame:
    """How long each courier's deliveries take."""
    t = ShopTables(spark, root)
    return delivery_hours(t.shipments, t.shipment_status)


def low_stock_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse, the stock rows whose free stock is below their minimum."""
    free = F.col("stock_level").cast("bigint") - F.col("reserved_quantity")
    return (ShopTables(spark, root).inventory.where(free < F.col("min_stock_level"))
            .groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("low_stock_rows")))


def cart_conversion(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of a cart's first pull (``id``, ``fetched_at``): carts, those that were ordered, and their share."""
    first = carts.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("fetched_at").alias("fetched_at"))
    ordered = orders.select(F.col("cart_id").alias("id")).distinct().withColumn("ordered", F.lit(1))
    return (first.join(ordered, "id", "left")
            .groupBy(F.date_format("fetched_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("carts"), F.count("ordered").alias("ordered_carts"))
            .withColumn("conversion", F.col("ordered_carts") / F.col("carts")))


def cart_conversion_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's carts that became orders, over the current feed and earlier pulls."""
    t = ShopTables(spark, root)
    earlier = spark.read.parquet(f"{root}/cart_history.parquet").select("id", "fetched_at")
    return cart_conversion(t.cart_feed.select("id", "fetched_at").unionByName(earlier), t.shop_orders)
