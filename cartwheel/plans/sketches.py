"""Approximate distinct counts with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.tables import ShopTables

# log2 of the sketch's register count: about 0.8% relative standard error,
# and exact coupon counting while a month has few distinct buyers.
SKETCH_LG_K = 14


def monthly_buyer_sketches(orders: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per month: exact order count and an HLL sketch of the non-null buyers.

    Sketches are partial aggregates: they are built per partition before the
    shuffle, and stored sketches of earlier loads can be merged with
    ``hll_union_agg`` instead of rescanning the orders.
    """
    return orders.groupBy(F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.hll_sketch_agg(F.col("user_id"), lg_k).alias("buyers_sketch"))


def approx_distinct_buyers(orders: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """month, order_count (exact), buyers (estimated distinct non-null user ids)."""
    return (monthly_buyer_sketches(orders.where(F.col("user_id").isNotNull()), lg_k)
            .unionByName(orders.where(F.col("user_id").isNull())
                         .select(F.date_format("created_at", "yyyy-MM").alias("month"))
                         .groupBy("month").agg(F.count(F.lit(1)).alias("order_count"))
                         .withColumn("buyers_sketch", F.lit(None).cast("binary")))
            .groupBy("month").agg(F.sum("order_count").alias("order_count"),
                                  F.hll_union_agg("buyers_sketch", True).alias("s"))
            .select("month", F.col("order_count").cast("bigint").alias("order_count"),
                    F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)).cast("bigint").alias("buyers"))
            .orderBy("month"))


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying users per month, with exact order counts."""
    return approx_distinct_buyers(ShopTables(spark, root).shop_orders)
