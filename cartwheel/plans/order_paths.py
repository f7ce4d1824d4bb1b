"""The paths that orders take from purchase to delivery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.ordered_groups import running_sum
from cartwheel.plans.operations import MICROS_PER_HOUR, micros_between, percentile
from cartwheel.sources.tables import ShopTables


def order_steps(t: ShopTables) -> DataFrame:
    """``order_id`` and one ``step`` (time, rank among equal times, id, name) for all that happened to an order."""
    def steps(rows: DataFrame, order: str, at: str, rank: int, name: Column) -> DataFrame:
        return rows.select(F.col(order).alias("order_id"), F.struct(
            F.col(at).alias("at"), F.lit(rank).alias("rank"), F.col("id"), name.alias("name")).alias("step"))

    paid = t.payments.where("status = 'completed' and paid_at is not null")
    sent = t.shipments.select(F.col("id").alias("shipment_id"), "order_id")
    events = t.shipment_status.select("id", "shipment_id", "status", "updated_at").join(sent, "shipment_id")
    return reduce(DataFrame.unionByName, [
        steps(t.shop_orders, "id", "created_at", 0, F.lit("ordered")), steps(paid, "order_id", "paid_at", 1, F.lit("paid")),
        steps(t.shipments, "order_id", "created_at", 2, F.lit("shipped")), steps(events, "order_id", "updated_at", 3, F.col("status"))])


def order_paths(spark: SparkSession, root: str) -> DataFrame:
    """How many orders take each path, and the median hours from its first step to its last.

    A step that arrives again (same id) counts once.  An order's steps are
    few, but one path may be that of most orders, so medians are picked by
    place in the sorted hours instead of gathering a path's orders.
    """
    done = F.array_sort("steps")
    walked = (order_steps(ShopTables(spark, root)).groupBy("order_id").agg(F.collect_set("step").alias("steps"))
              .where(F.exists("steps", lambda s: s["rank"] == 0)).select(done.alias("steps"))
              .select(F.array_join("steps.name", " > ").alias("path"), F.lit(1).alias("one"),
                      (micros_between(F.col("steps")[0]["at"], F.element_at("steps", -1)["at"]) / MICROS_PER_HOUR).alias("hours")))
    placed = running_sum(walked, ["path"], [F.col("hours")], "one", "place", group_sum="n")
    return placed.groupBy("path").agg(F.count(F.lit(1)).alias("orders"), percentile("hours", 0.5).alias("median_hours"))


ORDER_PATHS_SQL = """
WITH s AS (
  SELECT id AS order_id, created_at AS moment, 0 AS rank, id, 'ordered' AS name FROM shop_orders
  UNION SELECT order_id, paid_at, 1, id, 'paid' FROM payments WHERE status = 'completed' AND paid_at IS NOT NULL
  UNION SELECT order_id, created_at, 2, id, 'shipped' FROM shipments
  UNION SELECT s.order_id, e.updated_at, 3, e.id, e.status FROM shipment_status e JOIN shipments s ON s.id = e.shipment_id),
p AS (SELECT string_agg(name, ' > ' ORDER BY moment, rank, id) AS path, epoch_us(max(moment)) - epoch_us(min(moment)) AS took
      FROM s GROUP BY order_id HAVING bool_or(rank = 0))
SELECT path, count(*) AS orders, median(took / 3600000000.0) AS median_hours FROM p GROUP BY path
"""
