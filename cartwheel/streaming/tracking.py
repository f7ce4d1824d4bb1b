"""Structured Streaming jobs over tracking events and new orders.

Each job is a keyed streaming aggregation run in ``update`` mode: every
micro-batch emits only the keys whose value changed, with their complete
new value.  The sink (``ChangeLog``) adds those rows to a change log as
the folder ``batch_id=<n>/attempt=<id>``.  A batch replayed after a failure
recomputes the same rows from the checkpointed state and lands as another
attempt beside the first, so nothing is overwritten or deleted and no event
is counted twice.  The current table is the latest row of each key in the
log (``read_current``).

Re-sent events (same id) are removed with a streaming ``dropDuplicates``
on the event id.  There is deliberately no watermark: an event older than
those already seen must still count, so the set of seen ids is state that
grows with the number of events and lives in the state store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.session import fresh_run_dir

# Aggregations (the same code runs on a stream or on a static table) ----------------------


def shipment_tracking_state(events: DataFrame) -> DataFrame:
    """Per shipment: latest status and time (ties by greatest id), distinct events, delivered/rejected seen."""
    return events.groupBy("shipment_id").agg(
        F.max_by(F.struct("status", "updated_at"), F.struct("updated_at", "id")).alias("latest"),
        F.count(F.lit(1)).alias("event_count"),
        F.bool_or(F.coalesce(F.col("status") == "delivered", F.lit(False))).alias("delivered"),
        F.bool_or(F.coalesce(F.col("status") == "rejected", F.lit(False))).alias("rejected"),
    ).select("shipment_id", F.col("latest.status").alias("latest_status"),
             F.col("latest.updated_at").alias("latest_at"), "event_count", "delivered", "rejected")


def courier_status_counts(events: DataFrame, shipments: DataFrame, couriers: DataFrame) -> DataFrame:
    """Per courier: distinct events by status and in total (events without shipment or courier drop out)."""
    s = shipments.select(F.col("id").alias("shipment_id"), "courier_id")
    c = couriers.select(F.col("id").alias("courier_id"), F.col("full_name").alias("courier"))
    matched = events.select("shipment_id", "status").join(s, "shipment_id").join(c, "courier_id")
    return matched.groupBy("courier_id", "courier").agg(
        *[F.count_if(F.col("status") == w).alias(w) for w in ("delivered", "in_transit", "pending", "rejected")],
        F.count(F.lit(1)).alias("total"))


def monthly_sales_state(orders: DataFrame) -> DataFrame:
    """Per calendar month: orders and discounted revenue."""
    return orders.groupBy(F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("discounted_total").alias("revenue"))


# Sources --------------------------------------------------------------------------------


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """New Parquet files of one landed table in ``folder`` as a stream: files beside each other or parts in a table's own folder."""
    reader = spark.readStream.schema(schemas.source_schema(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def distinct_events(events: DataFrame) -> DataFrame:
    """Each event id once, however often it is sent."""
    return events.dropDuplicates(["id"])


# Sink -----------------------------------------------------------------------------------


class ChangeLog:
    """foreachBatch sink: the changed rows of batch n become folder ``batch_id=n/attempt=<id>``, cut further by ``parts``."""

    def __init__(self, path: str, *parts: str):
        self.path, self.parts = path.rstrip("/"), parts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").partitionBy(*self.parts).parquet(f"{self.path}/batch_id={batch_id}/attempt={attempt}")


def read_current(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The latest row of every key in a change log (attempts of one batch hold the same rows)."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in key and c not in ("batch_id", "attempt")]
    latest = log.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.struct(F.col("batch_id").cast("bigint"), F.col("attempt"))).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_available(aggregate: DataFrame, changes: str, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint.

    The log starts with an empty batch, so that it can be read when nothing has arrived.
    """
    empty = aggregate.sparkSession.createDataFrame([], aggregate.schema)
    empty.write.mode("ignore").parquet(f"{changes}/batch_id=-1/attempt=0")
    writer = (aggregate.writeStream.outputMode("update").foreachBatch(ChangeLog(changes))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


# Jobs of (spark, root) ---------------------------------------------------------------------


def track_shipments(spark: SparkSession, source: str, changes: str, checkpoint: str) -> None:
    """Fold all new tracking events under ``source`` into the shipment state change log."""
    events = distinct_events(stream_table(spark, source, "shipment_status"))
    run_available(shipment_tracking_state(events), changes, checkpoint)


def count_courier_statuses(spark: SparkSession, source: str, lookups: str, changes: str, checkpoint: str) -> None:
    """Fold new tracking events into per-courier status counts; shipments and couriers are static."""
    from cartwheel.sources.tables import ShopTables

    t = ShopTables(spark, lookups)
    events = distinct_events(stream_table(spark, source, "shipment_status"))
    run_available(courier_status_counts(events, t.shipments, t.couriers), changes, checkpoint)


def sum_monthly_sales(spark: SparkSession, source: str, changes: str, checkpoint: str) -> None:
    """Fold newly arrived orders into per-month order counts and revenue."""
    run_available(monthly_sales_state(stream_table(spark, source, "shop_orders")), changes, checkpoint)


def stream_shipment_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Current tracking state of every shipment, built by streaming the event table."""
    run = fresh_run_dir(spark, "shipment-tracking")
    track_shipments(spark, root, f"{run}/changes", f"{run}/checkpoint")
    return read_current(spark, f"{run}/changes", ["shipment_id"]).select(
        "shipment_id", "latest_status", "latest_at", "event_count", "delivered", "rejected")


def stream_courier_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-courier tracking event counts, built by streaming the event table."""
    run = fresh_run_dir(spark, "courier-status")
    count_courier_statuses(spark, root, root, f"{run}/changes", f"{run}/checkpoint")
    return read_current(spark, f"{run}/changes", ["courier_id"]).select(
        "courier_id", "courier", "delivered", "in_transit", "pending", "rejected", "total")


def stream_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per-month orders and revenue, built by streaming the order table."""
    run = fresh_run_dir(spark, "monthly-sales")
    sum_monthly_sales(spark, root, f"{run}/changes", f"{run}/checkpoint")
    return read_current(spark, f"{run}/changes", ["month"]).select("month", "order_count", "revenue")


STREAM_SHIPMENT_TRACKING_SQL = """
WITH e AS (SELECT DISTINCT * FROM shipment_status),
l AS (SELECT shipment_id, arg_max(status, (updated_at, id)) AS latest_status, max(updated_at) AS latest_at,
             count(DISTINCT id) AS event_count,
             bool_or(coalesce(status = 'delivered', false)) AS delivered,
             bool_or(coalesce(status = 'rejected', false)) AS rejected
      FROM e GROUP BY shipment_id)
SELECT * FROM l
"""

STREAM_COURIER_STATUS_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM shipment_status)
SELECT c.id AS courier_id, c.full_name AS courier,
       count(*) FILTER (WHERE e.status = 'delivered') AS delivered,
       count(*) FILTER (WHERE e.status = 'in_transit') AS in_transit,
       count(*) FILTER (WHERE e.status = 'pending') AS pending,
       count(*) FILTER (WHERE e.status = 'rejected') AS rejected,
       count(*) AS total
FROM e JOIN shipments s ON s.id = e.shipment_id JOIN couriers c ON c.id = s.courier_id
GROUP BY c.id, c.full_name
"""

STREAM_MONTHLY_SALES_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS order_count,
       CAST(sum(discounted_total) AS DECIMAL(20,2)) AS revenue
FROM shop_orders GROUP BY 1
"""
