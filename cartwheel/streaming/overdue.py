"""Shipments that are not delivered within two days of their pick-up, reported while events stream in.

A streaming aggregation keeps each shipment's first pick-up and first
delivery.  The stream's time is the latest event time seen so far.  What a
batch changes is written to a waiting list, in the partition of the day on
which the shipment falls due; when time moves on, only the days it passed are
read again.  So a shipment is reported without a further event of its own,
late events always count, and no batch scans the history.

Pick-ups and deliveries only ever move to earlier times, so merging rows of
the waiting list by minimum gives the newest state in any order, and a batch
that runs again after a stop writes the same report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import fresh_run_dir
from cartwheel.streaming.tracking import ChangeLog, read_current, stream_table

ALLOWED = dt.timedelta(hours=48)
LONG_AGO = dt.datetime(1900, 1, 1)
WAITING = """shipment_id bigint, picked_up_at timestamp_ntz, delivered_at timestamp_ntz, latest_at timestamp_ntz,
             due_at timestamp_ntz, due_day date, batch_id bigint"""


def delivery_state(events: DataFrame) -> DataFrame:
    """Per shipment: first pick-up and delivery, every pick-up time ever seen, and the latest event time.

    Events of other kinds only move time on; they share the row without a shipment.
    """
    def at(status: str) -> Column:
        return F.when(F.col("status") == status, F.col("updated_at"))

    tells = F.when(F.col("status").isin("picked_up", "delivered"), F.col("shipment_id"))
    return events.groupBy(tells.alias("shipment_id")).agg(
        F.min(at("picked_up")).alias("picked_up_at"), F.min(at("delivered")).alias("delivered_at"),
        F.collect_set(F.when(F.col("shipment_id").isNotNull(), at("picked_up"))).alias("pick_ups"), F.max("updated_at").alias("latest_at"))


class OverdueReport:
    """foreachBatch sink: logs under ``<path>/reports`` which shipments became overdue, or are no longer."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def time_after(self, spark: SparkSession, batch_id: int) -> dt.datetime:
        """The stream's time once a batch was processed."""
        if batch_id < 0:
            return LONG_AGO
        return spark.read.parquet(f"{self.path}/time/batch_id={batch_id}").agg(F.max("latest_at")).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A shipment whose pick-up is corrected waits under each of its times, so whoever reads an old one sees the correction.
        waiting = (batch.withColumn("due_at", F.explode_outer(F.transform("pick_ups", lambda t: t + F.lit(ALLOWED)))).drop("pick_ups")
                   .withColumn("due_day", F.to_date("due_at")))
        # One task writes all rows of a day, so a batch adds one file per day; rows that wait for no day are spread.
        waiting = waiting.repartition("due_day", F.when(F.col("due_day").isNull(), F.col("shipment_id")))
        ChangeLog(f"{self.path}/waiting", "due_day")(waiting, batch_id)

        listed = spark.read.schema(WAITING).parquet(f"{self.path}/waiting")
        changed = listed.where(F.col("batch_id") == batch_id)
        before = self.time_after(spark, batch_id - 1)
        now = max(before, changed.agg(F.max("latest_at")).first()[0] or LONG_AGO)
        ChangeLog(f"{self.path}/time")(spark.createDataFrame([(now,)], "latest_at timestamp_ntz"), batch_id)

        start, end = (F.lit(str(t)).cast("timestamp_ntz") for t in (before, now))
        passed = listed.where((F.col("batch_id") < batch_id) & F.col("due_day").between(F.lit(before.date()), F.lit(now.date()))
                              & (F.col("due_at") >= start))
        state = (passed.withColumn("news", F.lit(False)).unionByName(changed.withColumn("news", F.lit(True)))
                 .where((F.col("due_at") < end) & F.col("shipment_id").isNotNull()).groupBy("shipment_id")
                 .agg(F.min("picked_up_at").alias("picked_up_at"), F.min("delivered_at").alias("delivered_at"),
                      F.min("due_at").alias("first_due"), F.bool_or("news").alias("news"))
                 .withColumn("due_at", F.col("picked_up_at") + F.lit(ALLOWED))
                 .withColumn("overdue", F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("due_at"))))
        falls_due = F.col("overdue") & (F.col("due_at") >= start)
        may_correct = F.col("news") & (F.col("overdue") | (F.col("first_due") < start))
        ChangeLog(f"{self.path}/reports")(
            state.where(falls_due | may_correct).select("shipment_id", "picked_up_at", "due_at", "delivered_at", "overdue"), batch_id)


def report_overdue(spark: SparkSession, source: str, path: str, checkpoint: str, max_files: int | None = None) -> None:
    """Process all tracking events that arrived under ``source``; a later call goes on from the checkpoint."""
    state = delivery_state(stream_table(spark, source, "shipment_status", max_files))
    (state.writeStream.outputMode("update").foreachBatch(OverdueReport(path))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def read_overdue(spark: SparkSession, path: str) -> DataFrame:
    """The shipments that are overdue by now, from the logged reports."""
    return read_current(spark, f"{path}/reports", ["shipment_id"]).where("overdue").select(
        "shipment_id", "picked_up_at", "due_at", "delivered_at")


def stream_overdue_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Every shipment without a delivery within two days of its pick-up, found by streaming the event table."""
    run = fresh_run_dir(spark, "overdue-shipments")
    report_overdue(spark, root, f"{run}/log", f"{run}/checkpoint")
    return read_overdue(spark, f"{run}/log")


STREAM_OVERDUE_SHIPMENTS_SQL = """
WITH s AS (SELECT shipment_id, min(updated_at) FILTER (WHERE status = 'picked_up') AS picked_up_at,
                  min(updated_at) FILTER (WHERE status = 'delivered') AS delivered_at
           FROM shipment_status WHERE shipment_id IS NOT NULL GROUP BY 1),
d AS (SELECT *, picked_up_at + INTERVAL 48 HOUR AS due_at FROM s)
SELECT shipment_id, picked_up_at, due_at, delivered_at FROM d
WHERE due_at < (SELECT max(updated_at) FROM shipment_status) AND (delivered_at IS NULL OR delivered_at > due_at)
"""
