"""Streaming jobs fed in several arrivals, with re-sent and late events, against the batch answer."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cartwheel import schemas
from cartwheel.streaming import tracking

from tests.compare import rows_of


def _events(spark, rows):
    return spark.createDataFrame(rows, schemas.source_schema("shipment_status"))


def _land(rows, path):
    """Write events as one Parquet file, the way the landed tables arrive."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema([("id", pa.int64()), ("shipment_id", pa.int64()), ("status", pa.string()),
                        ("location", pa.string()), ("updated_at", pa.timestamp("us")), ("observation", pa.string())])
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path)


def test_tracking_state_survives_resends_late_events_and_restarts(spark):
    folder = tempfile.mkdtemp(prefix="cartwheel-stream-", dir="/tmp")
    os.makedirs(f"{folder}/in")
    t = lambda h: dt.datetime(2025, 3, 1) + dt.timedelta(hours=h)
    # Made-up tracking events for two shipments.
    first = [(1, 10, "pending", "Cluj", t(0), None), (2, 10, "picked_up", "Cluj", t(5), None),
             (3, 20, "pending", "Iasi", t(1), None)]
    second = [(2, 10, "picked_up", "Cluj", t(5), None),          # re-sent
              (4, 10, "delivered", "Arad", t(30), None),
              (5, 20, "in_transit", "Iasi", t(9), None)]
    third = [(6, 20, "picked_up", "Iasi", t(4), None),           # late: older than what was seen
             (7, 10, "rejected", "Arad", t(30), None)]            # same time as id 4, greater id
    changes, checkpoint = f"{folder}/changes", f"{folder}/checkpoint"
    for i, rows in enumerate([first, second, third]):
        _land(rows, f"{folder}/in/shipment_status-{i}.parquet")
        tracking.track_shipments(spark, f"{folder}/in", changes, checkpoint)
    got = tracking.read_current(spark, changes, ["shipment_id"]).select(
        "shipment_id", "latest_status", "latest_at", "event_count", "delivered", "rejected")
    whole = tracking.shipment_tracking_state(tracking.distinct_events(_events(spark, first + second + third)))
    assert rows_of(got) == rows_of(whole)
    state = {r.shipment_id: r for r in got.collect()}
    assert state[10].latest_status == "rejected" and state[10].event_count == 4 and state[10].delivered
    assert state[20].latest_status == "in_transit" and state[20].event_count == 3


def test_replayed_batch_lands_beside_the_first(spark):
    folder = tempfile.mkdtemp(prefix="cartwheel-log-", dir="/tmp")
    log = tracking.ChangeLog(f"{folder}/changes")
    rows = spark.createDataFrame([(1, 5), (2, 6)], "k bigint, v bigint")
    log(rows, 0)
    log(rows, 0)
    log(spark.createDataFrame([(1, 7)], "k bigint, v bigint"), 1)
    got = sorted(tracking.read_current(spark, f"{folder}/changes", ["k"]).collect())
    assert got == [(1, 7), (2, 6)]
