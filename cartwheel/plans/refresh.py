"""Order documents kept up to date as new data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.operators.documents import docs_orders
from cartwheel.sinks.revisions import refresh_collection
from cartwheel.sinks.snapshots import SnapshotStore
from cartwheel.sources.tables import ShopTables


def refresh_order_documents(t: ShopTables, store: SnapshotStore) -> DataFrame:
    """Write the order documents that are new or differ from the stored ones: ``order_id`` and ``change``.

    Documents are compared as a whole, so news in any table they draw from is found.
    """
    return refresh_collection(store, "orders", docs_orders(t, checked=True)).selectExpr("source_id AS order_id", "change")
