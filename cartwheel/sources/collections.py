"""Scans of stored document collections, with the declared nested schema.

Collections are written by the document migration into a snapshot store
(``sinks.snapshots``); a reader follows the store's published version, so it
sees either the previous migration or the new one, never a mixture.
Declaring the schema keeps nested field pruning and filter pushdown working
on the nested Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schemas
from cartwheel.sinks.snapshots import SnapshotStore


def read_collection(spark: SparkSession, store_root: str, name: str, version: str | None = None) -> DataFrame:
    """Every document of one collection in the given version of the store, or as last published."""
    store = SnapshotStore(spark, store_root)
    path = next(filter(None, (store.table_path(v, name) for v in ([version] if version else store.versions()))), None)
    if path is None:
        raise FileNotFoundError(f"collection {name} has no completed version under {store_root}")
    return spark.read.schema(schemas.collection_schema(name)).parquet(path)
