"""Keyed merges: insert-if-absent, document upserts, column defaults.

Parquet tables have no ``ON CONFLICT`` or ``MERGE``; each merge is computed
as a DataFrame from the stored version and the batch, then written as a
new version by the caller, never over its own input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions.draws import document_id


def first_per_key(batch: DataFrame, key: str, order: Column | None = None) -> DataFrame:
    """One row per key: the first in ``order``, else the smallest, so that a rerun keeps the same one."""
    cols = batch.columns
    row = F.struct(*[c for c in cols if c != key])
    picked = batch.groupBy(key).agg((F.min(row) if order is None else F.min_by(row, order)).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols if c != key]).select(*cols)


def insert_if_absent(target: DataFrame | None, batch: DataFrame, key: str, order: Column) -> DataFrame:
    """Stored rows win; only batch keys absent from the target are added, each with its first row in ``order``.

    Spark reads files in any order, so a batch's own order has to be named;
    for a scanned table it is ``sources.tables.file_order()``.  Applying the
    same batch again changes nothing.
    """
    fresh = first_per_key(batch, key, order)
    if target is None:
        return fresh
    fresh = fresh.join(target.select(key), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert_documents(collection: DataFrame | None, batch: DataFrame, collection_name: str,
                     key: str = "source_id") -> DataFrame:
    """``$set`` with upsert: supplied fields replace stored ones (even by null); nothing is deleted.

    A document that exists keeps its ``_id`` and any field the batch does not
    carry; a new one gets the stable id of its key.  The batch holds one
    document per key.
    """
    fields = [c for c in batch.columns if c not in (key, "_id")]
    if collection is None:
        return batch.select(document_id(collection_name, F.col(key)).alias("_id"), key, *fields)
    old = collection.withColumn("_in_old", F.lit(True))
    new = batch.select(key, *[F.col(c).alias(f"_new_{c}") for c in fields]).withColumn("_in_new", F.lit(True))
    j = old.join(new, key, "full_outer")
    out_cols = []
    for c in collection.columns:
        if c == key:
            out_cols.append(F.col(key))
        elif c == "_id":
            out_cols.append(F.coalesce(F.col("_id"), document_id(collection_name, F.col(key))).alias("_id"))
        elif c in fields:
            out_cols.append(F.when(F.col("_in_new"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    extra = [F.col(f"_new_{c}").alias(c) for c in fields if c not in collection.columns]
    return j.select(*out_cols, *extra)


def apply_column_defaults(batch: DataFrame, table: str, as_of: dt.datetime) -> DataFrame:
    """Fill the columns a batch omits with the table's declared defaults, in table column order.

    Columns the batch carries are kept as they are, explicit nulls included.
    """
    schema = schemas.loaded_schema(table)
    defaults = schemas.LOADED_DEFAULTS.get(table, {})
    cols = []
    for field in schema.fields:
        if field.name in batch.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            value = defaults[field.name]
            value = as_of if value is schemas.NOW else value
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return batch.select(*cols)


def merge_into_store(store, name: str, merge) -> DataFrame:
    """Merge into table ``name`` of a snapshot store as a new published version; return it read back.

    ``merge`` maps the stored table (None when the store has none) to the
    merged table.  The result is written as a new version beside the one it
    was read from, never over it, and only then published, so a failure
    leaves the stored table as it was.  Example::

        merge_into_store(store, "orders", lambda stored: insert_if_absent(stored, batch, "id", file_order()))
    """
    merged = merge(store.read(name))
    version = store.new_version()
    store.write(version, name, merged)
    store.publish(version)
    return store.read(name, version)
