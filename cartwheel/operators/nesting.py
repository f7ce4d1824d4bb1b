"""Generic document assembly: embed child rows as arrays or single structs.

Children are always aggregated on the join key *before* the join, so the
parent side is joined to at most one row per key and a parent without
children is told apart from a child made of nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.draws import document_id


def embed_many(parent: DataFrame, parent_key: str, children: DataFrame, child_key: str, name: str,
               order: list[Column], fields: list[Column]) -> DataFrame:
    """Attach ``children`` as an array column ``name``, ordered by ``order``; ``[]`` when none.

    Elements are sorted on an explicit key, so the array order never depends
    on shuffle arrival order.
    """
    element = F.struct(F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)]).alias("k"),
                       F.struct(*fields).alias("v"))
    grouped = (children.select(F.col(child_key).alias("_embed_key"), element.alias("_e"))
               .where(F.col("_embed_key").isNotNull())
               .groupBy("_embed_key").agg(F.sort_array(F.collect_list("_e")).alias("_arr"))
               .select("_embed_key", F.transform("_arr", lambda e: e["v"]).alias(name)))
    array_type = grouped.schema[name].dataType
    joined = parent.join(grouped, parent[parent_key] == grouped["_embed_key"], "left").drop("_embed_key")
    return joined.withColumn(name, F.coalesce(F.col(name), F.array().cast(array_type)))


def embed_first(parent: DataFrame, parent_key: str, children: DataFrame, child_key: str, name: str,
                order: Column, fields: list[Column]) -> DataFrame:
    """Attach the child with the smallest ``order`` as a struct ``name``; null when none."""
    picked = (children.where(F.col(child_key).isNotNull())
              .groupBy(F.col(child_key).alias("_embed_key"))
              .agg(F.min_by(F.struct(*fields), order).alias(name)))
    return parent.join(picked, parent[parent_key] == picked["_embed_key"], "left").drop("_embed_key")


def remap_keys(df: DataFrame, column: str, collection: str, parent_ids: DataFrame | None = None,
               parent_key: str = "id") -> DataFrame:
    """Replace an integer reference by the referenced document's stable id.

    With ``parent_ids`` the key must exist there, else the reference becomes
    null; without it the id is computed from the key alone, so collections
    can be built independently and in any order.
    """
    checked = df if parent_ids is None else drop_dangling(df, column, parent_ids, parent_key)
    return checked.withColumn(column, document_id(collection, F.col(column)))


def drop_dangling(df: DataFrame, column: str, parent_ids: DataFrame, parent_key: str = "id") -> DataFrame:
    """Make references null whose key does not exist in ``parent_ids``."""
    known = parent_ids.select(F.col(parent_key).alias("_known_key")).distinct()
    return df.join(known, df[column] == known["_known_key"], "left").withColumn(column, F.col("_known_key")).drop("_known_key")
