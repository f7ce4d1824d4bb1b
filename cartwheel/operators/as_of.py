"""As-of joins: give each row the latest record of its key at or before its own time.

A join on a time range compares each row with every record of its key.  Here
rows and records are sorted together, so the record in force is the last one
met before a row.  Spark cuts the sorted rows into pieces of about equal
size, inside a key wherever a piece is full, and each piece starts with the
record that the pieces before it ended with.  No key is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import written


def latest_before(rows: DataFrame, records: DataFrame, key: str, at: str, recorded_at: str, fields: list[str], name: str,
                  preferred: Column | None = None, pieces: int | None = None) -> DataFrame:
    """Add the struct ``name``: ``fields`` of the latest record of the row's key with ``recorded_at`` <= ``at``.

    It is null where there is no such record; a record with null fields
    counts like any other.  Of records with equal key and time the one with
    the greatest ``preferred`` counts.  Rows with a null key or time find
    none.  ``pieces`` fixes how many pieces the sorted rows are cut into.
    """
    kept = F.struct(*rows.columns)
    both = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_row"), F.lit(0).alias("_rank"),
                       kept.alias("_kept"), F.lit(None).cast(records.select(F.struct(*fields)).schema[0].dataType).alias("_record"))
    known = records.where(F.col(key).isNotNull() & F.col(recorded_at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(recorded_at).alias("_at"), F.lit(0).alias("_row"),
        (F.lit(0) if preferred is None else preferred).cast("int").alias("_rank"),
        F.lit(None).cast(both.schema["_kept"].dataType).alias("_kept"), F.struct(*fields).alias("_record"))
    order = ["_at", "_row", "_rank", "_place"]
    both = known.unionByName(both).withColumn("_place", F.monotonically_increasing_id())  # parts rows that are equal otherwise
    by = [F.col(c) for c in ("_key", *order)]
    dealt = both.repartitionByRange(pieces, *by) if pieces else both.repartitionByRange(*by)
    dealt = written(dealt.withColumn("_piece", F.spark_partition_id()), "sorted-records")

    # A key that goes on from one piece to the next is the first of that piece, so at most one record is handed on a piece.
    ends = dealt.groupBy("_key", "_piece").agg(F.max_by("_record", F.when(F.col("_record").isNotNull(), F.struct(*order))).alias("_end"))
    earlier = Window.partitionBy("_key").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    handed = (ends.select("_key", "_piece", F.last("_end", ignorenulls=True).over(earlier).alias("_handed"))
              .where(F.col("_handed").isNotNull()))

    so_far = Window.partitionBy("_key", "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = dealt.withColumn("_here", F.last("_record", ignorenulls=True).over(so_far)).where("_row = 1")
    return found.join(F.broadcast(handed), ["_key", "_piece"], "left").select("_kept.*", F.coalesce("_here", "_handed").alias(name))
