"""Row-level differences between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key that differs: ``change`` (insert, delete or update) and ``old_`` and ``new_`` values of ``columns``.

    Null equals null and nothing else.  Both versions hold each key once.
    """
    before = old.select(key, F.struct(*columns).alias("_old"))
    after = new.select(key, F.struct(*columns).alias("_new"))
    change = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
              .when(~F.col("_old").eqNullSafe(F.col("_new")), "update"))
    return (before.join(after, key, "full_outer").withColumn("change", change).where("change is not null")
            .select(key, "change", *[F.col(f"_old.{c}").alias(f"old_{c}") for c in columns],
                    *[F.col(f"_new.{c}").alias(f"new_{c}") for c in columns]))


def apply_changes(old: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The version that ``row_changes`` compared ``old`` with."""
    added = changes.where("change <> 'delete'").select(key, *[F.col(f"new_{c}").alias(c) for c in columns])
    return old.select(key, *columns).join(changes.select(key), key, "left_anti").unionByName(added)
