"""Which items share baskets: counted pairs and each item's closest companions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import written

ITEMS_PER_BLOCK = 500


def shared_baskets(lines: DataFrame, basket: str, item: str, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """``a`` < ``b`` and ``shared``: in how many baskets both items are; repeated lines count once.

    A basket's items are dealt to blocks of about ``items_per_block``, and
    each pair of blocks is joined on its own, so one basket with very many
    items is spread over many tasks.  Most baskets are a single block.
    """
    held = written(lines.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
                   .where("basket is not null and item is not null").distinct(), "baskets")
    large = (held.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / items_per_block).cast("int").alias("blocks")).where("blocks > 1"))
    held = held.join(large, "basket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    first = held.select("basket", F.col("item").alias("a"), own.alias("i"), F.explode(F.sequence(own, F.col("blocks") - 1)).alias("j"))
    second = held.select("basket", F.col("item").alias("b"), own.alias("j"), F.explode(F.sequence(F.lit(0), own)).alias("i"))
    met = first.join(second, ["basket", "i", "j"]).where("i < j or a < b")
    return met.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("shared"))


def closest_companions(pairs: DataFrame, k: int) -> DataFrame:
    """``item``, ``place`` from 1 to ``k``, ``companion`` and ``shared``: most shared baskets first, ties to the smaller companion.

    Spark keeps only ``k`` rows of an item in each task before it shuffles
    them, so an item that goes with everything is no burden.
    """
    ways = F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("companion")),
                             F.struct(F.col("b").alias("item"), F.col("a").alias("companion")))).alias("w")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("shared"), "companion"))
    return pairs.select(ways, "shared").select("w.*", "shared").withColumn("place", place).where(F.col("place") <= k)
