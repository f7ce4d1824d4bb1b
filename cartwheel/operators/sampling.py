"""Repeatable sampling and weighted labelling.

Draws are hashes of (seed, tag, key) (``functions.draws``), so a sample
depends only on the seed and the ids, never on partitioning or row order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.draws import uniform, weighted_choice
from cartwheel.functions.ordinal import with_ordinal


def sample_exact_fraction(df: DataFrame, key: str, fraction: float, seed: int, tag: str = "sample") -> DataFrame:
    """Exactly ``floor(n * fraction)`` distinct keys, without replacement.

    Keys are ranked by their draw (ties by key) with a distributed ordinal
    whose buckets follow the draw, and the first ``floor(n * fraction)`` kept;
    ``n`` and the cut are scalar subqueries, so nothing is collected.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    u = uniform(seed, tag, F.col(key))
    drawn = keys.withColumn("_u", u)
    ranked = with_ordinal(drawn, F.col("_u"), [F.col("_u"), F.col(key)], "_rank")
    n = keys.agg(F.count(F.lit(1)).cast("decimal(38,0)")).scalar()
    cut = F.floor(n * F.lit(Decimal(str(fraction))))
    return ranked.where(F.col("_rank") < cut).select(key)


def sample_per_key(df: DataFrame, group: str, candidate: str, k: int, seed: int, tag: str = "per-key") -> DataFrame:
    """Up to ``k`` distinct candidates per group, the ones with the smallest draws.

    A ``row_number() <= k`` filter lets Spark keep only the top k of each
    group on the map side, so a very large group never reaches one task whole.
    """
    pairs = df.select(group, candidate).where(F.col(group).isNotNull() & F.col(candidate).isNotNull()).distinct()
    w = Window.partitionBy(group).orderBy(uniform(seed, tag, F.col(candidate)), F.col(candidate))
    return pairs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def assign_weighted_category(df: DataFrame, key: str, weights: list[tuple[str, float]], seed: int,
                             tag: str = "category", name: str = "label") -> DataFrame:
    """Label each row by its own repeatable draw against cumulative weights."""
    return df.withColumn(name, weighted_choice(uniform(seed, tag, F.col(key)), weights))
