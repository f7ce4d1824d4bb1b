"""A uniform random shuffle of a table into shards whose row counts differ by one at most.

Rows lie in small source blocks.  How many rows of each block go to each
shard is drawn exactly, as in a draw without replacement (a multivariate
hypergeometric matrix), so that all shards get their full size and every
arrangement is equally likely.  Rows are permuted within their block, the
first ones going to the first shard and so on, exchanged, and permuted again
within their shard.

The matrix is drawn in two steps, first for at most ``GROUPS`` groups of
blocks and then inside each group, so neither the driver nor a task ever
holds more than a bounded part of it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import staged

BLOCK_ROWS = 8_192
GROUPS = 1_024


def draw_cell(good: int, bad: int, taken: int, rng: np.random.Generator) -> int:
    """How many of ``taken`` rows, out of ``good`` + ``bad``, are good.

    The exact draw takes totals below 10^9; above that the normal
    distribution of the same mean and variance differs from it by less
    than a row's rounding.
    """
    total = good + bad
    if total < 10 ** 9:
        return int(rng.hypergeometric(good, bad, taken)) if taken else 0
    mean = taken * good / total
    spread = (mean * (bad / total) * ((total - taken) / (total - 1))) ** 0.5
    return int(min(max(round(rng.normal(mean, spread)), taken - bad, 0), good, taken))


def draw_matrix(rows: np.ndarray, shards: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Counts with row sums ``rows`` and column sums ``shards``, as a uniform shuffle would give them."""
    left, out = shards.tolist(), np.zeros((len(rows), len(shards)), np.int64)
    for i, n in enumerate(rows.tolist()):
        rest = sum(left)
        for j, good in enumerate(left):
            rest -= good
            out[i, j] = got = draw_cell(good, rest, n, rng)
            left[j] -= got
            n -= got
    return out


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... inside the shard) to every row.

    Shard sizes differ by one row at most and every arrangement of the rows
    is equally likely.  The table is written once with its rows numbered, so
    that repeated or null rows are told apart and a task that runs again
    deals its rows alike.  An empty table stays empty.
    """
    clash = {"shard", "slot"} & set(df.columns)
    if clash:
        raise ValueError(f"columns would be overwritten: {sorted(clash)}")
    rows = staged(df.select(F.struct(*df.columns).alias("_kept"), F.monotonically_increasing_id().alias("_row")), "shard-rows")
    total = rows.count()
    blocks = max(1, -(-total // BLOCK_ROWS))
    groups = min(GROUPS, blocks)
    dealt = (rows.withColumn("_block", F.pmod(F.xxhash64("_row", F.lit(seed)), F.lit(blocks)))
             .withColumn("_key", F.xxhash64("_row", F.lit(seed + 1))))
    counts = staged(dealt.groupBy("_block").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("group", F.col("_block") % groups), "shard-counts")

    group_rows = {r["group"]: r["n"] for r in counts.groupBy("group").agg(F.sum("n").alias("n")).collect()}
    sizes = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    order = sorted(group_rows)
    drawn = draw_matrix(np.array([group_rows[g] for g in order], np.int64), sizes, np.random.default_rng(seed))
    of_group = {g: row.tolist() for g, row in zip(order, drawn)}

    def inside(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("_block", ignore_index=True)
        matrix = draw_matrix(own["n"].to_numpy(), np.array(of_group[key[0]]), np.random.default_rng([seed, key[0]]))
        return pd.DataFrame({"_block": own["_block"], "_upto": matrix.cumsum(axis=1).tolist()})

    matrix = counts.groupBy("group").applyInPandas(inside, "_block bigint, _upto array<bigint>")
    place = F.row_number().over(Window.partitionBy("_block").orderBy("_key", "_row"))
    sent = (dealt.withColumn("_place", place).join(matrix, "_block")
            .withColumn("shard", F.size(F.filter("_upto", lambda upto: upto < F.col("_place"))).cast("int")))

    # The second permutation: a random key orders each shard, in ranges of the key small enough for one task.
    ranges = max(1, -(-total // (shards * BLOCK_ROWS)))
    sent = (sent.drop("_block", "_place", "_upto", "_key").withColumn("_key", F.xxhash64("_row", F.lit(seed + 2)))
            .withColumn("_range", F.floor((F.col("_key") / F.lit(2.0 ** 64) + 0.5) * ranges)))
    sent = staged(sent, "shard-sent")
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sent.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset")))
    local = F.row_number().over(Window.partitionBy("shard", "_range").orderBy("_key", "_row"))
    return (sent.withColumn("_local", local).join(offsets, ["shard", "_range"])
            .withColumn("slot", F.col("_offset") + F.col("_local") - 1)
            .select("_kept.*", "shard", "slot"))
