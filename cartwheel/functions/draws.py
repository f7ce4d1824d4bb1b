"""Repeatable pseudo-random draws and stable document ids.

``rand(seed)`` depends on how rows are split into partitions, so a rerun on a
different cluster would draw differently.  Every draw here is instead a hash
of ``(seed, tag, key)``: the same inputs give the same value on any
partitioning and in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2 ** 32)


def draw_key(seed: int, tag: str, *keys: Column) -> Column:
    parts = [F.lit(str(seed)), F.lit(tag)] + [k.cast("string") for k in keys]
    return F.concat_ws(":", *parts)


def uniform(seed: int, tag: str, *keys: Column) -> Column:
    """A value in [0, 1) from the first 8 hex digits of MD5(seed:tag:key...)."""
    h = F.substring(F.md5(draw_key(seed, tag, *keys)), 1, 8)
    return F.conv(h, 16, 10).cast("bigint") / F.lit(_TWO_32)


def hash_bits(seed: int, tag: str, *keys: Column) -> Column:
    """The first 15 hex digits of MD5(seed:tag:key...) as a non-negative bigint."""
    h = F.substring(F.md5(draw_key(seed, tag, *keys)), 1, 15)
    return F.conv(h, 16, 10).cast("bigint")


def uniform_int(seed: int, tag: str, low: int, high: int, *keys: Column) -> Column:
    """A whole number from ``low`` to ``high`` inclusive."""
    span = high - low + 1
    return (F.floor(uniform(seed, tag, *keys) * span) + low).cast("int")


def weighted_choice(u: Column, weights: list[tuple[str, float]]) -> Column:
    """The label whose cumulative-weight interval holds ``u`` (last label absorbs rounding)."""
    total = sum(w for _, w in weights)
    expr = None
    acc = 0.0
    for label, weight in weights[:-1]:
        acc += weight / total
        expr = F.when(u < acc, label) if expr is None else expr.when(u < acc, label)
    last = weights[-1][0]
    return F.lit(last) if expr is None else expr.otherwise(last)


def document_id(collection: str, key: Column) -> Column:
    """A stable 24-character lower-case hex id for the document of ``key``.

    It is a function of collection and source key only, so every collection
    can be built in parallel and a rerun yields the same ids.
    """
    return F.when(key.isNotNull(), F.substring(F.md5(F.concat_ws(":", F.lit(collection), key.cast("string"))), 1, 24))
