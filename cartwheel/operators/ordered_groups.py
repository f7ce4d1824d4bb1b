"""Running totals and ranks inside groups without sending a large group to one task.

A window ``PARTITION BY user ORDER BY t`` sorts each group inside a single
task, so one user holding a third of all orders would stall the whole job.
Here all rows are range-partitioned by group and order together: Spark cuts
the sorted rows into pieces of about equal size, inside a group wherever a
piece is full.  Each piece is summed on its own, and the totals of the same
group's earlier pieces are added.  Every group follows this one rule.

Where rows with equal order values share a result (ranks, SQL's default
``RANGE`` frame), they are totalled first, so ties cannot fill a piece either.
Nulls are a group, and an order value, like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import written


def _accumulate(rows: DataFrame, group: list[str], order: list[Column], sums: list[str], pieces: int | None) -> DataFrame:
    """Add, for each column of ``sums``, its total up to each row (``<s>_upto``) and over the row's group (``<s>_all``).

    The pieces are written before they are used, because Spark may draw
    other borders when it computes them again.
    """
    by = [*map(F.col, group), *order]
    dealt = rows.repartitionByRange(pieces, *by) if pieces else rows.repartitionByRange(*by)
    dealt = written(dealt.withColumn("_piece", F.spark_partition_id()), "ordered-rows")
    dealt = dealt.withColumn("_part", F.struct(*group, "_piece"))

    per_piece = dealt.groupBy("_part").agg(*[F.sum(s).alias(s) for s in sums])
    whole = Window.partitionBy(*[F.col(f"_part.{g}") for g in group])
    earlier = whole.orderBy("_part._piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_piece.select("_part", *[F.sum(s).over(earlier).alias(f"{s}_before") for s in sums],
                               *[F.sum(s).over(whole).alias(f"{s}_all") for s in sums])

    so_far = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = dealt.select("*", *[F.sum(s).over(so_far).alias(f"{s}_here") for s in sums]).join(offsets, "_part")
    for s in sums:
        here, before = F.col(f"{s}_here"), F.col(f"{s}_before")
        out = out.withColumn(f"{s}_upto", F.coalesce(here + before, here, before))
    return out.drop("_part", "_piece", *[f"{s}_{x}" for s in sums for x in ("here", "before")])


def _join_back(df: DataFrame, positions: DataFrame, columns: list[str], added: list[Column]) -> DataFrame:
    """Give every row of ``df`` what was computed for its values of ``columns``; structs make nulls equal."""
    found = positions.select(F.struct(*columns).alias("_at"), *added)
    return df.withColumn("_at", F.struct(*columns)).join(found, "_at").drop("_at")


def running_sum(df: DataFrame, group: list[str], order: list[Column], value: str, name: str, ties: list[str] | None = None,
                group_sum: str | None = None, group_count: str | None = None, null_count: str | None = None,
                pieces: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` from the group's first row in ``order`` up to this row.

    ``ties`` names the columns that ``order`` sorts by, if rows with equal
    values there share one sum (SQL's default ``RANGE`` frame); without it
    the sum ends at each row itself.  Nulls are skipped; the sum is null
    while every value so far is null.  ``group_sum`` and ``group_count``
    name optional whole-group columns, and ``null_count`` a running count of
    null values.  ``pieces`` fixes how many pieces the rows are cut into;
    by default Spark's shuffle settings decide.
    """
    kind = df.select(F.sum(value)).schema[0].dataType
    measures = {"_s": F.col(value), "_n": F.lit(1), "_z": F.col(value).isNull().cast("int")}
    wanted = {name: F.col("_s_upto").cast(kind), group_sum: F.col("_s_all").cast(kind),
              group_count: F.col("_n_all").cast("bigint"), null_count: F.col("_z_upto").cast("bigint")}
    added = [column.alias(label) for label, column in wanted.items() if label]
    if ties is None:
        rows = df.select("*", *[m.alias(s) for s, m in measures.items()])
        return _accumulate(rows, group, order, list(measures), pieces).select(*df.columns, *added)
    at = [*group, *ties]
    rows = df.groupBy(*at).agg(*[F.sum(m).alias(s) for s, m in measures.items()])
    return _join_back(df, _accumulate(rows, group, order, list(measures), pieces), at, added)


def rank_in_group(df: DataFrame, group: list[str], by: list[str], order: list[Column], name: str | None,
                  dense_name: str | None = None, pieces: int | None = None) -> DataFrame:
    """Add ``name``: ``rank()`` within the group in ``order`` (1 + rows strictly before, ties share).

    ``by`` names the columns that ``order`` sorts by.  ``dense_name`` adds
    ``dense_rank()`` (1 + distinct values strictly before).  An empty
    ``group`` ranks the whole frame.
    """
    at = [*group, *by]
    rows = df.groupBy(*at).agg(F.count(F.lit(1)).alias("_n")).withColumn("_d", F.lit(1))
    ranks = {name: F.col("_n_upto") - F.col("_n") + 1, dense_name: F.col("_d_upto")}
    return _join_back(df, _accumulate(rows, group, order, ["_n", "_d"], pieces), at,
                      [rank.cast("int").alias(label) for label, rank in ranks.items() if label])


def top_ties(df: DataFrame, measure: str, nulls_first: bool = False) -> DataFrame:
    """Rows whose ``measure`` is the largest, ties kept; with ``nulls_first`` a null beats every value.

    Both the maximum and the null count are scalar subqueries, so this is
    a filter over the distributed rows instead of a rank over one task.
    """
    top = df.agg(F.max(measure)).scalar()
    best = F.col(measure) == top
    if nulls_first:
        nulls = df.agg(F.count_if(F.col(measure).isNull())).scalar()
        best = F.when(nulls > 0, F.col(measure).isNull()).otherwise(F.coalesce(best, F.lit(False)))
    return df.where(best)
