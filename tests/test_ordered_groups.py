"""Running totals and ranks in pieces against plain whole-group windows, with one very large group."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.operators import ordered_groups as G
from cartwheel.session import written

from tests.compare import rows_of


def _orders(spark):
    """Made-up orders: user 1 holds most rows, with repeated times, repeated values and nulls."""
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        t = base + dt.timedelta(hours=(i * 7) % 200)
        value = None if i % 37 == 0 else Decimal(i % 23) + Decimal("0.25")
        rows.append((1, i, t, value))
    for i in range(600, 640):
        user = None if i % 13 == 0 else 2 + i % 5
        t = None if i % 11 == 0 else base + dt.timedelta(days=i % 9)
        rows.append((user, i, t, Decimal(i % 4)))
    return spark.createDataFrame(rows, "user_id bigint, order_id bigint, created_at timestamp_ntz, "
                                       "order_value decimal(10,2)")


def test_running_sum_matches_window(spark):
    df = _orders(spark)
    for ties in (["created_at"], None):
        order = [F.col("created_at")] if ties else [F.col("created_at"), F.col("order_id")]
        got = G.running_sum(df, ["user_id"], order, "order_value", "run", ties, group_sum="total", group_count="n",
                            null_count="nulls", pieces=16)
        w = Window.partitionBy("user_id").orderBy(*order)
        w = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if ties
             else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        per_user = Window.partitionBy("user_id")
        want = (df.withColumn("run", F.sum("order_value").over(w)).withColumn("total", F.sum("order_value").over(per_user))
                .withColumn("n", F.count(F.lit(1)).over(per_user))
                .withColumn("nulls", F.count_if(F.col("order_value").isNull()).over(w)))
        assert got.schema["run"].dataType == want.schema["run"].dataType
        assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_rank_matches_window(spark):
    df = _orders(spark)
    order = [F.desc_nulls_first("order_value")]
    for group in (["user_id"], []):
        got = G.rank_in_group(df, group, ["order_value"], order, "r", "d", pieces=16)
        w = Window.partitionBy(*group).orderBy(*order)
        want = df.withColumn("r", F.rank().over(w)).withColumn("d", F.dense_rank().over(w))
        assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_no_piece_holds_most_of_a_skewed_group(spark, monkeypatch):
    """One user, values close together but for one that is very large, and many more users of some size."""
    pieces = []
    monkeypatch.setattr(G, "written", lambda df, purpose: pieces.append(written(df, purpose)) or pieces[-1])
    one = spark.range(20_000).select(F.lit(0).alias("user_id"), F.when(F.col("id") == 7, 10 ** 9).otherwise(F.col("id")).alias("v"))
    many = spark.range(60_000).select((1 + F.col("id") % 1_200).cast("int").alias("user_id"), F.col("id").alias("v"))
    df = one.unionByName(many)
    got = G.rank_in_group(df, ["user_id"], ["v"], [F.col("v")], "r", pieces=40)
    want = df.withColumn("r", F.rank().over(Window.partitionBy("user_id").orderBy("v")))
    assert got.exceptAll(want).isEmpty() and got.count() == 80_000
    assert pieces[0].groupBy("_piece").count().agg(F.max("count")).first()[0] < 6_000


def test_top_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 7), (3, 7), (4, None)], "k int, m int")
    assert sorted(r.k for r in G.top_ties(df, "m").collect()) == [2, 3]
    assert [r.k for r in G.top_ties(df, "m", nulls_first=True).collect()] == [4]
    assert sorted(r.k for r in G.top_ties(df.where("m IS NOT NULL"), "m", nulls_first=True).collect()) == [2, 3]
