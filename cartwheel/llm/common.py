"""Helpers shared by the corpus operators: tables, staging, hold-out folds, grouping by links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import fresh_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Largest table that is sent to every executor, in rows; larger ones are joined by a shuffle.
BROADCAST_ROWS = 200_000
#: Texts that Python holds at once.
TEXTS_AT_ONCE = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then read finished files: a lost executor costs no more
    than its own tasks, and nothing upstream is computed twice.
    """
    path = fresh_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged table for broadcasting when its counted rows are within ``rows``; else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= rows else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that positions and other letters stay as they are."""
    return F.translate(text, UPPER, LOWER)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often it is used.

    A plain column may be copied by the optimiser into every place that
    names it, even into the body of a loop over an array.
    """
    return F.get(F.transform(F.array(value), use), 0)


def fold(key: Column, folds: int = 5) -> Column:
    """A repeatable fold in ``[0, folds)`` from the CRC-32 of the key written as text; a null key counts as empty."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_columns_of_text(docs: DataFrame, added: dict[str, str], compute: Callable[[list[str | None]], list[tuple]]) -> DataFrame:
    """Add columns that Python computes from the column ``text``, a batch of rows at a time.

    ``added`` maps names to SQL types (``string``, ``double`` or
    ``bigint``); ``compute`` returns one tuple of their values per text.  A
    column of ``docs`` is never overwritten: a clash of names is an error.
    """
    if clash := sorted(set(added) & set(docs.columns)):
        raise ValueError(f"columns would be overwritten: {clash}")
    at, names = docs.columns.index("text"), [*docs.columns, *added]
    kinds = [{"string": pa.string(), "double": pa.float64(), "bigint": pa.int64()}[t] for t in added.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(k, TEXTS_AT_ONCE)
                values = zip(*compute(part.column(at).to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, values, kinds)], names=names)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"`{n}` {t}" for n, t in added.items()]
    return docs.mapInArrow(run, ", ".join(fields))


def text_draw() -> Column:
    """The number by which a text is drawn for a sample; a null text counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def distinct_sample(rows: DataFrame, most: int, by: str | None = None, draw: str | None = None) -> DataFrame:
    """About ``most`` distinct rows of ``rows`` (with a column ``text``), or as many for each value of ``by``; all if there are fewer.

    Texts are drawn by a hash, and copies count once, so a text that makes up
    a third of the table is one row here, drawn like any other.  When ``rows``
    come from a join, ``draw`` names a column with the ``text_draw`` of each
    text, added before it: then only the drawn texts go through the join.
    """
    drawn = F.col(draw) if draw else F.xxhash64("text")
    sizes = rows.groupBy(F.col(by) if by else F.lit("all")).agg(F.approx_count_distinct(drawn)).collect()
    share = F.lit(0.0)
    for value, size in sizes:
        share = F.when(F.col(by) == value if by else F.lit(True), min(1.0, most / max(1, size))).otherwise(share)
    return rows.where(F.pmod(drawn, F.lit(1 << 30)) < share * (1 << 30)).drop(*[draw] if draw else []).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``node`` and ``root``, one row per linked id.

    ``links`` has two bigint columns, ``a`` and ``b``, in any order.  Each
    pass points every id at the smallest id among its neighbours, first for
    larger neighbours and then for smaller ones, which keeps the number of
    links from growing and ends after about log(n) passes.  Minima are
    aggregated before they are joined back, so an id with very many links
    is never gathered in one task.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = staged(large, "links")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a")
        edges = staged(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionByName(low.select("a", F.col("m").alias("b"))).distinct(), "links")
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
