"""Parallel reads of query results from the operational relational database over JDBC.

The shop's operational tables live in a relational database.  A plain JDBC
read pulls a whole result through one connection in one task; here the
result is split into ranges of a numeric key column and each range is read
by its own task over its own connection, so a large table loads at the
speed of the cluster instead of one socket.

The key's range is fetched first with a single ``MIN``/``MAX`` query pushed
to the database; Spark then issues ``num_partitions`` range predicates
(the first and last open-ended, so no row is ever missed).  Ranges are even
in key space, so choose a key that is dense and evenly spread, such as a
serial id; ``partitions_for`` sizes the split from an expected row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per task that keep a range read well inside one executor's memory.
ROWS_PER_PARTITION = 2_000_000


def partitions_for(expected_rows: int, rows_per_partition: int = ROWS_PER_PARTITION,
                   max_partitions: int = 4096) -> int:
    """Number of range reads for a result of about ``expected_rows`` rows."""
    wanted = -(-max(expected_rows, 1) // rows_per_partition)
    return max(1, min(wanted, max_partitions))


def _subquery(query: str) -> str:
    return f"({query.strip().rstrip(';')}) source_query"


def key_bounds(spark: SparkSession, url: str, query: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest non-null key of the result, computed by the database."""
    bounds_sql = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {_subquery(query)}) key_bounds"
    row = (spark.read.format("jdbc").options(**(properties or {}))
           .option("url", url).option("dbtable", bounds_sql).load().first())
    if row is None or row["lo"] is None:
        return None, None
    return int(row["lo"]), int(row["hi"])


def read_relational_source(spark: SparkSession, url: str, query: str, key: str,
                           num_partitions: int = 64, properties: dict[str, str] | None = None,
                           fetch_size: int = 10_000) -> DataFrame:
    """The result of ``query`` read in ``num_partitions`` parallel ranges of the numeric ``key``.

    ``properties`` carries the driver class and credentials (``driver``,
    ``user``, ``password``); keep secrets in the cluster's secret store and
    pass them in, never in code.  Rows whose key is null are read by the
    first range, so the result is complete.  An empty result is read with a
    single unpartitioned query.
    """
    reader = (spark.read.format("jdbc").options(**(properties or {}))
              .option("url", url).option("dbtable", _subquery(query))
              .option("fetchsize", str(fetch_size)))
    lo, hi = key_bounds(spark, url, query, key, properties)
    if lo is None:
        return reader.load()
    parts = max(1, min(num_partitions, hi - lo + 1))
    return (reader.option("partitionColumn", key).option("lowerBound", str(lo))
            .option("upperBound", str(hi + 1)).option("numPartitions", str(parts)).load())
