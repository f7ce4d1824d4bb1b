"""Constraint checks as distributed queries: keys, references, domains, types.

Parquet tables enforce no primary key, reference, check or length
constraint, so each constraint becomes a query that returns its violations;
an empty result means the constraint holds.  The checks take a dict of
tables and a specification, so the same code validates the landed shop
tables and the loaded sixteen-table model.

Every check aggregates before it joins: a child column is first reduced to
its distinct values with counts, and only those meet the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas

# Specifications over the landed shop tables -----------------------------------------

LANDED_KEYED_TABLES = [
    "shop_users", "addresses", "shop_orders", "order_items", "payments", "shipments",
    "shipment_status", "inventory", "warehouses", "couriers",
]

# (child table, child column, parent table, parent column)
LANDED_FOREIGN_KEYS = [
    ("addresses", "user_id", "shop_users", "id"),
    ("shop_orders", "user_id", "shop_users", "id"),
    ("shop_orders", "delivery_address_id", "addresses", "id"),
    ("shop_orders", "cart_id", "cart_feed", "id"),
    ("order_items", "order_id", "shop_orders", "id"),
    ("payments", "order_id", "shop_orders", "id"),
    ("shipments", "order_id", "shop_orders", "id"),
    ("order_items", "product_id", "product_feed", "id"),
    ("inventory", "product_id", "product_feed", "id"),
    ("shipments", "courier_id", "couriers", "id"),
    ("shipments", "origin_warehouse_id", "warehouses", "id"),
    ("inventory", "warehouse_id", "warehouses", "id"),
    ("shipment_status", "shipment_id", "shipments", "id"),
]

LANDED_ENUMS = {
    "shop_orders": {"status": schemas.ORDER_STATUSES},
    "payments": {"method": schemas.PAYMENT_METHODS, "status": schemas.PAYMENT_STATUSES},
    "couriers": {"vehicle_type": schemas.VEHICLE_TYPES},
    "shipment_status": {"status": schemas.EVENT_STATUSES},
}

LANDED_LENGTH_LIMITS = {
    "shop_users": {"first_name": 50, "last_name": 50, "email": 100, "password_hash": 255},
    "addresses": {"street": 200, "city": 100, "postal_code": 20, "country": 100},
    "product_feed": {"title": 100},
    "shop_orders": {"status": 20},
    "payments": {"method": 20, "transaction_id": 100, "status": 20},
    "couriers": {"full_name": 100, "phone": 20, "vehicle_type": 10},
    "warehouses": {"name": 100, "city": 100, "address": 200},
    "shipments": {"tracking_number": 50},
    "shipment_status": {"status": 20, "location": 200},
}

LANDED_MONEY_COLUMNS = {"product_feed": ["price"]}


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else empty


# Checks ---------------------------------------------------------------------------------

def check_primary_keys(tables: dict[str, DataFrame], keyed: list[str], key: str = "id") -> DataFrame:
    """One row per table and key value that is null or held by more than one row."""
    spark = next(iter(tables.values())).sparkSession
    frames = [
        tables[name].groupBy(F.col(key).cast("bigint").alias("id"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("id").isNull() | (F.col("occurrences") > 1))
        .select(F.lit(name).alias("table_name"), "id", "occurrences")
        for name in keyed
    ]
    return _union(frames, spark.createDataFrame([], "table_name string, id bigint, occurrences bigint"))


def check_foreign_keys(tables: dict[str, DataFrame], edges: list[tuple[str, str, str, str]]) -> DataFrame:
    """One row per reference edge with orphans: child rows and distinct values with no parent."""
    spark = next(iter(tables.values())).sparkSession
    frames = []
    for child, ccol, parent, pcol in edges:
        values = (tables[child].where(F.col(ccol).isNotNull())
                  .groupBy(F.col(ccol).alias("_v")).agg(F.count(F.lit(1)).alias("_rows")))
        parents = tables[parent].select(F.col(pcol).alias("_v"))
        orphans = values.join(parents, "_v", "left_anti")
        frames.append(orphans.agg(F.sum("_rows").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values"))
                      .where(F.col("orphan_values") > 0)
                      .select(F.lit(f"{child}.{ccol}").alias("child_column"),
                              F.lit(f"{parent}.{pcol}").alias("parent_column"),
                              F.col("orphan_rows").cast("bigint").alias("orphan_rows"), "orphan_values"))
    return _union(frames, spark.createDataFrame(
        [], "child_column string, parent_column string, orphan_rows bigint, orphan_values bigint"))


def check_enum_domains(tables: dict[str, DataFrame], enums: dict[str, dict[str, list[str]]]) -> DataFrame:
    """One row per column and distinct value outside its domain (exact comparison; null passes)."""
    spark = next(iter(tables.values())).sparkSession
    frames = [
        tables[table].where(F.col(column).isNotNull() & ~F.col(column).isin(*domain))
        .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("offending_rows"))
        .select(F.lit(f"{table}.{column}").alias("column_name"), "value", "offending_rows")
        for table, columns in enums.items() for column, domain in columns.items()
    ]
    return _union(frames, spark.createDataFrame([], "column_name string, value string, offending_rows bigint"))


def check_column_types(tables: dict[str, DataFrame], limits: dict[str, dict[str, int]],
                       money: dict[str, list[str]]) -> DataFrame:
    """One row per column with over-long strings, or money that does not fit decimal(10,2).

    Lengths are in characters (code points), blanks included.  All columns of
    a table are measured in one pass over it.
    """
    spark = next(iter(tables.values())).sparkSession
    frames = []
    for table in sorted(set(limits) | set(money)):
        aggs, names = [], []
        for column, limit in limits.get(table, {}).items():
            length = F.length(F.col(column))
            aggs += [F.count_if(length > limit).alias(f"v{len(names)}"),
                     F.max(F.when(length > limit, length)).alias(f"l{len(names)}")]
            names.append(f"{table}.{column}")
        for column in money.get(table, []):
            aggs += [F.count_if(F.abs(F.col(column)) >= schemas.MONEY_LIMIT).alias(f"v{len(names)}"),
                     F.lit(None).cast("int").alias(f"l{len(names)}")]
            names.append(f"{table}.{column}")
        stats = tables[table].agg(*aggs)
        per_column = F.explode(F.array(*[
            F.struct(F.lit(n).alias("column_name"), F.col(f"v{i}").alias("violations"),
                     F.col(f"l{i}").alias("longest")) for i, n in enumerate(names)])).alias("c")
        frames.append(stats.select(per_column).select("c.*").where(F.col("violations") > 0))
    return _union(frames, spark.createDataFrame([], "column_name string, violations bigint, longest int"))


# Per-row flags, used when a whole batch is validated --------------------------------------

def rows_breaking_references(tables: dict[str, DataFrame], child: str,
                             edges: list[tuple[str, str, str, str]]) -> DataFrame:
    """Rows of ``child`` with at least one non-null reference that has no parent.

    Each reference is a correlated ``EXISTS`` that Spark plans as an
    existence join: the child streams through once per edge with no
    de-duplication of the parent keys and no fan-out, and a small parent
    side is broadcast by Spark's own size check.
    """
    def orphan(ccol: str, parent: str, pcol: str) -> Column:
        found = tables[parent].where(F.col(pcol) == F.col(ccol).outer()).exists()
        return F.col(ccol).isNotNull() & ~found

    broken = reduce(lambda a, b: a | b, [orphan(c, p, pc) for ch, c, p, pc in edges if ch == child])
    return tables[child].agg(F.count_if(broken).cast("bigint").alias("violations"))

def _row_flags(enums: dict[str, list[str]], limits: dict[str, int], money: list[str]) -> tuple[Column, Column]:
    """(enum broken, type broken) per row; each is false when the table has no such constraint."""
    enum_conds = [F.col(c).isNotNull() & ~F.col(c).isin(*d) for c, d in enums.items()]
    type_conds = [F.coalesce(F.length(F.col(c)) > n, F.lit(False)) for c, n in limits.items()]
    type_conds += [F.coalesce(F.abs(F.col(c)) >= schemas.MONEY_LIMIT, F.lit(False)) for c in money]
    anyof = lambda conds: reduce(lambda a, b: a | b, conds) if conds else F.lit(False)
    return anyof(enum_conds), anyof(type_conds)


def table_row_checks(df: DataFrame, keyed: bool, enums: dict[str, list[str]], limits: dict[str, int],
                     money: list[str], key: str = "id") -> DataFrame:
    """(check, violations) for the key, enum and type checks of one table, in one pass over it.

    Rows are first reduced per key value (a partial aggregation, so a
    repeated key never gathers in one task) carrying their enum and type
    flags; a second tiny aggregation gives the three counts.
    """
    enum_bad, type_bad = _row_flags(enums, limits, money)
    flagged = df.select(F.col(key).alias("_k") if keyed else F.lit(0).alias("_k"),
                        enum_bad.alias("_e"), type_bad.alias("_t"))
    per_key = flagged.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_e").alias("_e"),
                                        F.count_if("_t").alias("_t"))
    broken_key = F.col("_k").isNull() | (F.col("_n") > 1) if keyed else F.lit(False)
    totals = per_key.agg(F.coalesce(F.sum(F.when(broken_key, F.col("_n"))), F.lit(0)).alias("primary_key"),
                         F.coalesce(F.sum("_e"), F.lit(0)).alias("enum"),
                         F.coalesce(F.sum("_t"), F.lit(0)).alias("type"))
    checks = (["primary_key"] if keyed else []) + (["enum"] if enums else []) + (["type"] if limits or money else [])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("violations"))
                               for c in checks])).alias("r")
    return totals.select(rows).select("r.*")


def batch_report(tables: dict[str, DataFrame], keyed: list[str], edges, enums, limits, money,
                 parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per table and check with at least one offending row; a row counts once per check.

    Each table is read once for its key, enum and type checks together,
    and once more per table with references, which may lead to ``parents``,
    tables that are not checked themselves.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    order = ["primary_key", "foreign_key", "enum", "type"]
    for name in tables:
        has_rows = name in keyed or name in enums or name in limits or name in money
        if has_rows:
            parts.append(table_row_checks(tables[name], name in keyed, enums.get(name, {}), limits.get(name, {}),
                                          money.get(name, [])).select(F.lit(name).alias("table_name"),
                                                                      "check", "violations"))
        if any(e[0] == name for e in edges):
            parts.append(rows_breaking_references({**(parents or {}), **tables}, name, edges).select(
                F.lit(name).alias("table_name"), F.lit("foreign_key").alias("check"), "violations"))
    report = _union(parts, spark.createDataFrame([], "table_name string, check string, violations bigint"))
    rank = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("check"))
    return report.where(F.col("violations") > 0).orderBy("table_name", rank).select(
        "table_name", "check", "violations")
