"""Constraint-check jobs over the landed shop tables, with their plain-SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import quality as Q
from cartwheel.sources.tables import ShopTables

LANDED_TABLES = [
    "shop_users", "addresses", "product_feed", "cart_feed", "shop_orders", "order_items", "payments",
    "shipments", "shipment_status", "inventory", "warehouses", "couriers",
]


def landed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = ShopTables(spark, root)
    return {name: t.table(name) for name in LANDED_TABLES}


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated ids in the keyed landed tables."""
    return Q.check_primary_keys(landed_tables(spark, root), Q.LANDED_KEYED_TABLES)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned references on every edge of the landed model."""
    return Q.check_foreign_keys(landed_tables(spark, root), Q.LANDED_FOREIGN_KEYS)


def check_enum_domains(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the status, method and vehicle domains."""
    return Q.check_enum_domains(landed_tables(spark, root), Q.LANDED_ENUMS)


def check_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Over-long strings and prices that do not fit decimal(10,2)."""
    return Q.check_column_types(landed_tables(spark, root), Q.LANDED_LENGTH_LIMITS, Q.LANDED_MONEY_COLUMNS)


def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v + "'" for v in values)


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id, count(*) AS occurrences FROM {t} GROUP BY id "
    f"HAVING id IS NULL OR count(*) > 1" for t in Q.LANDED_KEYED_TABLES)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS child_column, '{p}.{pc}' AS parent_column, "
    f"CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT x.{cc}) AS orphan_values "
    f"FROM {c} x WHERE x.{cc} IS NOT NULL AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) "
    f"HAVING count(*) > 0" for c, cc, p, pc in Q.LANDED_FOREIGN_KEYS)

CHECK_ENUM_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS column_name, {c} AS value, count(*) AS offending_rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({_sql_list(d)}) GROUP BY {c}"
    for t, cols in Q.LANDED_ENUMS.items() for c, d in cols.items())

CHECK_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}.{c}' AS column_name, count(*) AS violations, CAST(max(length({c})) AS INTEGER) AS longest "
     f"FROM {t} WHERE length({c}) > {n} HAVING count(*) > 0"
     for t, cols in Q.LANDED_LENGTH_LIMITS.items() for c, n in cols.items()]
    + [f"SELECT '{t}.{c}' AS column_name, count(*) AS violations, CAST(NULL AS INTEGER) AS longest "
       f"FROM {t} WHERE abs({c}) >= 100000000 HAVING count(*) > 0"
       for t, cols in Q.LANDED_MONEY_COLUMNS.items() for c in cols])
