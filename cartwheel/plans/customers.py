"""Customers: who they are across accounts, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.session import fresh_run_dir
from cartwheel.sinks.snapshots import SnapshotStore
from cartwheel.sources.tables import ShopTables


def surviving_accounts(users: DataFrame) -> DataFrame:
    """``user_id``, ``customer_id`` (the highest id that shares the e-mail address) and ``accounts`` of every user.

    Addresses are equal when they differ only in case and surrounding
    spaces; a null or blank one belongs to no one else.
    """
    address = F.lower(F.trim("email"))
    # An account without an address gets a key of its own, which no trimmed address can equal.
    keyed = users.select(F.col("id").alias("user_id"),
                         F.when(address != "", address).otherwise(F.concat(F.lit(" "), F.col("id").cast("string"))).alias("_key"))
    found = keyed.groupBy("_key").agg(F.max("user_id").alias("customer_id"), F.count(F.lit(1)).alias("accounts"))
    return keyed.join(found, "_key").select("user_id", "customer_id", "accounts")


def moved_to_survivors(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``rows`` with each ``user_id`` replaced by its surviving account; unknown users stay as they are."""
    merged = accounts.where("user_id <> customer_id").select("user_id", "customer_id")
    return (rows.join(merged, "user_id", "left").withColumn("user_id", F.coalesce("customer_id", "user_id"))
            .select(*rows.columns))


def merge_duplicate_users(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish which account survives for every user, together with the orders and addresses moved to it; return the accounts."""
    t = ShopTables(spark, root)
    store = SnapshotStore(spark, store_root or fresh_run_dir(spark, "merged-users"))
    version = store.new_version()
    store.write(version, "accounts", surviving_accounts(t.shop_users))
    accounts = store.read("accounts", version)
    store.write_all(version, {"orders": moved_to_survivors(t.shop_orders, accounts),
                              "addresses": moved_to_survivors(t.addresses, accounts)})
    store.publish(version)
    return accounts


def retention(orders: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many of those customers bought again, and their share.

    A customer is reduced to the months they bought in before anything is
    compared, so one with very many orders is a short list like the others.
    """
    month = F.year("created_at") * 12 + F.month("created_at") - 1
    bought = (orders.where(F.col("status").isin(*schemas.VALID_ORDER_STATUSES) & F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.collect_set(month).alias("months")))
    first = F.array_min("months")
    counted = (bought.select(first.alias("first"), F.explode(F.transform("months", lambda m: m - first)).alias("months_later"))
               .groupBy("first", "months_later").agg(F.count(F.lit(1)).alias("customers")))
    sizes = counted.where("months_later = 0").select("first", F.col("customers").alias("cohort_size"))
    label = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return counted.join(sizes, "first").select(
        label.alias("cohort_month"), "months_later", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in the months after."""
    return retention(ShopTables(spark, root).shop_orders)


CUSTOMER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT user_id, date_trunc('month', created_at) AS m FROM shop_orders
           WHERE status IN ('paid', 'shipped', 'delivered')),
f AS (SELECT user_id, min(m) AS first FROM p GROUP BY user_id),
s AS (SELECT first, count(*) AS size FROM f GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(date_diff('month', first, m) AS INTEGER) AS months_later,
       count(*) AS customers, any_value(size) AS cohort_size, count(*) / any_value(size) AS retention
FROM p JOIN f USING (user_id) JOIN s USING (first) GROUP BY first, m
"""

MERGE_DUPLICATE_USERS_SQL = """
SELECT id AS user_id, max(id) OVER w AS customer_id, count(*) OVER w AS accounts
FROM shop_users
WINDOW w AS (PARTITION BY CASE WHEN trim(email) <> '' THEN lower(trim(email)) ELSE ' ' || CAST(id AS VARCHAR) END)
"""
