"""A copy of users, addresses and reviews that names nobody and still joins as the original does."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import fresh_run_dir
from cartwheel.sinks.snapshots import SnapshotStore
from cartwheel.sources.tables import ShopTables

BLOCK = 64  # bytes that SHA-256 reads at a time


def keyed_alias(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text as 64 hex digits: equal for equal texts, and nobody without ``secret`` can test a guess.  Null stays null."""
    if len(secret) > BLOCK:
        raise ValueError(f"the secret has more than {BLOCK} bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret.ljust(BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def shared_copy(t: ShopTables, secret: bytes) -> dict[str, DataFrame]:
    """The three tables to hand out: aliases for e-mail addresses; no names, password hashes, streets or postal codes."""
    reviews = F.transform("reviews", lambda r: r.withField("reviewerEmail", keyed_alias(r["reviewerEmail"], secret)))
    return {
        "shop_users": t.shop_users.drop("first_name", "last_name", "password_hash").withColumn("email", keyed_alias(F.col("email"), secret)),
        "addresses": t.addresses.drop("street", "postal_code"),
        "product_feed": t.product_feed.withColumn("reviews", reviews),
    }


def share_shop_data(spark: SparkSession, root: str, store_root: str | None = None, secret: bytes | None = None) -> DataFrame:
    """Publish the copy and count, from the copy as written, the reviews of every user.

    A new secret is drawn for each copy unless one is given, so aliases of
    two copies can't be matched.  It is never written with the copy.
    """
    store = SnapshotStore(spark, store_root or fresh_run_dir(spark, "shared-copy"))
    version = store.new_version()
    store.write_all(version, shared_copy(ShopTables(spark, root), secret or secrets.token_bytes(32)))
    store.publish(version)
    written = (store.read("product_feed", version).select(F.explode("reviews.reviewerEmail").alias("email_alias"))
               .groupBy("email_alias").agg(F.count(F.lit(1)).alias("reviews")))
    users = store.read("shop_users", version).select(F.col("id").alias("user_id"), F.col("email").alias("email_alias"))
    return users.join(written, "email_alias", "left").select("user_id", "email_alias", F.coalesce("reviews", F.lit(0)).alias("reviews"))


#: The same counts by address in the original.
REVIEWS_BY_ADDRESS_SQL = """
WITH r AS (SELECT e.reviewerEmail AS email, count(*) AS n FROM (SELECT unnest(reviews) AS e FROM product_feed) GROUP BY 1)
SELECT u.id AS user_id, coalesce(r.n, 0) AS reviews FROM shop_users u LEFT JOIN r ON r.email = u.email
"""
