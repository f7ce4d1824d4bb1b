"""First-pull views of the landed feeds and their nested arrays.

The catalogue and cart feeds may send a record again (an identical copy, or
a later pull with new values).  The loaded model keeps the first pull of
each id, exactly as an insert-if-absent in pull order would.  ``min_by`` is
a declarative aggregate, so Spark reduces repeats on the map side before
the shuffle and a popular id never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import parse_iso_instant


def earliest_records(feed: DataFrame, key: str = "id", order: str = "fetched_at",
                     columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the record with the smallest ``order`` value.

    Rows equal in key and order are copies, so any of them may be kept.
    ``columns`` names the fields to carry (all by default): a job that needs
    only a price should not read and shuffle every nested review.
    """
    others = [c for c in (columns or feed.columns) if c != key]
    picked = feed.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def catalogue(product_feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Products as first pulled: id and ``columns`` (default fetched_at, title, price, reviews)."""
    return earliest_records(product_feed, columns=columns)


def rated_catalogue(product_feed: DataFrame) -> DataFrame:
    """Products as first pulled with only the ratings of their reviews: id, title, price, reviews.

    Review text is dropped before the pick, so questions about ratings never
    shuffle comments.
    """
    slim = product_feed.select(  # a path, which Spark prunes the scan to; it reads whole structs for a lambda over them
        "id", "fetched_at", "title", "price",
        F.transform(F.col("reviews.rating"), lambda rating: F.struct(rating.alias("rating"))).alias("reviews"))
    return earliest_records(slim, columns=["title", "price", "reviews"])


def reviewer_emails(product_feed: DataFrame) -> DataFrame:
    """``reviewer_email`` of every review of the products as first pulled, without reading the reviews' text; nulls drop out."""
    first = earliest_records(product_feed.select("id", "fetched_at", F.col("reviews.reviewerEmail").alias("emails")))
    return first.select(F.explode("emails").alias("reviewer_email")).where("reviewer_email is not null")


def carts(cart_feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Carts as first pulled: id and ``columns`` (default fetched_at, userId, products)."""
    return earliest_records(cart_feed, columns=columns)


def cart_lines(cart_records: DataFrame) -> DataFrame:
    """One row per element of each cart's products array, in array order.

    Columns: cart_id, user_id, position (0-based), product_id, title, price,
    quantity.  A product repeated within a cart stays as separate rows.
    """
    return cart_records.select(
        F.col("id").alias("cart_id"), F.col("userId").alias("user_id"),
        F.posexplode("products").alias("position", "line"),
    ).select(
        "cart_id", "user_id", F.col("position").cast("int").alias("position"),
        F.col("line.id").alias("product_id"), F.col("line.title").alias("title"),
        F.col("line.price").alias("price"), F.col("line.quantity").alias("quantity"),
    )


def cart_quantities(cart_feed: DataFrame) -> DataFrame:
    """The lines of the carts as first pulled, without reading their titles and prices: cart_id, position, product_id, quantity."""
    first = earliest_records(cart_feed.select("id", "fetched_at", F.col("products.id").alias("product_ids"),
                                              F.col("products.quantity").alias("quantities")), columns=["product_ids", "quantities"])
    line = F.posexplode(F.arrays_zip("product_ids", "quantities")).alias("position", "line")
    return first.select(F.col("id").alias("cart_id"), line).select(
        "cart_id", F.col("position").cast("int").alias("position"), F.col("line.product_ids").alias("product_id"),
        F.col("line.quantities").alias("quantity"))


def review_elements(products: DataFrame) -> DataFrame:
    """One row per element of each product's reviews array; none for a null or empty array.

    Columns: product_id, position, rating, comment, date_text, review_date,
    reviewer_email.
    """
    return products.select(
        F.col("id").alias("product_id"), F.posexplode("reviews").alias("position", "r"),
    ).select(
        "product_id", F.col("position").cast("int").alias("position"),
        F.col("r.rating").alias("rating"), F.col("r.comment").alias("comment"),
        F.col("r.date").alias("date_text"), parse_iso_instant(F.col("r.date")).alias("review_date"),
        F.col("r.reviewerEmail").alias("reviewer_email"),
    )


def review_stats(products: DataFrame) -> DataFrame:
    """Per product, from its own reviews array and without a shuffle.

    review_count = array size (null ratings included), rating_sum and
    rating_n over the non-null ratings.
    """
    rated = F.filter(F.coalesce("reviews", F.array()), lambda r: r["rating"].isNotNull())
    return products.select(
        "id", "title", "price",
        F.size(F.coalesce("reviews", F.array())).alias("review_count"),
        F.aggregate(rated, F.lit(0).cast("bigint"), lambda acc, r: acc + r["rating"]).alias("rating_sum"),
        F.size(rated).cast("bigint").alias("rating_n"),
    )


def email_owner(users: DataFrame) -> DataFrame:
    """email -> the highest user id holding exactly that email (case and blanks count)."""
    return (users.where(F.col("email").isNotNull())
            .groupBy("email").agg(F.max("id").alias("user_id")))
