"""The business questions asked of the nested document collections.

Each question reads the collections the way a document store would: it
unwinds embedded arrays, groups on nested fields and looks other
collections up by document id.  The collections are assembled from the
landed tables with only the parts the question reads (see
``documents.docs_orders``); on a store that already holds them the same
functions run on the stored DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.numeric import ratio_half_even
from cartwheel.operators import documents as D
from cartwheel.operators import feeds
from cartwheel.operators import ordered_groups as G
from cartwheel.plans.relational import TIER_ORDER, tier_expr, tier_rank
from cartwheel.schemas import PLACEHOLDER_FIRST_NAME, VALID_ORDER_STATUSES
from cartwheel.sources.tables import ShopTables


def _not_placeholder(first_name):
    """Not-equal that keeps nulls, as document filters compare: a null first name is kept."""
    return ~F.coalesce(first_name == PLACEHOLDER_FIRST_NAME, F.lit(False))


# Couriers ----------------------------------------------------------------------------

def courier_status_from(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    events = orders.select(F.col("shipment.courier_id").alias("courier_doc"),
                           F.explode("shipment.status_history").alias("e"))
    per = events.groupBy("courier_doc").agg(
        *[F.count_if(F.col("e.status") == w).alias(w) for w in ("delivered", "in_transit", "pending", "rejected")],
        F.count(F.lit(1)).alias("total"))
    c = couriers.select(F.col("_id").alias("courier_doc"), F.col("source_id").alias("courier_id"),
                        F.col("full_name").alias("courier"))
    return (per.join(c, "courier_doc")
            .select("courier_id", "courier", "delivered", "in_transit", "pending", "rejected", "total")
            .orderBy(F.desc("delivered"), "courier_id"))


def courier_status_doc(spark: SparkSession, root: str) -> DataFrame:
    """Tracking events per courier by status, from each order's single embedded shipment."""
    t = ShopTables(spark, root)
    orders = D.docs_orders(t, items=False, payment=False, address=False)
    return courier_status_from(orders, D.docs_couriers(t.couriers))


def courier_ranking_from(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    per = (orders.where(F.col("shipment.courier_id").isNotNull())
           .groupBy(F.col("shipment.courier_id").alias("courier_doc"))
           .agg(F.count(F.lit(1)).alias("shipment_count")))
    c = couriers.select(F.col("_id").alias("courier_doc"), F.col("source_id").alias("courier_id"),
                        F.col("full_name").alias("courier"), F.col("company.name").alias("company"))
    return (per.join(c, "courier_doc").select("courier_id", "courier", "company", "shipment_count")
            .orderBy(F.desc("shipment_count"), "courier_id"))


def courier_ranking_doc(spark: SparkSession, root: str) -> DataFrame:
    """Orders shipped per courier from the order documents, joined to courier documents."""
    t = ShopTables(spark, root)
    orders = D.docs_orders(t, items=False, payment=False, history=False, address=False)
    return courier_ranking_from(orders, D.docs_couriers(t.couriers))


# Sales -----------------------------------------------------------------------------

def monthly_sales_from(orders: DataFrame) -> DataFrame:
    per = orders.groupBy(F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("discounted_total").alias("revenue"))
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return (per.select("month", "order_count", "revenue", prev.alias("previous_revenue"),
                       F.bround(F.col("revenue") - prev, 2).cast("decimal(21,2)").alias("difference"))
            .orderBy("month"))


def monthly_sales_doc(spark: SparkSession, root: str) -> DataFrame:
    """Orders and discounted revenue per 'yyyy-MM' month, against the previous month present."""
    t = ShopTables(spark, root)
    return monthly_sales_from(D.docs_orders(t, items=False, payment=False, shipment=False, address=False))


# Products ---------------------------------------------------------------------------

def _rating_parts(reviews_col: str = "reviews"):
    rated = F.filter(F.col(reviews_col), lambda r: r["rating"].isNotNull())
    return (F.aggregate(rated, F.lit(0).cast("bigint"), lambda acc, r: acc + r["rating"]),
            F.size(rated).cast("bigint"))


def top_products_from(products: DataFrame, k: int = 5) -> DataFrame:
    s, n = _rating_parts()
    return (products.where(F.size("reviews") > 0)
            .select("source_id", "title", "price", ratio_half_even(s, n, 2).alias("avg_rating"),
                    F.size("reviews").alias("review_count"))
            .orderBy(F.desc_nulls_last("price"), F.desc_nulls_last("avg_rating"), "source_id")
            .limit(k))


def top_products_doc(spark: SparkSession, root: str) -> DataFrame:
    """The five most expensive products whose documents hold reviews, with mean rating."""
    return top_products_from(D.docs_products(ShopTables(spark, root), ratings_only=True))


def product_tiers_from(orders: DataFrame, products: DataFrame,
                       premium_sales: float = 500, standard_sales: float = 200) -> DataFrame:
    lines = orders.select(F.explode("items").alias("i"))
    sales = (lines.groupBy(F.col("i.product_id").alias("_id"))
             .agg(F.sum(F.col("i.quantity") * F.col("i.price")).alias("sales_value")))
    s, n = _rating_parts()
    stock = F.aggregate(F.col("inventory"), F.lit(0).cast("bigint"),
                        lambda acc, i: acc + F.coalesce(i["stock_level"].cast("bigint") - i["reserved_quantity"],
                                                        F.lit(0).cast("bigint")))
    prods = (products.where(F.size("reviews") > 0)
             .select("_id", "source_id", "title", s.alias("rs"), n.alias("rn"), stock.alias("available_stock")))
    j = prods.join(sales, "_id")
    tier = tier_expr(F.col("rs"), F.col("rn"), F.col("sales_value"),
                     premium_sales=premium_sales, standard_sales=standard_sales)
    return (j.select("source_id", "title", F.col("sales_value").cast("decimal(31,2)").alias("sales_value"),
                     F.when(F.col("rn") > 0, F.col("rs") / F.col("rn")).alias("avg_rating"),
                     F.col("available_stock").cast("bigint").alias("available_stock"), tier.alias("tier"))
            .orderBy(tier_rank(F.col("tier")), F.desc_nulls_last("sales_value"), "source_id"))


def product_tiers_doc(spark: SparkSession, root: str) -> DataFrame:
    """Sold and reviewed products tiered from order-document lines and product-document arrays."""
    t = ShopTables(spark, root)
    orders = D.docs_orders(t, payment=False, shipment=False, address=False)
    return product_tiers_from(orders, D.docs_products(t, ratings_only=True))


# Customers ----------------------------------------------------------------------------

def top_spenders_from(orders: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    per = orders.groupBy(F.col("user_id").alias("_id")).agg(
        F.bround(F.sum("discounted_total"), 2).cast("decimal(20,2)").alias("total_spent"))
    u = users.where(_not_placeholder(F.col("first_name"))).select(
        "_id", F.col("source_id").alias("user_id"), "first_name", "last_name")
    return (per.join(u, "_id").select("user_id", "first_name", "last_name", "total_spent")
            .orderBy(F.desc_nulls_last("total_spent"), "user_id").limit(k))


def top_spenders_doc(spark: SparkSession, root: str) -> DataFrame:
    """The five users, by id, with the highest discounted spend, leaving out placeholders."""
    t = ShopTables(spark, root)
    orders = D.docs_orders(t, items=False, payment=False, shipment=False, address=False)
    return top_spenders_from(orders, D.docs_users(t.shop_users, t.addresses))


def running_spend_from(orders: DataFrame, users: DataFrame, min_orders: int = 2) -> DataFrame:
    u = users.where(_not_placeholder(F.col("first_name"))).select(
        F.col("_id").alias("user_id"), F.col("source_id").alias("user_source_id"), "first_name", "last_name")
    v = (orders.where(F.col("status").isin(*VALID_ORDER_STATUSES))
         .select("user_id", F.col("source_id").alias("order_id"), "created_at",
                 F.col("discounted_total").alias("order_value"))
         .join(u, "user_id"))
    cents = lambda c: (c * 100).cast("decimal(38,0)")
    j = G.running_sum(v, ["user_id"], [F.col("created_at"), F.col("order_id")], "order_value", "_run",
                      group_sum="_total", group_count="_n", null_count="_nulls")
    j = j.where(F.col("_n") >= min_orders)
    pct = F.when(F.col("_total") != 0,
                 (cents(F.col("order_value")) * 100).cast("double") / cents(F.col("_total")).cast("double"))
    return (j.select("first_name", "last_name", F.col("user_source_id").alias("user_id"), "order_id",
                     "created_at", "order_value",
                     F.when(F.col("_nulls") == 0, F.col("_run")).cast("decimal(20,2)").alias("running_total"),
                     pct.alias("pct_of_total"))
            .orderBy(F.asc_nulls_first("first_name"), "created_at", "order_id"))


def running_spend_doc(spark: SparkSession, root: str) -> DataFrame:
    """Running discounted spend and share of total for users with at least two valid orders."""
    t = ShopTables(spark, root)
    orders = D.docs_orders(t, items=False, payment=False, shipment=False, address=False)
    return running_spend_from(orders, D.docs_users(t.shop_users, t.addresses))


def user_gross_from(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.col("user_id").alias("_id")).agg(F.sum("total").alias("total_spent"))


def _with_user(per: DataFrame, users: DataFrame) -> DataFrame:
    u = users.select("_id", F.col("source_id").alias("user_id"), "first_name", "last_name")
    return per.join(u, "_id").select("user_id", "first_name", "last_name", "total_spent")


def above_average_spenders_from(orders: DataFrame, users: DataFrame) -> DataFrame:
    per = user_gross_from(orders)
    stats = per.agg(F.sum("total_spent").alias("s"), F.count("total_spent").alias("n"))
    s, n = stats.select("s").scalar(), stats.select("n").scalar()
    above = per.where(F.col("total_spent") * n.cast("decimal(20,0)") > s)
    return _with_user(above, users).orderBy(F.desc("total_spent"), "user_id")


def above_average_spenders_doc(spark: SparkSession, root: str) -> DataFrame:
    """Users whose gross order total is above the mean of all users with orders."""
    t = ShopTables(spark, root)
    orders = D.docs_orders(t, items=False, payment=False, shipment=False, address=False)
    return above_average_spenders_from(orders, D.docs_users(t.shop_users, t.addresses))


def above_user_spenders_from(orders: DataFrame, users: DataFrame, user_id: int = 1,
                             as_written: bool = False) -> DataFrame:
    per = user_gross_from(orders)
    if as_written:
        return _with_user(per, users)
    target = users.where(F.col("source_id") == user_id).select("_id")
    threshold = per.join(target, "_id", "left_semi").select("total_spent").scalar()
    return _with_user(per.where(F.col("total_spent") > threshold), users)


def above_user_spenders_doc(spark: SparkSession, root: str) -> DataFrame:
    """Users whose gross order total exceeds that of user 1, looked up by source id."""
    t = ShopTables(spark, root)
    orders = D.docs_orders(t, items=False, payment=False, shipment=False, address=False)
    return above_user_spenders_from(orders, D.docs_users(t.shop_users, t.addresses))


def above_user_spenders_doc_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The same question with a threshold lookup that never matches: every user with orders."""
    t = ShopTables(spark, root)
    orders = D.docs_orders(t, items=False, payment=False, shipment=False, address=False)
    return above_user_spenders_from(orders, D.docs_users(t.shop_users, t.addresses), as_written=True)


# Warehouses ------------------------------------------------------------------------------

def city_vs_average_from(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    w = warehouses.select(F.col("_id").alias("wh"), "city")
    per_house = (orders.where((F.col("status") == "delivered") & F.col("shipment").isNotNull())
                 .select(F.col("shipment.warehouse_id").alias("wh"), "discounted_total")
                 .join(w.select("wh"), "wh")
                 .groupBy("wh").agg(F.sum("discounted_total").alias("value"), F.count(F.lit(1)).alias("orders")))
    per_city = (per_house.join(w, "wh").groupBy("city").agg(
        F.count(F.lit(1)).alias("warehouse_count"), F.sum("orders").alias("order_count"),
        F.sum("value").alias("total_value")))
    cents = (F.col("total_value") * 100).cast("decimal(38,0)")
    stats = per_city.agg(F.sum(cents).alias("s"), F.count(cents).alias("n"))
    j = (per_city.withColumn("_s", stats.select("s").scalar())
         .withColumn("_n", stats.select("n").scalar()))
    return (j.select(
        "city", "warehouse_count", F.col("order_count").cast("bigint").alias("order_count"),
        F.bround("total_value", 2).cast("double").alias("total_value"),
        ratio_half_even(F.col("_s"), F.col("_n") * 100, 2).alias("national_avg"),
        ratio_half_even(cents * F.col("_n") - F.col("_s"), F.col("_n") * 100, 2).alias("difference"),
        F.when(cents * F.col("_n") > F.col("_s"), "above average").otherwise("below average").alias("performance"))
        .orderBy(F.desc("total_value"), "city"))


def city_vs_average_doc(spark: SparkSession, root: str) -> DataFrame:
    """Delivered order value per warehouse city against the mean over cities, rounded on output."""
    t = ShopTables(spark, root)
    orders = D.docs_orders(t, items=False, payment=False, history=False, address=False)
    return city_vs_average_from(orders, D.docs_warehouses(t.warehouses))


def _top_warehouse(per: DataFrame, warehouses: DataFrame, measure: str, as_written: bool) -> DataFrame:
    """Groups whose measure equals the largest; the null group competes only ``as_written``."""
    contenders = per if as_written else per.where(F.col("wh").isNotNull())
    top = contenders.agg(F.max(measure)).scalar()
    w = warehouses.select(F.col("_id").alias("wh"), F.col("source_id").alias("warehouse_id"),
                          F.col("name").alias("warehouse_name"), "city")
    return (contenders.where(F.col(measure) == top).join(w, "wh")
            .select("warehouse_id", "warehouse_name", "city", *[c for c in per.columns if c != "wh"])
            .orderBy("warehouse_id"))


def top_cash_warehouse_from(orders: DataFrame, warehouses: DataFrame, method: str = "cash",
                            as_written: bool = False) -> DataFrame:
    paid = orders.where((F.col("payment.method") == method) & (F.col("payment.status") == "completed"))
    per = (paid.groupBy(F.col("shipment.warehouse_id").alias("wh"))
           .agg(F.count(F.lit(1)).alias("transaction_count"),
                F.sum("payment.amount").cast("decimal(20,2)").alias("revenue")))
    return _top_warehouse(per, warehouses, "revenue", as_written)


def top_cash_warehouse_doc(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse with the most completed cash payment value, ties kept, unshipped orders ignored."""
    t = ShopTables(spark, root)
    orders = D.docs_orders(t, items=False, history=False, address=False)
    return top_cash_warehouse_from(orders, D.docs_warehouses(t.warehouses))


def top_cash_warehouse_doc_as_written(spark: SparkSession, root: str) -> DataFrame:
    """As above, but unshipped orders compete as a null warehouse and may empty the result."""
    t = ShopTables(spark, root)
    orders = D.docs_orders(t, items=False, history=False, address=False)
    return top_cash_warehouse_from(orders, D.docs_warehouses(t.warehouses), as_written=True)


def top_sales_warehouse_from(orders: DataFrame, warehouses: DataFrame, as_written: bool = False) -> DataFrame:
    valid = orders.where(F.col("status").isin(*VALID_ORDER_STATUSES))
    per = (valid.groupBy(F.col("shipment.warehouse_id").alias("wh"))
           .agg(F.count(F.lit(1)).alias("order_count"),
                F.sum("discounted_total").cast("decimal(20,2)").alias("sales_volume")))
    return _top_warehouse(per, warehouses, "sales_volume", as_written)


def top_sales_warehouse_doc(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse with the largest discounted value of valid orders, unshipped orders ignored."""
    t = ShopTables(spark, root)
    orders = D.docs_orders(t, items=False, payment=False, history=False, address=False)
    return top_sales_warehouse_from(orders, D.docs_warehouses(t.warehouses))


def top_sales_warehouse_doc_as_written(spark: SparkSession, root: str) -> DataFrame:
    """As above, but unshipped valid orders compete as a null warehouse."""
    t = ShopTables(spark, root)
    orders = D.docs_orders(t, items=False, payment=False, history=False, address=False)
    return top_sales_warehouse_from(orders, D.docs_warehouses(t.warehouses), as_written=True)


# Reviews by city -------------------------------------------------------------------------

def top_review_cities_from(reviews: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """``reviews`` has one row per review with ``user_source_id``; ``users`` are user documents."""
    per_user = reviews.groupBy("user_source_id").agg(F.count(F.lit(1)).alias("n"))
    cities = users.select(F.col("source_id").alias("user_source_id"),
                          F.explode("addresses.city").alias("city"))
    per_city = per_user.join(cities, "user_source_id").groupBy("city").agg(F.sum("n").alias("total_reviews"))
    return (per_city.select("city", F.col("total_reviews").cast("bigint").alias("total_reviews"))
            .orderBy(F.desc("total_reviews"), F.asc_nulls_last("city")).limit(k))


def top_review_cities_doc(spark: SparkSession, root: str) -> DataFrame:
    """The three cities with the most reviews by reviewers matched on their exact e-mail."""
    t = ShopTables(spark, root)
    owners = feeds.email_owner(t.shop_users).withColumnRenamed("email", "reviewer_email")
    reviews = feeds.reviewer_emails(t.product_feed).join(owners, "reviewer_email").select(F.col("user_id").alias("user_source_id"))
    return top_review_cities_from(reviews, D.docs_users(t.shop_users, t.addresses))


__all__ = [name for name in dir() if name.endswith("_doc") or name.endswith("_as_written")] + ["TIER_ORDER"]


# The same answers in plain SQL over the landed tables (checked in DuckDB by the tests).

FIRST_SHIPMENT_CTE = """
fs AS (SELECT order_id, min(id) AS sid FROM shipments GROUP BY order_id),
s1 AS (SELECT s.* FROM shipments s JOIN fs ON s.id = fs.sid),
fp AS (SELECT order_id, min(id) AS pid FROM payments GROUP BY order_id),
p1 AS (SELECT p.* FROM payments p JOIN fp ON p.id = fp.pid)
"""

CATALOGUE_CTE = """
catalogue AS (
  SELECT id, arg_min(title, fetched_at) AS title, arg_min(price, fetched_at) AS price,
         arg_min(reviews, fetched_at) AS reviews
  FROM product_feed GROUP BY id)
"""

COURIER_STATUS_DOC_SQL = f"""
WITH {FIRST_SHIPMENT_CTE}
SELECT c.id AS courier_id, c.full_name AS courier,
       count(*) FILTER (WHERE ss.status = 'delivered') AS delivered,
       count(*) FILTER (WHERE ss.status = 'in_transit') AS in_transit,
       count(*) FILTER (WHERE ss.status = 'pending') AS pending,
       count(*) FILTER (WHERE ss.status = 'rejected') AS rejected,
       count(*) AS total
FROM shop_orders o JOIN s1 ON s1.order_id = o.id JOIN shipment_status ss ON ss.shipment_id = s1.id
JOIN couriers c ON c.id = s1.courier_id
WHERE c.company IS NOT NULL
GROUP BY c.id, c.full_name
"""

COURIER_RANKING_DOC_SQL = f"""
WITH {FIRST_SHIPMENT_CTE}
SELECT c.id AS courier_id, c.full_name AS courier, c.company.name AS company, count(*) AS shipment_count
FROM shop_orders o JOIN s1 ON s1.order_id = o.id JOIN couriers c ON c.id = s1.courier_id
WHERE c.company IS NOT NULL
GROUP BY c.id, c.full_name, c.company.name
"""

TOP_PRODUCTS_DOC_SQL = f"""
WITH {CATALOGUE_CTE},
st AS (
  SELECT id, title, price, len(reviews) AS review_count,
         list_sum(list_transform(list_filter(reviews, lambda r: r.rating IS NOT NULL), lambda r: r.rating)) AS s,
         len(list_filter(reviews, lambda r: r.rating IS NOT NULL)) AS n
  FROM catalogue WHERE len(reviews) > 0),
q AS (SELECT *, (200 * s + n) // (2 * n) AS q0, (200 * s + n) % (2 * n) AS rem FROM st WHERE n > 0)
SELECT st.id AS source_id, st.title, st.price,
       (CASE WHEN q.rem = 0 AND q.q0 % 2 = 1 THEN q.q0 - 1 ELSE q.q0 END) / 100.0 AS avg_rating,
       CAST(st.review_count AS INTEGER) AS review_count
FROM st LEFT JOIN q ON q.id = st.id
ORDER BY st.price DESC NULLS LAST, avg_rating DESC NULLS LAST, st.id
LIMIT 5
"""

TOP_SPENDERS_DOC_SQL = """
WITH per AS (SELECT user_id, sum(discounted_total) AS total_spent FROM shop_orders GROUP BY user_id)
SELECT u.id AS user_id, u.first_name, u.last_name, CAST(per.total_spent AS DECIMAL(20,2)) AS total_spent
FROM per JOIN shop_users u ON u.id = per.user_id
WHERE u.first_name IS DISTINCT FROM 'Unknown'
ORDER BY total_spent DESC NULLS LAST, user_id
LIMIT 5
"""

PRODUCT_TIERS_DOC_SQL = f"""
WITH {CATALOGUE_CTE},
sales AS (
  SELECT oi.product_id, sum(oi.quantity * oi.price) AS sales_value
  FROM shop_orders o JOIN order_items oi ON oi.order_id = o.id JOIN catalogue c ON c.id = oi.product_id
  GROUP BY oi.product_id),
stock AS (SELECT product_id, sum(stock_level - reserved_quantity) AS stock FROM inventory GROUP BY product_id),
st AS (
  SELECT id, title,
         list_sum(list_transform(list_filter(reviews, lambda r: r.rating IS NOT NULL), lambda r: r.rating)) AS s,
         len(list_filter(reviews, lambda r: r.rating IS NOT NULL)) AS n
  FROM catalogue WHERE len(reviews) > 0)
SELECT st.id AS source_id, st.title, CAST(sales.sales_value AS DECIMAL(31,2)) AS sales_value,
       CASE WHEN n > 0 THEN s / n END AS avg_rating,
       CAST(coalesce(stock.stock, 0) AS BIGINT) AS available_stock,
       CASE WHEN coalesce(n > 0 AND 2 * s >= 9 * n AND sales_value >= 500, false) THEN 'premium'
            WHEN coalesce(n > 0 AND 2 * s >= 7 * n, false) OR coalesce(sales_value >= 200, false) THEN 'standard'
            ELSE 'weak' END AS tier
FROM st JOIN sales ON sales.product_id = st.id LEFT JOIN stock ON stock.product_id = st.id
"""

RUNNING_SPEND_DOC_SQL = """
WITH v AS (
  SELECT u.first_name, u.last_name, u.id AS user_id, o.id AS order_id, o.created_at,
         o.discounted_total AS order_value
  FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
  WHERE o.status IN ('paid', 'shipped', 'delivered') AND u.first_name IS DISTINCT FROM 'Unknown'),
w AS (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
         sum(order_value) OVER (PARTITION BY user_id) AS tot,
         sum(order_value) OVER f AS run,
         count(*) FILTER (WHERE order_value IS NULL) OVER f AS nulls
  FROM v
  WINDOW f AS (PARTITION BY user_id ORDER BY created_at, order_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT first_name, last_name, user_id, order_id, created_at, order_value,
       CAST(CASE WHEN nulls = 0 THEN run END AS DECIMAL(20,2)) AS running_total,
       CASE WHEN tot <> 0 THEN CAST(order_value * 100 AS DOUBLE) * 100 / CAST(tot * 100 AS DOUBLE) END
         AS pct_of_total
FROM w WHERE n >= 2
"""

CITY_VS_AVERAGE_DOC_SQL = f"""
WITH {FIRST_SHIPMENT_CTE},
ph AS (
  SELECT w.id AS wid, w.city, sum(o.discounted_total) AS value, count(*) AS orders
  FROM shop_orders o JOIN s1 ON s1.order_id = o.id JOIN warehouses w ON w.id = s1.origin_warehouse_id
  WHERE o.status = 'delivered' GROUP BY w.id, w.city),
pc AS (SELECT city, count(*) AS warehouse_count, sum(orders) AS order_count,
              CAST(sum(value) * 100 AS HUGEINT) AS c FROM ph GROUP BY city),
a AS (SELECT sum(c) AS s, count(*) AS n FROM pc),
x AS (SELECT pc.*, a.s, a.n, c * a.n - a.s AS d FROM pc, a)
SELECT city, warehouse_count, CAST(order_count AS BIGINT) AS order_count, c / 100.0 AS total_value,
       (CASE WHEN (2 * s + n) % (2 * n) = 0 AND ((2 * s + n) // (2 * n)) % 2 = 1
             THEN (2 * s + n) // (2 * n) - 1 ELSE (2 * s + n) // (2 * n) END) / 100.0 AS national_avg,
       sign(d) * (CASE WHEN (2 * abs(d) + n) % (2 * n) = 0 AND ((2 * abs(d) + n) // (2 * n)) % 2 = 1
             THEN (2 * abs(d) + n) // (2 * n) - 1 ELSE (2 * abs(d) + n) // (2 * n) END) / 100.0 AS difference,
       CASE WHEN d > 0 THEN 'above average' ELSE 'below average' END AS performance
FROM x
"""

ABOVE_USER_SPENDERS_DOC_AS_WRITTEN_SQL = """
WITH ut AS (SELECT user_id, sum(total) AS total_spent FROM shop_orders GROUP BY user_id)
SELECT u.id AS user_id, u.first_name, u.last_name, CAST(ut.total_spent AS DECIMAL(20,2)) AS total_spent
FROM shop_users u JOIN ut ON u.id = ut.user_id
"""


def _top_warehouse_sql(measure_sql: str, count_name: str, measure_name: str, where: str,
                       as_written: bool) -> str:
    group = "s1.origin_warehouse_id"
    keep_null = "" if as_written else "WHERE wid IS NOT NULL"
    return f"""
WITH {FIRST_SHIPMENT_CTE},
g AS (
  SELECT {group} AS wid, count(*) AS {count_name}, CAST({measure_sql} AS DECIMAL(20,2)) AS {measure_name}
  FROM shop_orders o LEFT JOIN s1 ON s1.order_id = o.id LEFT JOIN p1 ON p1.order_id = o.id
  WHERE {where}
  GROUP BY {group}),
c AS (SELECT * FROM g {keep_null})
SELECT w.id AS warehouse_id, w.name AS warehouse_name, w.city, c.{count_name}, c.{measure_name}
FROM c JOIN warehouses w ON w.id = c.wid
WHERE c.{measure_name} = (SELECT max({measure_name}) FROM c)
"""


TOP_CASH_WAREHOUSE_DOC_SQL = _top_warehouse_sql(
    "sum(p1.amount)", "transaction_count", "revenue", "p1.method = 'cash' AND p1.status = 'completed'", False)
TOP_CASH_WAREHOUSE_DOC_AS_WRITTEN_SQL = _top_warehouse_sql(
    "sum(p1.amount)", "transaction_count", "revenue", "p1.method = 'cash' AND p1.status = 'completed'", True)
TOP_SALES_WAREHOUSE_DOC_SQL = _top_warehouse_sql(
    "sum(o.discounted_total)", "order_count", "sales_volume", "o.status IN ('paid', 'shipped', 'delivered')", False)
TOP_SALES_WAREHOUSE_DOC_AS_WRITTEN_SQL = _top_warehouse_sql(
    "sum(o.discounted_total)", "order_count", "sales_volume", "o.status IN ('paid', 'shipped', 'delivered')", True)

TOP_REVIEW_CITIES_DOC_SQL = f"""
WITH {CATALOGUE_CTE},
rv AS (SELECT unnest(reviews).reviewerEmail AS email FROM catalogue),
owner AS (SELECT email, max(id) AS user_id FROM shop_users WHERE email IS NOT NULL GROUP BY email)
SELECT a.city, count(*) AS total_reviews
FROM rv JOIN owner o ON o.email = rv.email JOIN addresses a ON a.user_id = o.user_id
GROUP BY a.city
ORDER BY total_reviews DESC, city NULLS LAST
LIMIT 3
"""
