"""Schemas, keys, domains, limits and defaults of the shop model, kept as data.

Three layers are described here:

* the landed inputs (``SOURCE_SCHEMAS``): the two raw API feeds and the shop's
  operational tables as they arrive;
* the sixteen loaded tables (``LOADED_SCHEMAS``) with their primary keys,
  references, enum domains, length limits and column defaults;
* the six document collections (``COLLECTION_SCHEMAS``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
FEED_MONEY = T.DecimalType(12, 2)


def ddl_schema(ddl: str) -> T.StructType:
    """Parse a DDL column list such as ``"id bigint, name string"``."""
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)


# Landed inputs ---------------------------------------------------------------

SOURCE_DDL = {
    "shop_users": "id bigint, first_name string, last_name string, email string, "
                  "password_hash string, created_at timestamp_ntz",
    "addresses": "id bigint, user_id bigint, street string, city string, postal_code string, "
                 "country string",
    "product_feed": "fetched_at timestamp_ntz, id bigint, title string, price decimal(12,2), "
                    "reviews array<struct<rating:int,comment:string,date:string,reviewerEmail:string>>",
    "cart_feed": "fetched_at timestamp_ntz, id bigint, userId bigint, "
                 "products array<struct<id:bigint,title:string,price:decimal(12,2),quantity:int>>",
    "cart_history": "fetched_at timestamp_ntz, id bigint, userId bigint",
    "product_history": "fetched_at timestamp_ntz, id bigint, title string, price decimal(12,2)",
    "shop_orders": "id bigint, user_id bigint, cart_id bigint, delivery_address_id bigint, "
                   "total decimal(10,2), discounted_total decimal(10,2), status string, "
                   "created_at timestamp_ntz",
    "order_items": "id bigint, order_id bigint, product_id bigint, quantity int, price decimal(10,2)",
    "payments": "id bigint, order_id bigint, amount decimal(10,2), method string, "
                "transaction_id string, status string, paid_at timestamp_ntz",
    "shipments": "id bigint, order_id bigint, courier_id bigint, origin_warehouse_id bigint, "
                 "tracking_number string, created_at timestamp_ntz",
    "shipment_status": "id bigint, shipment_id bigint, status string, location string, "
                       "updated_at timestamp_ntz, observation string",
    "inventory": "id bigint, product_id bigint, warehouse_id bigint, stock_level int, "
                 "reserved_quantity int, min_stock_level int",
    "warehouses": "id bigint, name string, city string, address string",
    "couriers": "id bigint, full_name string, phone string, vehicle_type string, "
                "company struct<id:bigint,name:string,contact_email:string>",
}

# Raw API user records (the users array of the users envelope).
RAW_USER_DDL = "id bigint, firstName string, lastName string, email string"

# Loaded model ----------------------------------------------------------------

LOADED_DDL = {
    "users": "id bigint, first_name string, last_name string, email string, "
             "password_hash string, created_at timestamp_ntz",
    "products": "id bigint, title string, price decimal(12,2)",
    "carts": "id bigint, user_id bigint, updated_at timestamp_ntz",
    "cart_items": "id bigint, cart_id bigint, product_id bigint, quantity int",
    "reviews": "id bigint, product_id bigint, user_id bigint, rating int, comment string, "
               "date timestamp_ntz",
    "addresses": SOURCE_DDL["addresses"],
    "orders": SOURCE_DDL["shop_orders"],
    "order_items": SOURCE_DDL["order_items"],
    "payments": SOURCE_DDL["payments"],
    "courier_companies": "id bigint, name string, contact_email string",
    "couriers": "id bigint, company_id bigint, full_name string, phone string, vehicle_type string",
    "warehouses": SOURCE_DDL["warehouses"],
    "inventory": SOURCE_DDL["inventory"],
    "shipments": SOURCE_DDL["shipments"],
    "shipment_items": "id bigint, shipment_id bigint, order_item_id bigint, quantity int",
    "shipment_status": SOURCE_DDL["shipment_status"],
}

# Parents are loaded before children.
LOAD_ORDER = [
    "users", "products", "carts", "cart_items", "reviews", "addresses", "orders",
    "order_items", "payments", "courier_companies", "couriers", "warehouses",
    "inventory", "shipments", "shipment_items", "shipment_status",
]

# (child table, child column, parent table, parent column) of the loaded model.
LOADED_FOREIGN_KEYS = [
    ("carts", "user_id", "users", "id"),
    ("cart_items", "cart_id", "carts", "id"),
    ("cart_items", "product_id", "products", "id"),
    ("reviews", "product_id", "products", "id"),
    ("reviews", "user_id", "users", "id"),
    ("addresses", "user_id", "users", "id"),
    ("orders", "user_id", "users", "id"),
    ("orders", "cart_id", "carts", "id"),
    ("orders", "delivery_address_id", "addresses", "id"),
    ("order_items", "order_id", "orders", "id"),
    ("order_items", "product_id", "products", "id"),
    ("payments", "order_id", "orders", "id"),
    ("couriers", "company_id", "courier_companies", "id"),
    ("inventory", "product_id", "products", "id"),
    ("inventory", "warehouse_id", "warehouses", "id"),
    ("shipments", "order_id", "orders", "id"),
    ("shipments", "courier_id", "couriers", "id"),
    ("shipments", "origin_warehouse_id", "warehouses", "id"),
    ("shipment_items", "shipment_id", "shipments", "id"),
    ("shipment_items", "order_item_id", "order_items", "id"),
    ("shipment_status", "shipment_id", "shipments", "id"),
]

# The five declared enum domains: order status, payment method and status,
# vehicle type, tracking event status.
ORDER_STATUSES = ["pending", "paid", "cancelled", "shipped", "delivered"]
PAYMENT_METHODS = ["card", "cash", "transfer"]
PAYMENT_STATUSES = ["pending", "completed", "failed", "refunded"]
VEHICLE_TYPES = ["bike", "car", "van", "truck"]
EVENT_STATUSES = ["pending", "picked_up", "in_transit", "delivered", "rejected"]

# Orders that count as sold.
VALID_ORDER_STATUSES = ["paid", "shipped", "delivered"]

# Declared varchar limits of the loaded model, in characters.
LOADED_LENGTH_LIMITS = {
    "users": {"first_name": 50, "last_name": 50, "email": 100, "password_hash": 255},
    "addresses": {"street": 200, "city": 100, "postal_code": 20, "country": 100},
    "products": {"title": 100},
    "orders": {"status": 20},
    "payments": {"method": 20, "transaction_id": 100, "status": 20},
    "courier_companies": {"name": 100, "contact_email": 100},
    "couriers": {"full_name": 100, "phone": 20, "vehicle_type": 10},
    "warehouses": {"name": 100, "city": 100, "address": 200},
    "shipments": {"tracking_number": 50},
    "shipment_status": {"status": 20, "location": 200},
}

# Money columns that must fit decimal(10,2): absolute value below 10^8.
MONEY_LIMIT = 100_000_000
LOADED_MONEY_COLUMNS = {
    "products": ["price"],
    "orders": ["total", "discounted_total"],
    "order_items": ["price"],
    "payments": ["amount"],
}

LOADED_ENUMS = {
    "orders": {"status": ORDER_STATUSES},
    "payments": {"method": PAYMENT_METHODS, "status": PAYMENT_STATUSES},
    "couriers": {"vehicle_type": VEHICLE_TYPES},
    "shipment_status": {"status": EVENT_STATUSES},
}

# Column defaults: "now" for load stamps, 0 reserved, 10 minimum stock.
NOW = object()
LOADED_DEFAULTS = {
    "users": {"created_at": NOW},
    "carts": {"updated_at": NOW},
    "orders": {"created_at": NOW},
    "inventory": {"reserved_quantity": 0, "min_stock_level": 10},
    "shipments": {"created_at": NOW},
    "shipment_status": {"updated_at": NOW},
}

PLACEHOLDER_FIRST_NAME = "Unknown"
PLACEHOLDER_LAST_NAME = "User"
PLACEHOLDER_PASSWORD = "hashed_placeholder"
PLACEHOLDER_EMAIL_DOMAIN = "@placeholder.com"

# Document collections --------------------------------------------------------

ADDRESS_STRUCT = "struct<street:string,city:string,postal_code:string,country:string>"

COLLECTION_DDL = {
    "warehouses": "_id string, source_id bigint, name string, city string, address string",
    "couriers": "_id string, source_id bigint, full_name string, phone string, vehicle_type string, "
                "company struct<name:string,contact_email:string>",
    "products": "_id string, source_id bigint, title string, price decimal(12,2), "
                "reviews array<struct<user_source_id:bigint,rating:int,comment:string,date:timestamp_ntz>>, "
                "inventory array<struct<warehouse_id:string,stock_level:int,reserved_quantity:int,"
                "min_stock_level:int>>",
    "users": "_id string, source_id bigint, first_name string, last_name string, email string, "
             f"password_hash string, created_at timestamp_ntz, addresses array<{ADDRESS_STRUCT}>",
    "carts": "_id string, source_id bigint, user_id string, updated_at timestamp_ntz, "
             "items array<struct<product_id:string,title:string,price:decimal(12,2),quantity:int>>",
    "orders": "_id string, source_id bigint, user_id string, cart_id string, "
              f"delivery_address {ADDRESS_STRUCT}, total decimal(10,2), discounted_total decimal(10,2), "
              "status string, created_at timestamp_ntz, "
              "items array<struct<product_id:string,title:string,quantity:int,price:decimal(10,2)>>, "
              "payment struct<amount:decimal(10,2),method:string,transaction_id:string,status:string,"
              "paid_at:timestamp_ntz>, "
              "shipment struct<courier_id:string,warehouse_id:string,tracking_number:string,"
              "created_at:timestamp_ntz,items:array<struct<order_item_index:int,quantity:int>>,"
              "status_history:array<struct<status:string,location:string,updated_at:timestamp_ntz,"
              "observation:string>>>",
}


def source_schema(name: str) -> T.StructType:
    return ddl_schema(SOURCE_DDL[name])


def loaded_schema(name: str) -> T.StructType:
    return ddl_schema(LOADED_DDL[name])


def collection_schema(name: str) -> T.StructType:
    return ddl_schema(COLLECTION_DDL[name])
