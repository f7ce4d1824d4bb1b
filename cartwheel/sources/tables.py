"""Scans of the shop's landed Parquet tables, always with the declared schema.

A declared schema keeps types stable whatever the files carry, and lets the
Parquet reader prune columns (including nested fields) and push filters down.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row of one landed table ``<root>/<name>.parquet``."""
    return spark.read.schema(schemas.source_schema(name)).parquet(table_path(root, name))


def file_order() -> Column:
    """Where a scanned row stands in its table: file by name, then place in the file."""
    return F.struct("_metadata.file_path", "_metadata.row_index")


class ShopTables:
    """Lazy handles on the twelve landed shop tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def shop_users(self) -> DataFrame:
        return self._read("shop_users")

    @cached_property
    def addresses(self) -> DataFrame:
        return self._read("addresses")

    @cached_property
    def product_feed(self) -> DataFrame:
        return self._read("product_feed")

    @cached_property
    def cart_feed(self) -> DataFrame:
        return self._read("cart_feed")

    @cached_property
    def shop_orders(self) -> DataFrame:
        return self._read("shop_orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self._read("order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self._read("payments")

    @cached_property
    def shipments(self) -> DataFrame:
        return self._read("shipments")

    @cached_property
    def shipment_status(self) -> DataFrame:
        return self._read("shipment_status")

    @cached_property
    def inventory(self) -> DataFrame:
        return self._read("inventory")

    @cached_property
    def warehouses(self) -> DataFrame:
        return self._read("warehouses")

    @cached_property
    def couriers(self) -> DataFrame:
        return self._read("couriers")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
