"""Readers: landed tables, JSON envelopes, document collections and JDBC queries."""

from cartwheel.sources.collections import read_collection
from cartwheel.sources.envelopes import parse_envelopes, read_envelope, read_raw_users
from cartwheel.sources.relational_db import read_relational_source
from cartwheel.sources.tables import ShopTables, read_table

__all__ = ["ShopTables", "parse_envelopes", "read_collection", "read_envelope", "read_raw_users", "read_relational_source",
           "read_table"]
