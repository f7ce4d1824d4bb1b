"""Whole-batch loads: validate, then publish every table or none; document migration.

``ingest_shop_data`` normalises both feeds, adds placeholder users and
backfilled products, derives the shipment lines, and stages the sixteen
tables of the loaded model as a new snapshot version.  The constraint
checks (``operators.quality``) then run on the staged tables; only a clean
report moves the snapshot pointer, so readers see the previous load or the
new one, never a mixture.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions.ordinal import number_rows
from cartwheel.operators import documents as D
from cartwheel.operators import feeds, lifecycle, normalize
from cartwheel.operators import quality as Q
from cartwheel.plans import ingest
from cartwheel.session import fresh_run_dir
from cartwheel.sinks.catalog import create_table_catalog as declare_tables
from cartwheel.sinks.catalog import point_tables
from cartwheel.sinks.merge import first_per_key, upsert_documents
from cartwheel.sinks.snapshots import SnapshotStore, load_waves
from cartwheel.sources.tables import ShopTables

AS_OF = dt.datetime(2026, 1, 5, 0, 0, 0)


#: Tables whose rows have no id of their own before they are loaded.
SERIAL_TABLES = frozenset({"cart_items", "reviews", "shipment_items"})


class LoadRejected(RuntimeError):
    """A batch broke at least one constraint; the report says which."""


# Landed batch -> validation report -----------------------------------------------------------

def normalized_batch(t: ShopTables) -> dict[str, DataFrame]:
    """The landed tables as one batch, with both feeds normalised as their ingest jobs store them."""
    tables = {name: t.table(name) for name in Q.LANDED_KEYED_TABLES}
    tables["product_feed"] = ingest.product_candidates(t.product_feed)
    tables["cart_feed"] = feeds.carts(t.cart_feed, ["userId"]).select("id", F.col("userId").alias("user_id"))
    return tables


def validation_report(tables: dict[str, DataFrame], parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violations per landed table and check (primary_key, foreign_key, enum, type)."""
    return Q.batch_report(tables, Q.LANDED_KEYED_TABLES, Q.LANDED_FOREIGN_KEYS, Q.LANDED_ENUMS,
                          Q.LANDED_LENGTH_LIMITS, Q.LANDED_MONEY_COLUMNS, parents)


def publish_validated(spark: SparkSession, tables: dict[str, DataFrame], store_root: str,
                      report: DataFrame, strict: bool = True,
                      edges: list[tuple[str, str, str, str]] | None = None,
                      appended: frozenset[str] = frozenset()) -> tuple[str, DataFrame]:
    """Merge every table with the published version, stage the result, write the report, publish only when it is empty.

    Stored rows stay as they are and the batch adds rows with new ids; rows
    of ``appended`` tables are always added, numbered after the stored ones.

    Parents are staged before children (waves over ``edges``); the tables
    of one wave are written concurrently.  References to tables that the
    batch lacks are checked against the stored ones.  Returns ``(version, report read
    back)``.  With ``strict`` a non-empty report raises ``LoadRejected``
    after it has been written.
    """
    store = SnapshotStore(spark, store_root)
    if store.current():
        tables = {name: merged(store.read(name), df, name in appended) for name, df in tables.items()}
    version = store.new_version()
    store.write_all(version, tables, load_waves(list(tables), edges or []))
    staged = {name: store.read(name, version) for name in tables}
    parents = {parent: store.read(parent) for child, _, parent, _ in edges or [] if child in tables and parent not in tables}
    written = store.write(version, "_report", report_on(staged, {name: df for name, df in parents.items() if df is not None}, report))
    result = spark.read.parquet(written)
    if result.limit(1).count() == 0:
        store.publish(version)
    elif strict:
        raise LoadRejected(f"load {version} rejected; report at {written}")
    return version, result


def merged(stored: DataFrame | None, batch: DataFrame, append: bool) -> DataFrame:
    """The stored rows and what the batch adds to them; repeated new ids are left for the checks to report."""
    if stored is None:
        return batch
    if append:
        last = stored.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
        return stored.unionByName(batch.withColumn("id", (F.col("id") + last).cast(batch.schema["id"].dataType)))
    return stored.unionByName(batch.join(stored.select("id"), "id", "left_anti"))


def report_on(staged: dict[str, DataFrame], parents: dict[str, DataFrame], report) -> DataFrame:
    return report(staged, parents) if callable(report) else report


def load_validated_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Validate the landed batch and publish it as a snapshot only if no check fails; return the report."""
    store_root = fresh_run_dir(spark, "snapshot")
    _, report = publish_validated(spark, normalized_batch(ShopTables(spark, root)), store_root,
                                  validation_report, strict=False, edges=Q.LANDED_FOREIGN_KEYS)
    return report


# The sixteen loaded tables ---------------------------------------------------------------------

def loaded_tables(t: ShopTables, names: list[str] = schemas.LOAD_ORDER, as_of: dt.datetime = AS_OF, seed: int = 42) -> dict[str, DataFrame]:
    """Candidate rows of the tables ``names``; only these are built.

    Rows of appended tables are numbered by writing them once.  Rows that repeat an id count once.
    """
    def companies() -> DataFrame:
        named = F.min_by(F.struct(F.col("company.name").alias("name"), F.col("company.contact_email").alias("contact_email")), F.col("id"))
        return (t.couriers.where(F.col("company.id").isNotNull()).groupBy(F.col("company.id").alias("id"))
                .agg(named.alias("c")).select("id", "c.name", "c.contact_email"))

    build = {
        "users": lambda: t.shop_users.select(*schemas.loaded_schema("users").fieldNames()).unionByName(
            normalize.placeholder_users(t.cart_feed, t.shop_users, as_of)),
        "products": lambda: ingest.product_candidates(t.product_feed).unionByName(
            normalize.backfill_products(t.product_feed, t.cart_feed)),
        "carts": lambda: ingest.cart_candidates(t.cart_feed, as_of),
        "cart_items": lambda: ingest.cart_line_candidates(t.cart_feed).drop("position"),
        "reviews": lambda: ingest.review_candidates(t, seed).select(
            "id", "product_id", "user_id", "rating", "comment", F.col("review_date").alias("date")),
        "orders": lambda: first_per_key(t.shop_orders, "id"),
        "courier_companies": companies,
        "couriers": lambda: first_per_key(t.couriers, "id").select(
            "id", F.col("company.id").alias("company_id"), "full_name", "phone", "vehicle_type"),
        "shipment_items": lambda: number_rows(lifecycle.derive_shipment_items(
            first_per_key(t.shipments, "id"), first_per_key(t.order_items, "id")), "id").select(
            "id", "shipment_id", "order_item_id", "quantity"),
    }
    return {name: build[name]() if name in build else first_per_key(t.table(name), "id") for name in names}


def loaded_report(tables: dict[str, DataFrame], parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violations of the loaded model's declared constraints, per table of ``tables`` and check.

    References are checked against ``tables`` and ``parents``, tables that were loaded earlier; one
    to a table that was never loaded is not checked, so that a part of the model can be loaded alone.
    """
    known = {**(parents or {}), **tables}
    edges = [e for e in schemas.LOADED_FOREIGN_KEYS if e[0] in tables and e[2] in known]
    return Q.batch_report(tables, schemas.LOAD_ORDER, edges, schemas.LOADED_ENUMS,
                          schemas.LOADED_LENGTH_LIMITS, schemas.LOADED_MONEY_COLUMNS, parents)


def ingest_shop_data_into(spark: SparkSession, root: str, store_root: str, strict: bool = True,
                          as_of: dt.datetime = AS_OF) -> tuple[str, DataFrame]:
    """The whole ingest run into the snapshot store at ``store_root``; returns (version, report).

    The sixteen tables are declared in a namespace of the store's own if
    absent, and show what was last published.
    """
    namespace = "shop_" + md5(store_root.encode()).hexdigest()[:12]
    declare_tables(spark, namespace, f"{store_root.rstrip('/')}/declared")
    version, report = publish_validated(spark, loaded_tables(ShopTables(spark, root), as_of=as_of), store_root, loaded_report,
                                        strict, schemas.LOADED_FOREIGN_KEYS, SERIAL_TABLES)
    store = SnapshotStore(spark, store_root)
    if store.current() == version:
        point_tables(spark, namespace, {name: store.table_path(version, name) for name in schemas.LOAD_ORDER})
    return version, report


def ingest_shop_data(spark: SparkSession, root: str) -> DataFrame:
    """Candidate row counts of the sixteen tables staged by a whole ingest run."""
    store_root = fresh_run_dir(spark, "shop-load")
    version, _ = ingest_shop_data_into(spark, root, store_root, strict=False)
    store = SnapshotStore(spark, store_root)
    counts = [store.read(name, version).agg(F.count(F.lit(1)).alias("candidate_rows"))
              .select(F.lit(name).alias("table_name"), "candidate_rows") for name in schemas.LOAD_ORDER]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def create_table_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Declare the sixteen typed tables in a fresh namespace, then fill them from the landed batch.

    The declaration runs twice: the first call creates all sixteen tables,
    the second finds them present and creates none.  Each table is then
    filled with the ingest run's rows through the catalog, so Spark casts
    them to the declared column types.  One row per table: its column
    count, whether each call created it, and the rows it holds.
    """
    location = fresh_run_dir(spark, "catalog")
    namespace = "shop_" + location.rsplit("-", 1)[-1]
    first = set(declare_tables(spark, namespace, location))
    second = set(declare_tables(spark, namespace, location))
    tables = loaded_tables(ShopTables(spark, root))

    def insert(name: str) -> None:
        tables[name].select(*schemas.loaded_schema(name).fieldNames()).write.insertInto(f"{namespace}.{name}")

    # Parents before children; the tables of one wave are inserted by concurrent jobs.
    with ThreadPoolExecutor(max_workers=8) as pool:
        for wave in load_waves(schemas.LOAD_ORDER, schemas.LOADED_FOREIGN_KEYS):
            for done in [pool.submit(insert, name) for name in wave]:
                done.result()
    parts = []
    for name in schemas.LOAD_ORDER:
        qualified = f"{namespace}.{name}"
        columns = schemas.loaded_schema(name).fieldNames()
        parts.append(spark.table(qualified).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(columns)).alias("columns"),
            F.lit(name in first).alias("created_first"), F.lit(name in second).alias("created_again"),
            "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Documents -----------------------------------------------------------------------------------------

COLLECTIONS = ["warehouses", "couriers", "products", "users", "carts", "orders"]


def build_collections(t: ShopTables, as_of: dt.datetime = AS_OF) -> dict[str, DataFrame]:
    return {
        "warehouses": D.docs_warehouses(t.warehouses),
        "couriers": D.docs_couriers(t.couriers),
        "products": D.docs_products(t),
        "users": D.docs_users(t.shop_users, t.addresses),
        "carts": D.docs_carts(t, as_of),
        "orders": D.docs_orders(t, checked=True),
    }


def migrate_documents_into(spark: SparkSession, root: str, store_root: str, as_of: dt.datetime = AS_OF) -> str:
    """Upsert all six collections into the document store at ``store_root``.

    Each collection is merged with what was last published of it, whichever
    version that was, and written as a new version; the pointer moves once all six are written.  A rerun after a
    stop finds the collections already written for the pending version in
    the store's pending marker and skips them; the collections are written
    by concurrent Spark jobs.
    """
    store = SnapshotStore(spark, store_root)
    pending = store.pending()
    if pending is None:
        pending = store.new_version()
        store.mark_pending(pending)
    todo = {}
    for name, batch in build_collections(ShopTables(spark, root), as_of).items():
        if not store.has_table(pending, name):
            todo[name] = upsert_documents(store.read(name), batch, name)
    store.write_all(pending, todo)
    store.publish(pending)
    return pending


def migrate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents per collection after migrating the landed tables into a fresh document store."""
    store_root = fresh_run_dir(spark, "documents")
    version = migrate_documents_into(spark, root, store_root)
    store = SnapshotStore(spark, store_root)
    parts = [store.read(name, version).agg(F.count(F.lit(1)).alias("documents"))
             .select(F.lit(name).alias("collection"), "documents") for name in COLLECTIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The validation report of the landed batch in plain SQL (checked in DuckDB by the tests).

def _report_sql() -> str:
    normalised = {"product_feed": "pf", "cart_feed": "cf"}
    name = lambda t: normalised.get(t, t)
    quote = lambda vs: ", ".join(f"'{v}'" for v in vs)
    parts = []
    for t in Q.LANDED_KEYED_TABLES:
        parts.append(f"SELECT '{t}' AS table_name, 'primary_key' AS \"check\", "
                     f"CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM "
                     f"(SELECT count(*) AS n FROM {name(t)} GROUP BY id HAVING id IS NULL OR count(*) > 1)")
    for child in sorted({e[0] for e in Q.LANDED_FOREIGN_KEYS}):
        conds = " OR ".join(f"(x.{c} IS NOT NULL AND x.{c} NOT IN (SELECT {pc} FROM {name(p)} WHERE {pc} IS NOT NULL))"
                            for ch, c, p, pc in Q.LANDED_FOREIGN_KEYS if ch == child)
        parts.append(f"SELECT '{child}', 'foreign_key', count(*) FROM {name(child)} x WHERE {conds}")
    for t, cols in Q.LANDED_ENUMS.items():
        conds = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN ({quote(d)}))" for c, d in cols.items())
        parts.append(f"SELECT '{t}', 'enum', count(*) FROM {name(t)} WHERE {conds}")
    for t in sorted(set(Q.LANDED_LENGTH_LIMITS) | set(Q.LANDED_MONEY_COLUMNS)):
        conds = [f"coalesce(length({c}) > {n}, false)" for c, n in Q.LANDED_LENGTH_LIMITS.get(t, {}).items()]
        conds += [f"coalesce(abs({c}) >= {schemas.MONEY_LIMIT}, false)" for c in Q.LANDED_MONEY_COLUMNS.get(t, [])]
        parts.append(f"SELECT '{t}', 'type', count(*) FROM {name(t)} WHERE {' OR '.join(conds)}")
    return (f"WITH pf AS ({ingest.INGEST_PRODUCT_FEED_SQL.strip()}),\n"
            "cf AS (SELECT id, arg_min(userId, fetched_at) AS user_id FROM cart_feed GROUP BY id),\n"
            "r AS (" + "\nUNION ALL\n".join(parts) + ")\n"
            "SELECT table_name, \"check\", CAST(violations AS BIGINT) AS violations FROM r WHERE violations > 0")


LOAD_VALIDATED_SNAPSHOT_SQL = _report_sql()
