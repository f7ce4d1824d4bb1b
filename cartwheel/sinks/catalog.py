"""Declaration of the sixteen typed tables of the loaded model in a Spark catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cartwheel import schemas


def table_ddl(namespace: str, name: str, location: str) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with column types and declared defaults."""
    defaults = schemas.LOADED_DEFAULTS.get(name, {})
    cols = []
    for field in schemas.loaded_schema(name).fields:
        col = f"`{field.name}` {field.dataType.simpleString()}"
        if field.name in defaults:
            value = defaults[field.name]
            col += " DEFAULT " + ("CAST(current_timestamp() AS TIMESTAMP_NTZ)" if value is schemas.NOW else repr(value))
        cols.append(col)
    return (f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({', '.join(cols)}) "
            f"USING parquet LOCATION '{location.rstrip('/')}/{name}'")


def create_table_catalog(spark: SparkSession, namespace: str, location: str) -> list[str]:
    """Declare the namespace and any of the sixteen tables that are absent; a rerun changes nothing.

    Returns the names of the tables created by this call.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location.rstrip('/')}'")
    existing = {t.name for t in spark.catalog.listTables(namespace)}
    created = []
    for name in schemas.LOAD_ORDER:
        if name not in existing:
            spark.sql(table_ddl(namespace, name, location))
            created.append(name)
    return created


def point_tables(spark: SparkSession, namespace: str, paths: dict[str, str]) -> None:
    """Let each declared table show the files under its path, such as a published version."""
    for name, path in paths.items():
        spark.sql(f"ALTER TABLE {namespace}.{name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{namespace}.{name}")
