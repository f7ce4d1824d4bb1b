"""Landed API responses: JSON envelopes that hold one array of nested records.

Each catalogue API call returns an object such as ``{"users": [...],
"total": 50, ...}``.  Responses are landed as files, one object per file
(or one per line), and read here with a declared schema, so a missing key
is a null instead of a schema change and the reader never has to infer
types from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas


def read_envelope(spark: SparkSession, path: str, field: str, record_schema: T.StructType | str,
                  multi_line: bool = True) -> DataFrame:
    """One row per element of the ``field`` array across every landed response under ``path``.

    Records keep the declared ``record_schema``; keys outside it are
    ignored.  With ``multi_line`` each file holds one pretty-printed
    object; otherwise every line is an object.
    """
    if isinstance(record_schema, str):
        record_schema = schemas.ddl_schema(record_schema)
    envelope = T.StructType([T.StructField(field, T.ArrayType(record_schema))])
    raw = spark.read.schema(envelope).option("multiLine", multi_line).option("mode", "PERMISSIVE").json(path)
    return raw.select(F.inline(F.col(field))).select(*record_schema.fieldNames())


def read_pulls(spark: SparkSession, path: str, field: str, record_schema: T.StructType) -> DataFrame:
    """One row per element of ``field`` over all response files under ``path``, each with its file's ``fetched_at``.

    A file is one object that the landing job stamped with the time of the
    pull; a pull may take many files.  Unknown keys are ignored and absent
    ones are null, but a file that is no such object fails the read, so that
    no response is lost unseen.
    """
    envelope = T.StructType([T.StructField("fetched_at", T.StringType()), T.StructField(field, T.ArrayType(record_schema))])
    files = spark.read.schema(envelope).json(path, multiLine=True, mode="FAILFAST")
    stamped = files.select(F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), field)  # once a file, not once a record
    return stamped.select("fetched_at", F.inline(field))


def parse_envelopes(bodies: DataFrame, body_col: str, field: str, record_schema: T.StructType | str) -> DataFrame:
    """The same for response bodies held in a string column (for example a landed HTTP log)."""
    if isinstance(record_schema, str):
        record_schema = schemas.ddl_schema(record_schema)
    envelope = T.StructType([T.StructField(field, T.ArrayType(record_schema))])
    parsed = bodies.select(F.from_json(F.col(body_col), envelope).alias("_env"))
    return parsed.select(F.inline(F.col(f"_env.{field}"))).select(*record_schema.fieldNames())


def read_raw_users(spark: SparkSession, path: str) -> DataFrame:
    """Raw user records of the users API (id, firstName, lastName, email)."""
    return read_envelope(spark, path, "users", schemas.RAW_USER_DDL)
