"""A stored collection to which each refresh adds only the documents that are new or differ.

Every published version of the store holds the documents written by one
refresh, each with its ``revision`` and a ``fingerprint`` of its content.  A
refresh reads only keys and fingerprints of what is stored; a stopped one
has published nothing and is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sinks.snapshots import SnapshotStore

#: Nulls and all digits of a time belong to a document's content; Spark's own row hashes skip nulls.
WHOLE = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
OWN = ["revision", "fingerprint", "change"]


def refresh_collection(store: SnapshotStore, name: str, documents: DataFrame, key: str = "source_id") -> DataFrame:
    """Write the documents (one per key) whose content is not stored yet; return them with ``change``, new or changed.

    Stored documents that ``documents`` lacks stay.
    """
    content = F.to_json(F.struct(*[c for c in documents.columns if c != key]), WHOLE)
    fresh = documents.withColumn("fingerprint", F.unhex(F.sha2(content, 256)))
    stored, revision = store.read_all(name), len(store.versions())
    if stored is None:
        news = fresh.withColumn("change", F.lit("new"))
    else:
        known = stored.groupBy(key).agg(F.max_by("fingerprint", "revision").alias("_known"))
        news = (fresh.join(known, key, "left").where(~F.col("fingerprint").eqNullSafe(F.col("_known")))
                .withColumn("change", F.when(F.col("_known").isNull(), "new").otherwise("changed")).drop("_known"))
    version = store.new_version()
    store.write(version, name, news.withColumn("revision", F.lit(revision)))
    store.publish(version)
    return store.read(name, version)


def read_refreshed(store: SnapshotStore, name: str, key: str = "source_id") -> DataFrame:
    """Each document of the collection as last written."""
    stored = store.read_all(name)
    renewed = stored.where("change = 'changed'").groupBy(key).agg(F.max("revision").alias("_last"))
    return (stored.join(renewed, key, "left").where("revision = coalesce(_last, revision)").drop("_last", *OWN))
