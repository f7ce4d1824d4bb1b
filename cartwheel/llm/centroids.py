"""Clustering vectors around centroids in exact integer arithmetic.

Vectors become integers, so sums, means and distances are exact and a run
gives the same clusters however its rows are spread over the cluster.

The nearest of k centroids is found by a tournament: the plane halfway
between two centroids is an integer normal and a threshold, and the side a
vector lies on says which of the two is nearer.  k - 1 such tests leave one
winner; only its distance is computed.  On the plane the smaller number wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import staged

ROWS = 8_192  # that a task compares at once


class Bisectors:
    """Normal and threshold of the plane between each pair of centroids, from the smaller number to the larger."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[None] - centroids[:, None])
        squares = (centroids * centroids).sum(axis=1)
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, x: np.ndarray) -> np.ndarray:
        """The number of each row's nearest centroid, the smallest one of equally near ones."""
        winner = np.zeros(len(x), np.int64)
        for rival in range(1, len(self.centroids)):
            beyond = np.einsum("ij,ij->i", x, self.normals[winner, rival]) > self.thresholds[winner, rival]
            winner[beyond] = rival
        return winner


def matrices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Portions of rows with their vectors as one integer matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part.column(column).flatten().to_numpy().astype(np.int64).reshape(part.num_rows, -1)


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``x``, each component c as floor(scale * c), of every usable vector."""
    most = math.isqrt((1 << 60) // dimensions)  # so that squared distances fit 64 bits
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) * scale < min(most, 1 << 31)))
    return (vectors.where((F.size("embedding") == dimensions) & usable)
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("int")).alias("x")))


def first_centroids(x: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r["x"] for r in x.orderBy(mark, "x").limit(k).collect()], np.int64)


def moved(x: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean, rounded down, of the vectors nearest to it; a centroid without any stays."""
    k, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, n, sums = Bisectors(centroids), np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for _, own in matrices(batches, 0):
            nearest = planes.nearest(own)
            order = np.argsort(nearest, kind="stable")
            found, first = np.unique(nearest[order], return_index=True)
            sums[found] += np.add.reduceat(own[order], first)
            n += np.bincount(nearest, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(n), pa.array(list(sums), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    totals = (x.select("x").mapInArrow(add_up, "cluster bigint, n bigint, sums array<bigint>").groupBy("cluster")
              .agg(F.sum("n").alias("n"), *(F.sum(F.get("sums", F.lit(i))) for i in range(dimensions))).where("n > 0").collect())
    out = centroids.copy()
    for cluster, n, *sums in totals:
        out[cluster] = [s // n for s in sums]
    return out


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Cluster the column ``embedding`` of every row and keep ``vec_id``; other columns are ignored.

    ``rounds`` times every vector goes to its nearest centroid and each
    centroid moves to the mean of its vectors.  Returns, after one more
    assignment: ``cluster``, squared ``distance``, ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all vectors, null
    if the sum does not fit a bigint), and ``centroid_sha256``.

    Vectors that are null, have another length, hold null or non-finite
    components, or components too large for exact squared distances, are left
    out.  With fewer than ``k`` vectors each one starts a cluster.  Repeated
    rows count each; without a usable vector the result is empty.
    """
    x = staged(integer_vectors(vectors, dimensions, scale), "integer-vectors")
    centroids = first_centroids(x, k, seed).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(x, centroids)
    marks = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        for part, own in matrices(batches, 1):
            nearest = planes.nearest(own)
            apart = own - centroids[nearest]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(nearest.astype(np.int32)), pa.array((apart * apart).sum(axis=1))],
                                             names=["vec_id", "cluster", "distance"])

    kind = x.schema["vec_id"].dataType.simpleString()
    found = staged(x.mapInArrow(assign, f"vec_id {kind}, cluster int, distance bigint"), "clusters")
    inertia = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))  # at most k rows
    named = x.sparkSession.createDataFrame(list(enumerate(marks)), "cluster int, centroid_sha256 string")
    total = found.agg(F.try_sum("distance")).scalar()
    return (found.join(F.broadcast(inertia), "cluster").join(F.broadcast(named), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256"))
