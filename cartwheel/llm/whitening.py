"""Whitening embeddings: uncorrelated components of unit variance, strongest first.

The covariance is summed over the cluster in one pass, on integers around a
whole-numbered centre, so that nothing cancels and the order of rows does not
matter.  Its eigenvectors are found quickly in single precision and then
corrected by the iteration of Ogita and Aishima, which needs nothing but
matrix products in extended precision and doubles the correct digits each
time.  Where eigenvalues lie too close for it, the vectors that share them
are first separated by a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import staged

COMPONENTS, SCALE, OFFSET = 16, 64, 1_000_000
LARGEST = 1 << 40  # a scaled entry beyond this is no embedding
ROWS = 8_192  # that a task holds as a matrix at once
EXACT = np.longdouble


def split_cluster(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The columns of ``x``, which span eigenvectors with nearly equal eigenvalues, turned into those eigenvectors."""
    middle = np.einsum("ij,ij->", x, a @ x) / np.einsum("ij,ij->", x, x)
    within = x.T @ (a @ x - middle * x)  # without the shared part, so that the small differences keep their digits
    most = np.abs(within).max()
    if not most:
        return x
    turn = np.linalg.eigh(((within + within.T) / (2 * most)).astype(np.float64))[1].astype(EXACT)
    return x @ (1.5 * turn - turn @ (turn.T @ turn) / 2)  # at right angles beyond double precision


def refined(a: np.ndarray, x: np.ndarray, steps: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the symmetric matrix ``a``, falling, and its eigenvectors, from approximate ones in the columns of ``x``."""
    a, x, size = a.astype(EXACT), x.astype(EXACT), np.linalg.norm(a.astype(np.float64))
    for _ in range(steps):
        off = np.eye(len(a), dtype=EXACT) - x.T @ x
        s = x.T @ (a @ x)
        off, s = (off + off.T) / 2, (s + s.T) / 2  # so that rounding turns close vectors but keeps them at right angles
        values = np.diag(s) / (1 - np.diag(off))
        gap = values[None] - values[:, None]
        unsure = 2 * float(np.linalg.norm((s - np.diag(values)).astype(np.float64)) + size * np.linalg.norm(off.astype(np.float64)))
        close = np.abs(gap) <= unsure
        change = np.where(close, off / 2, (s + off * values[None]) / np.where(close, 1, gap))
        x = x + x @ change
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        borders = [0, *(np.flatnonzero(values[:-1] - values[1:] > unsure) + 1), len(values)]
        for first, end in zip(borders, borders[1:]):
            if end - first > 1:
                x[:, first:end] = split_cluster(a, x[:, first:end])
        if np.abs(change).max() < 1e-17:
            break
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order] / np.sqrt(np.einsum("ij,ij->j", x, x))[order]


def eigen(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors (columns) of a covariance matrix in extended precision."""
    most = np.abs(covariance).max() or 1
    return refined(covariance, np.linalg.eigh((covariance / most).astype(np.float32))[1])


def matrices(batches: Iterator[pa.RecordBatch], column: int, centre: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Portions of rows with their vectors, less ``centre``, as one integer matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part.column(column).flatten().to_numpy().reshape(part.num_rows, -1) - centre


def covariance_of(x: DataFrame, n: int, centre: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Covariance of the ``n`` rows of ``x`` (divisor ``n``), whose sum is n * ``centre`` + ``rest``."""
    size, beside = len(centre), rest.astype(EXACT) / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, own in matrices(batches, 0, centre):
            own = own.astype(np.float64)
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "row"])

    rows = (x.mapInArrow(products, "i bigint, row array<double>").groupBy("i")
            .agg(*(F.sum(F.get("row", F.lit(j))) for j in range(size))).collect())
    squares = np.array([r[1:] for r in sorted(rows)], EXACT)
    return squares / n - np.outer(beside, beside)


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Project ``embedding`` of every row on the strongest ``components`` and keep ``vec_id``; other columns are ignored.

    Entries c are taken as x = floor(scale * c) + offset.  Mean and covariance
    are those of the distinct vectors, so copies do not pull them.  One row
    per vector and component: ``component`` from 1, ``n`` distinct vectors,
    ``deviation`` (the squared distance of n * x from the sum of all distinct
    x, null if it does not fit a bigint), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the
    whitened distinct vectors are from uncorrelated unit variance).

    Vectors that are null, hold null, non-finite or absurdly large entries, or
    differ in length from most others are left out.  Directions without any
    variance are no components; with fewer than two distinct vectors, or an
    empty table, there are none and the result is empty.
    """
    fine = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) * scale < LARGEST))
    usable = vectors.select("vec_id", "embedding").where((F.size("embedding") > 0) & fine)
    length = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = length["size"] if length else 1
    x = staged(usable.where(F.size("embedding") == size).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset).alias("x")), "integer-vectors")
    distinct = staged(x.select("x").distinct(), "distinct-vectors")
    schema = (f"vec_id {x.schema['vec_id'].dataType.simpleString()}, component int, n bigint, deviation bigint, "
              "whitened double, explained double, identity_error double")
    n, *sums = distinct.agg(F.count(F.lit(1)), *(F.sum(F.get("x", F.lit(i))) for i in range(size))).first()

    if n < 2:
        return x.sparkSession.createDataFrame([], schema)
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = np.array([s - n * c for s, c in zip(sums, centre.tolist())], np.int64)
    covariance = covariance_of(distinct, n, centre, rest)
    values, axes = eigen(covariance)
    strong = np.flatnonzero(values > values[0] * size * 1e-14)[:components]
    project = (axes[:, strong] / np.sqrt(values[strong])).astype(np.float64)
    explained = (values[strong] / np.trace(covariance)).astype(np.float64)
    error = float(np.abs(project.T @ covariance @ project - np.eye(len(strong))).max())
    k, mean = len(strong), rest / n

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in matrices(batches, 1, centre):
            rough = ((own * float(n) - rest) ** 2).sum(axis=1)
            exact = ((own * n - rest) ** 2).sum(axis=1)
            each = len(own)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(np.repeat(np.arange(each), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), each)),
                 pa.array(np.full(each * k, n)), pa.array(np.repeat(exact, k), mask=np.repeat(rough > 9.2e18, k)),
                 pa.array(((own - mean) @ project).reshape(-1)), pa.array(np.tile(explained, each)), pa.array(np.full(each * k, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return x.mapInArrow(place, schema)
