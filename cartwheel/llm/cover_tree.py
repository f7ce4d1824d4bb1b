"""All pairs of vectors above a cosine threshold, found by traversing cover trees in pairs.

Vectors are scaled to length one, where a cosine is a distance.  A cover
tree nests balls of halving radii; two balls are skipped when even their
nearest points would be too far apart, linked as a whole when even their
farthest points are near enough, and compared point by point only at the
leaves.  The result is exact.

The top of the tree is a net of centres from a sample, at the level of its
halving distances that leaves the least to compare.  Each vector joins its
nearest centre's cell and visits the cells that a link could reach, so cells
far apart never meet.  Vectors close to their centre are all linked with each
other and never compared.  Cells are traversed in tasks of their own, large
ones in several.  Equal vectors are traversed once.  Where vectors have no
clusters at all, no bound excludes anything and every part meets every other.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import linked_groups, staged

THRESHOLD = 0.9
SAMPLE, CENTRES = 8_192, 1_024  # the most vectors that the top is built from, and the most centres it has
GROUP_ROWS = 8_192
BLOCK = 1_024
SENDING = 1_000  # comparisons that take as long as sending a vector to another cell
CORE, REST, VISITOR = 0, 1, 2
LEAF, CHILDREN = 512, 32
SLACK = 1e-6  # bounds closer than this to the threshold decide nothing


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - point) ** 2).sum(axis=1))


@dataclass
class Ball:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Ball] = field(default_factory=list)


def cover_tree(x: np.ndarray, rows: np.ndarray, reach: float = 1.0) -> Ball:
    """Nested balls over ``x[rows]``; children lie within ``reach``, halved at each level.

    Points that the first ``CHILDREN`` balls of a level leave over, or that
    would be alone in theirs, stay together in one leaf.
    """
    centre = x[rows].mean(axis=0)
    ball = Ball(centre, float(distances(x[rows], centre).max()), rows)
    if len(rows) <= LEAF or ball.radius < SLACK:
        return ball
    left, alone = rows, []
    for _ in range(CHILDREN):
        if not len(left):
            break
        near = distances(x[left], x[left[0]]) <= reach
        if near.sum() > 1:
            ball.children.append(cover_tree(x, left[near], reach / 2))
        else:
            alone.append(left[near])
        left = left[~near]
    rest = np.concatenate([left, *alone])
    if not ball.children:
        return ball
    if len(rest):
        middle = x[rest].mean(axis=0)
        ball.children.append(Ball(middle, float(distances(x[rest], middle).max()), rest))
    return ball


class Links:
    """What a traversal finds: how many vectors each row links with, and the smallest row it is connected to."""

    def __init__(self, copies: np.ndarray):
        self.copies, self.count, self.root = copies, np.zeros(len(copies), np.int64), np.arange(len(copies))
        self.a: list[np.ndarray] = []
        self.b: list[np.ndarray] = []

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link pairs of rows."""
        np.add.at(self.count, a, self.copies[b])
        np.add.at(self.count, b, self.copies[a])
        self.a.append(a)
        self.b.append(b)

    def add_all(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link every row of ``a`` with every row of ``b`` (the same rows: with each other)."""
        if a is b:
            self.count[a] += self.copies[a].sum() - self.copies[a]
        else:
            self.count[a] += self.copies[b].sum()
            self.count[b] += self.copies[a].sum()
        every = np.concatenate([a, b])
        self.a.append(every)
        self.b.append(np.full(len(every), every[0]))

    def roots(self) -> np.ndarray:
        if self.a:
            a, b = np.concatenate(self.a), np.concatenate(self.b)
            while True:
                before = self.root.copy()
                np.minimum.at(self.root, a, before[b])
                np.minimum.at(self.root, b, before[a])
                self.root = self.root[self.root]
                if (before == self.root).all():
                    break
        return self.root


def traverse(x: np.ndarray, a: Ball, b: Ball, threshold: float, links: Links) -> None:
    """Find all links between the rows of two balls (a ball with itself: inside it)."""
    limit = float(np.sqrt(2 - 2 * threshold))
    apart = float(np.sqrt(((a.centre - b.centre) ** 2).sum()))
    if apart - a.radius - b.radius > limit + SLACK:
        return
    if apart + a.radius + b.radius < limit - SLACK:
        links.add_all(a.rows, b.rows)
    elif a is b and a.children:
        for i, child in enumerate(a.children):
            for other in a.children[i:]:
                traverse(x, child, other, threshold, links)
    elif a.children and (a.radius >= b.radius or not b.children):
        for child in a.children:
            traverse(x, child, b, threshold, links)
    elif b.children:
        for child in b.children:
            traverse(x, a, child, threshold, links)
    else:
        right = x[b.rows].astype(np.float32).T  # a quick first look; doubles decide
        for k in range(0, len(a.rows), 1_024):
            own = a.rows[k:k + 1_024]
            i, j = np.nonzero(x[own].astype(np.float32) @ right >= threshold - 1e-5)
            i, j = own[i], b.rows[j]
            if a is b:
                i, j = i[i < j], j[i < j]
            sure = np.einsum("ij,ij->i", x[i], x[j]) >= threshold
            links.add(i[sure], j[sure])


def home_and_visits(x: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest centre, whether it is in that cell's core, and which other cells it has to visit.

    A vector links with nothing beyond the plane half-way between two centres
    if it is farther from that plane than a link is long.  Of two cells that
    may share a link, only one is visited.
    """
    limit = float(np.sqrt(2 - 2 * threshold))
    squares = np.maximum(2 - 2 * x @ centres.T, 0)
    home, n = squares.argmin(axis=1), np.arange(len(centres))
    nearest = squares[np.arange(len(x)), home]
    apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
    reach = squares - nearest[:, None] <= 2 * apart * (limit + SLACK) + SLACK
    turn = (n[None, :] < home[:, None]) == ((n[None, :] + home[:, None]) % 2 == 0)
    return home, np.sqrt(nearest) <= limit / 2 - SLACK, reach & turn & (n[None, :] != home[:, None])


def choose_centres(x: np.ndarray, threshold: float, share: float = 1.0) -> np.ndarray:
    """The net of a sample, among those of halving distances, that leaves the least work: pairs to compare, and rows to send.

    ``share`` is the sample's share of all vectors.
    """
    best, least, reach = x[:1], np.inf, 2.0
    while reach > SLACK:
        own, left = [], np.arange(len(x))
        while len(left) and len(own) <= CENTRES:
            own.append(left[0])
            left = left[distances(x[left], x[left[0]]) > reach]
        if len(own) > CENTRES:
            break
        core, rest, visitors = np.zeros((3, len(own)))
        for k in range(0, len(x), BLOCK):
            home, inside, visits = home_and_visits(x[k:k + BLOCK], x[own], threshold)
            core += np.bincount(home[inside], minlength=len(own))
            rest += np.bincount(home[~inside], minlength=len(own))
            visitors += visits.sum(axis=0)
        pairs = (core * (rest + visitors) + rest * (rest / 2 + visitors)).sum()
        work = float(pairs / share + SENDING * visitors.sum())
        if work < least:
            best, least = x[own], work
        reach /= 2
    return best


def usable(v: Column) -> Column:
    """Not null, no null or non-finite component, not zero."""
    finite = F.forall(v, lambda e: F.coalesce(~F.isnan(e) & (F.abs(e) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(v, lambda e: e != 0), F.lit(False))


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with a cosine of at least ``threshold``) and ``component_id`` of every row.

    A component is named by its smallest id.  Vectors that are null, zero or
    hold null or non-finite components link with nothing; shorter vectors
    count as filled up with zeros.  Rows that share an id are separate
    vectors when counted, and one when connected.  An empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    raw = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("v"))
    good = raw.where(usable(F.col("v")) & F.col("vec_id").isNotNull()).select("vec_id", "v", F.struct(F.xxhash64("v"), F.hash("v")).alias("same"))
    distinct = staged(good.groupBy("same").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v")), "distinct-vectors")
    total = distinct.count()
    width = distinct.agg(F.max(F.size("v"))).first()[0] or 1

    def matrix(values: pd.Series) -> np.ndarray:
        out = np.zeros((len(values), width))
        for row, v in zip(out, values):
            row[:len(v)] = v
        return unit(out / np.abs(out).max(axis=1, keepdims=True))

    sample = distinct.where(F.pmod(F.xxhash64("same"), F.lit(1 << 30)) < min(1.0, SAMPLE / max(1, total)) * (1 << 30)).select("id", "v").toPandas()
    centres = choose_centres(matrix(sample.sort_values("id")["v"]), threshold, len(sample) / total) if len(sample) else np.eye(1, width)

    def place(batches):
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                own = batch.iloc[k:k + BLOCK]
                x = matrix(own["v"])
                home, inside, visits = home_and_visits(x, centres, threshold)
                guest, cell = np.nonzero(visits)
                at = np.concatenate([np.arange(len(x)), guest])
                yield pd.DataFrame({"id": own["id"].to_numpy()[at], "copies": own["copies"].to_numpy()[at], "v": list(x[at]),
                                    "cell": np.concatenate([home, cell]),
                                    "role": np.concatenate([np.where(inside, CORE, REST), np.full(len(guest), VISITOR)])})

    placed = staged(distinct.select("id", "copies", "v").mapInPandas(place, "id bigint, copies bigint, v array<double>, cell int, role int"), "placed-vectors")
    core = placed.where(F.col("role") == CORE).select("id", "copies", "cell")
    whole = core.groupBy("cell").agg(F.sum("copies").alias("all"), F.min("id").alias("root"))
    together = core.join(F.broadcast(whole), "cell").select("id", (F.col("all") - F.col("copies")).alias("n"), "root")

    # Cells are cut into parts: each part of the core meets each part of the others, and those meet each other.
    parts_of = lambda n: F.ceil(n / group_rows).cast("int")
    cells = placed.groupBy("cell").agg(parts_of(F.count_if(F.col("role") == CORE)).alias("cores"),
                                       parts_of(F.count_if(F.col("role") != CORE)).alias("others")).where("others > 0")
    tiles = F.expr(f"""CASE WHEN role = {CORE} THEN transform(sequence(0, others - 1), j -> struct(part AS core, j AS one, j AS two))
        ELSE concat(transform(sequence(0, greatest(cores, 1) - 1), i -> struct(i AS core, part AS one, part AS two)),
                    transform(filter(sequence(0, others - 1), j -> j <> part), j -> struct(0 AS core, least(j, part) AS one, greatest(j, part) AS two))) END""")
    part = F.pmod(F.xxhash64("id"), F.when(F.col("role") == CORE, F.col("cores")).otherwise(F.col("others"))).cast("int")
    dealt = placed.join(F.broadcast(cells), "cell").withColumn("part", part).select("id", "copies", "v", "cell", "role", "part", F.explode(tiles).alias("tile"))

    def compare(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        _, core_part, one, two = key
        tile = tile.sort_values("id", ignore_index=True)
        x, role, own = np.stack(tile["v"]), tile["role"].to_numpy(), tile["part"].to_numpy()
        links = Links(tile["copies"].to_numpy())

        def tree(which: int, part: int | None = None) -> Ball | None:
            rows = np.flatnonzero((role == which) & (part is None or own == part))
            return cover_tree(x, rows) if len(rows) else None

        if one == two:
            rest, visitors, middle = tree(REST), tree(VISITOR), tree(CORE)
            meetings = [(middle, rest), (middle, visitors)] + [(rest, rest), (rest, visitors)] * int(core_part == 0)
        else:
            first, second = tree(REST, one), tree(REST, two)
            meetings = [(first, second), (first, tree(VISITOR, two)), (tree(VISITOR, one), second)]
        for a, b in meetings:
            if a and b:
                traverse(x, a, b, threshold, links)
        ids = tile["id"].to_numpy()
        return pd.DataFrame({"id": ids, "n": links.count, "root": ids[links.roots()]})[links.count > 0]

    compared = dealt.select("id", "copies", "v", "role", "part", "cell", "tile.*").groupBy("cell", "core", "one", "two").applyInPandas(
        compare, "id bigint, n bigint, root bigint")
    found = staged(compared.unionByName(together), "vector-links")
    parts = linked_groups(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    of_vector = (distinct.select("same", "id", "copies").join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
                 .join(parts, F.col("id") == F.col("node"), "left")
                 .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id")))
    linked = good.select("vec_id", "same").join(of_vector, "same").select("vec_id", "n_links", "component_id")
    rest = raw.where(~usable(F.col("v")) | F.col("vec_id").isNull()).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(rest)
