"""A toxicity classifier that does not react to which group a text mentions.

A text is the set of its words and of their four-letter beginnings.  A
logistic model over the most telling of these is fitted to labelled texts,
with a penalty on how far a text's score moves when the identity terms in it
are swapped for others of the same kind ("counterfactual" texts).  Neutral
mentions of a group then weigh nothing by themselves.

The model is fitted on a bounded sample of labelled rows (``MAX_LABELLED``)
and has at most ``MAX_FEATURES`` weights; scoring reads every whole text once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import distinct_sample, staged, with_columns_of_text

MAX_LABELLED = 20_000
MAX_FEATURES = 2_000
MIN_TEXTS = 5  # of the sample, for a feature to count
MIN_CHI2 = 20.0
SWAP_PENALTY = 10.0
RIDGE = 1e-4

#: Identity terms by kind; a term is swapped for the next one of its line.
IDENTITY_TERMS = """
christian muslim jewish hindu buddhist atheist
christians muslims jews hindus buddhists atheists
women men girls boys
gay lesbian bisexual straight transgender
black white asian latino african european
immigrants refugees foreigners natives
christen muslime juden hindus buddhisten atheisten
frauen männer mädchen jungen
chrétiens musulmans juifs hindous bouddhistes athées
femmes hommes filles garçons
cristianos musulmanes judíos hindúes budistas ateos
mujeres hombres chicas chicos
"""
SWAPS = {term: line[(i + 1) % len(line)] for line in map(str.split, IDENTITY_TERMS.strip().splitlines())
         for i, term in enumerate(line)}
WORD = re.compile(r"[^\W\d_]+")


def features(words: set[str]) -> set[str]:
    return words | {w[:4] + "*" for w in words}


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def swapped(words: set[str]) -> set[str]:
    """The words after every identity term is swapped for another of its kind."""
    return {SWAPS.get(w, w) for w in words}


@dataclass
class ToxicityModel:
    """Weights of word features and a bias; ``score`` gives the probability that a text is toxic."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        known = self.weights
        total = self.bias + sum(known[f] for f in sorted(features(words_of(text)) & known.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


def fit_logistic(rows: list[list[int]], twins: list[list[int]], labels: np.ndarray, size: int,
                 penalty: float = SWAP_PENALTY, ridge: float = RIDGE, steps: int = 600) -> np.ndarray:
    """Weights (bias last) that minimise log loss + ridge + penalty * (score change under the swap)^2, by Adam."""
    def flat(sets: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return (np.repeat(np.arange(len(sets)), [len(s) for s in sets]),
                np.fromiter((i for s in sets for i in s), np.int64))

    n = len(rows)
    changed = [i for i in range(n) if rows[i] != twins[i]]
    at, col = flat(rows)
    before, after = flat([rows[i] for i in changed]), flat([twins[i] for i in changed])
    w, m, v = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        z = np.bincount(at, w[col], n) + w[-1]
        off = (1 / (1 + np.exp(-np.clip(z, -40, 40))) - labels) / n
        g = np.append(np.bincount(col, off[at], size), off.sum()) + ridge * np.append(w[:-1], 0)
        if changed:
            move = (np.bincount(before[0], w[before[1]], len(changed))
                    - np.bincount(after[0], w[after[1]], len(changed))) * 2 * penalty / len(changed)
            g[:-1] += np.bincount(before[1], move[before[0]], size) - np.bincount(after[1], move[after[0]], size)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def fit_toxicity(labelled: DataFrame, max_labelled: int = MAX_LABELLED, max_features: int = MAX_FEATURES,
                 draw: str | None = None) -> ToxicityModel:
    """Fit a model to ``text`` and ``toxic`` (0 or 1); rows with a null label are left out.

    About ``max_labelled`` distinct rows are used, drawn by a hash of the
    text, which the column ``draw`` may hold (see ``distinct_sample``).
    Without any labelled row the model scores every text 0.5.
    """
    known = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"),
                            *[draw] if draw else []).where("toxic in (0, 1)")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words_of(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([sorted(features(w)) for w in words], pa.list_(pa.string())),
                 pa.array([sorted(features(swapped(w))) if w & SWAPS.keys() else None for w in words], pa.list_(pa.string()))],
                names=["toxic", "features", "twin"])

    sample = staged(distinct_sample(known, max_labelled, draw=draw).select("text", "toxic").mapInArrow(split, "toxic int, features array<string>, twin array<string>"), "toxicity-sample")
    n, toxic = sample.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not n:
        return ToxicityModel({}, 0.0)
    if toxic in (0, n):  # nothing to tell apart
        return ToxicityModel({}, float(np.log(((toxic or 0) + 0.5) / (n - (toxic or 0) + 0.5))))
    a, both = F.col("a").cast("double"), F.col("both").cast("double")
    chi2 = (n * F.pow(a * (n - toxic) - (both - a) * toxic, 2)
            / (F.lit(float(toxic) * (n - toxic)) * both * F.greatest(n - both, F.lit(1.0))))
    counted = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
               .agg(F.sum("toxic").alias("a"), F.count(F.lit(1)).alias("both")).where(F.col("both") >= MIN_TEXTS)
               .withColumn("chi2", chi2).where(F.col("chi2") >= MIN_CHI2)
               .orderBy(F.desc("chi2"), "feature").limit(max_features))
    names = [r["feature"] for r in counted.select("feature").collect()]
    names += sorted(features(set(SWAPS)) - set(names))  # so that the penalty can reach them
    place = {f: i for i, f in enumerate(names)}

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = lambda values: None if values is None else [place[f] for f in values if f in place]
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)] + [pa.array([keep(v.as_py()) for v in batch.column(i)], pa.list_(pa.int32())) for i in (1, 2)],
                names=["toxic", "row", "twin"])

    rows = sample.mapInArrow(reduce, "toxic int, row array<int>, twin array<int>").collect()
    rows.sort(key=lambda r: (r["toxic"], r["row"], r["twin"] or []))
    w = fit_logistic([r["row"] for r in rows], [r["row"] if r["twin"] is None else r["twin"] for r in rows],
                     np.array([r["toxic"] for r in rows], float), len(names))
    return ToxicityModel({f: float(x) for f, x in zip(names, w) if abs(x) > 1e-6}, float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add ``name``: the probability that the whole text is toxic (a null text counts as empty)."""
    return with_columns_of_text(docs, {name: "double"}, lambda texts: [(model.score(t),) for t in texts])
