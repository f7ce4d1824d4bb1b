"""Quality rules, integer clustering and whitening against plain computations on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import centroids, quality, whitening

WORDS = ["north", "river", "stone", "été", "walks", "under", "seven", "lamps", "quiet", "maßen", "garden", "opens", "later", "ship"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "en", "ly", "ta"]) for _ in range(words))


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXTS = [prose(1, 200), prose(2, 30), None, "", " \n\t", "a b c a b c", "x " * 300, "\n".join([prose(3, 9)] * 12), prose(4, 90).replace(" ", "*** "),
         prose(5, 120).upper(), "no break space " + prose(6, 70), "\n".join(prose(i, 12) for i in range(900)), prose(1, 200), "1 2 3 4 5 6 7 8 9 " * 9]


def test_counts_and_verdicts_match_plain_ones(spark):
    docs = spark.createDataFrame([(i % 5, t, "kept") for i, t in enumerate(TEXTS)], "doc_id int, text string, words string")
    rows = quality.judge_quality(docs, report=NAMES).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert tuple(row[n] for n in NAMES) == plain_counts(row["text"])
        broken = {r.name for r in quality.RULES if r.rejects(quality.Counts(row["text"]))}
        assert row["rejected_by"] in broken if broken else row["rejected_by"] is None
    assert {r["text"] for r in rows if r["rejected_by"] is None} == {TEXTS[0], TEXTS[10], TEXTS[11]}
    assert quality.judge_quality(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        quality.judge_quality(docs.withColumn("rejected_by", F.lit(1)))


def test_rules_are_ordered_by_rejections_per_second():
    # Rule 0 rejects most but slowly; once rule 1 has run, rule 2 has nothing left to reject.
    assert quality.cheapest_order({0b001: 50, 0b110: 40, 0b000: 10}, [10.0, 1.0, 2.0]) == [1, 0, 2]
    assert quality.cheapest_order({}, [3.0, 1.0, 2.0]) == [1, 2, 0]


def plain_clusters(x: dict[int, list[int]], k: int, rounds: int) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    middle = [x[i] for i in sorted(x, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle))
    for _ in range(rounds):
        own = {i: near(v)[1] for i, v in x.items()}
        middle = [[sum(col) // len(col) for col in zip(*(x[i] for i in x if own[i] == n))] or c for n, c in enumerate(middle)]
    return {i: near(v) for i, v in x.items()}, middle


def test_clusters_match_plain_distances(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-3, 4, (400, 6)).astype(float) / 4  # few distinct values, so many distances tie
    x[300:] = x[7]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [1.0] * 5, 1), (902, [float("nan")] + [1.0] * 5, 1), (903, [None] + [1.0] * 5, 1), (904, [1e300] * 6, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, cluster int")
    got = {r["vec_id"]: r for r in centroids.cluster_vectors(table, k=12, rounds=3, dimensions=6, scale=8).collect()}
    want, middle = plain_clusters({i: [int(np.floor(8 * c)) for c in v] for i, v, _ in rows}, 12, 3)
    assert {i: (r["distance"], r["cluster"]) for i, r in got.items()} == want
    for r in got.values():
        assert r["inertia"] == sum(d for d, _ in want.values())
        assert r["cluster_inertia"] == sum(d for d, c in want.values() if c == r["cluster"])
        assert r["centroid_sha256"] == sha256(",".join(map(str, middle[r["cluster"]])).encode()).hexdigest()


def test_few_or_no_vectors_to_cluster(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, [3.0, 1.0])], "vec_id bigint, embedding array<float>")
    assert [r["distance"] for r in centroids.cluster_vectors(table, k=5, dimensions=2).collect()] == [0, 0, 0]
    assert centroids.cluster_vectors(table.limit(0)).count() == 0


def test_whitened_vectors_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 7)) * [5, 3, 3, 2, 1, 1, 0.5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1_000 + i, x[3].tolist()) for i in range(300)]
    odd = [(900, None), (901, [1.0] * 5), (902, [float("inf")] + [1.0] * 6), (903, [None] + [1.0] * 6), (904, [])]
    got = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"), components=5).collect()
    ints = {i: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for i, v in rows}
    distinct = np.unique(list(ints.values()), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 5 * len(rows) and {r["n"] for r in got} == {n}
    for r in got:
        own, e, axis = ints[r["vec_id"]], values[-r["component"]], axes[:, -r["component"]]
        assert r["deviation"] == ((n * own - sums) ** 2).sum()
        assert abs(r["whitened"]) == pytest.approx(abs((own - sums / n) @ axis / np.sqrt(e)), abs=1e-8)
        assert r["explained"] == pytest.approx(e / values.sum()) and r["identity_error"] < 1e-12


def test_close_eigenvalues_are_told_apart():
    """Eigenvalues that single precision cannot tell from each other, and some that are equal."""
    rng = np.random.default_rng(6)
    axes = np.linalg.qr(rng.normal(size=(12, 12)))[0].astype(np.longdouble)
    for _ in range(3):
        axes = axes @ (1.5 * np.eye(12) - 0.5 * axes.T @ axes)
    values = np.array([3, 2 + 3e-9, 2 + 2e-9, 2 + 1e-9, 2, 1, 1, 1, 0.5, 1e-3, 1e-6, 0], np.longdouble)
    found, x = whitening.eigen((axes * values) @ axes.T)
    assert np.abs(found - values).max() < 1e-17
    assert np.abs(x.T @ x - np.eye(12)).max() < 1e-17
    apart = np.abs(np.abs(axes.T @ x) - np.eye(12))
    assert apart[[0, 8, 9, 10, 11]].max() < 1e-11  # a smaller gap costs digits: here at least 1e-6
    assert apart[1:5].max() < 1e-8 and apart[5:8, :5].max() < 1e-17 > apart[5:8, 8:].max()


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id bigint, embedding array<float>")
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0
    flat = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.25, 1.0])], "vec_id bigint, embedding array<float>")
    assert sorted((r["component"], abs(r["whitened"])) for r in whitening.whiten(flat).collect()) == [(1, 1.0), (1, 1.0)]
