"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A text is the set of its runs of five words.  Every run throws darts at the
signature's places as a Poisson process of rate 1, however often it occurs; a
place keeps the run whose dart came first, and a run stops once its next dart
would be later than all places' first ones.  Two texts agree in a place with a
probability that is the Jaccard similarity of their sets, which is also what
links are verified by.

Texts that agree in all places of a band share a bucket.  Linking every text
of a bucket with one centre, one of a few over all bands, connects a group of
near copies with few links.  Buckets that still hold unconnected texts are
compared in blocks, by signature and then by their runs, and give only the
links that connect something new.  A link counts only if the two texts' sets of
runs have a Jaccard similarity of at least ``SIMILARITY``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import broadcast_if_small, linked_groups, staged
from cartwheel.llm.decontamination import words_of
from cartwheel.llm.lm_scoring import GOLDEN, mix

SIMILARITY = 0.8
SHINGLE = 5
BANDS, BAND_PLACES = 25, 5
PLACES = BANDS * BAND_PLACES
#: Signatures that agree less than this are not worth verifying: four standard deviations below the threshold.
LIKELY = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / PLACES) ** 0.5
#: Orders in which a bucket's centre is chosen; a group of near copies gets about as many centres.
CENTRES = 3
BLOCK = 1_024
TILE_ROWS = 4_000


def flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a batch's lists in a row, and each list's first position and the end."""
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), (offsets - offsets[0]).astype(np.int64)


def shingles(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and key of each distinct run of five words; a shorter text is one run."""
    lengths = np.diff(offsets)
    text = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(offsets[1:], lengths) - np.arange(len(tokens))  # words from here to the text's end
    keys = tokens.copy()
    for j in range(1, SHINGLE):
        inside = left > j
        after = np.roll(tokens, -j)
        keys = np.where(inside, mix(keys * GOLDEN + after + np.uint64(1)), keys)
    starts = (left >= SHINGLE) | ((lengths[text] < SHINGLE) & (left == lengths[text]))
    text, keys = text[starts], keys[starts]
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return text[first], keys[first]


def signatures(text: np.ndarray, keys: np.ndarray, texts: int) -> np.ndarray:
    """For each text, the run that arrived first at each place (0 for a text without words)."""
    first, winner = np.full(texts * PLACES, np.inf), np.zeros(texts * PLACES, np.uint64)
    alive, clock, dart = np.arange(len(keys)), np.zeros(len(keys)), 0
    while len(alive):
        dart += 1
        h = mix(keys[alive] + np.uint64(int(GOLDEN) * dart % (1 << 64)))
        clock = clock - np.log(((h >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53)
        place = text[alive] * PLACES + (mix(h) % np.uint64(PLACES)).astype(np.int64)
        np.minimum.at(first, place, clock)
        won = first[place] == clock
        winner[place[won]] = keys[alive[won]]
        last = np.full(texts, -1.0)
        there = np.unique(text[alive])
        last[there] = first.reshape(texts, PLACES)[there].max(axis=1)
        go_on = clock < last[text[alive]]
        alive, clock = alive[go_on], clock[go_on]
    return winner.reshape(texts, PLACES)


def sign(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``same`` (stands for the text's words), ``runs`` (how many), ``bands`` and a short ``signature`` of each text with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 2_048):
                part = batch.slice(k, 2_048)
                tokens, offsets = flat(part.column(2))
                text, keys = shingles(tokens, offsets)
                own = signatures(text, keys, part.num_rows)
                folded = own.reshape(-1, BANDS, BAND_PLACES)
                bands = folded[:, :, 0]
                for j in range(1, BAND_PLACES):
                    bands = mix(bands * GOLDEN + folded[:, :, j])
                short = (mix(own) >> np.uint64(48)).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.bincount(text, minlength=part.num_rows)),
                     pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())), pa.array([s.tobytes() for s in short], pa.binary())],
                    names=["doc_id", "same", "runs", "bands", "signature"])

    words = F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w))
    return (docs.select(F.col("doc_id").cast("bigint"), words.alias("words")).where(F.size("words") > 0)
            .select("doc_id", F.xxhash64("words").alias("same"), "words")
            .mapInArrow(run, "doc_id bigint, same bigint, runs bigint, bands array<bigint>, signature binary"))


def text_runs(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and the distinct ``words`` runs of the documents that ``ids`` names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = flat(batch.column(1))
            text, keys = shingles(tokens, offsets)
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=batch.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64)))], names=["id", "words"])

    asked = staged(ids.select("id").distinct(), "asked-texts")
    words = F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w))
    return staged(docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(broadcast_if_small(asked), "id", "left_semi")
                  .dropDuplicates(["id"]).select("id", words.alias("words")).mapInArrow(run, "id bigint, words array<bigint>"), "text-runs")


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of document ids whose sets of word runs are similar enough."""
    sets = text_runs(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("words").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("words").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared >= SIMILARITY * (F.size("x") + F.size("y") - shared)).select("a", "b")


def connecting_links(rows: DataFrame) -> DataFrame:
    """Links that join different parts of a bucket (``bucket``, ``id``, ``part``, ``runs``, ``signature``, ``words``).

    A bucket is cut into blocks and each pair of blocks compared apart, so
    the work on a large bucket is spread over many tasks.  Two parts need
    one link between them, so a block gives fewer links than it has texts.
    """
    sized = rows.join(rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), "bucket")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = sized.withColumn("own", own).withColumn("other", other).withColumn(
        "group", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))).drop("blocks", "bucket")
    dealt = staged(dealt, "open-buckets")
    tiles = max(1, -(-dealt.count() // TILE_ROWS))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values(["group", "id"], ignore_index=True)
        found: list[tuple[int, int]] = []
        ids, part, runs, words = (tile[c].to_numpy() for c in ("id", "part", "runs", "words"))
        signs = np.frombuffer(b"".join(tile["signature"]), np.uint16).reshape(-1, PLACES)
        edges = np.flatnonzero(np.diff(tile["group"].to_numpy())) + 1
        for lo, hi in zip([0, *edges], [*edges, len(tile)]):
            joined = part[lo:hi].copy()  # the part each text belongs to by now
            for i in range(lo, hi - 1):
                rest = slice(i + 1, hi)
                near = (joined[i + 1 - lo:] != joined[i - lo]) & (np.minimum(runs[rest], runs[i]) >= SIMILARITY * np.maximum(runs[rest], runs[i]))
                at = i + 1 + np.flatnonzero(near)
                for j in at[(signs[at] == signs[i]).mean(axis=1) >= LIKELY]:
                    if joined[j - lo] == joined[i - lo]:
                        continue
                    shared = len(np.intersect1d(words[i], words[j], assume_unique=True))
                    if shared >= SIMILARITY * (runs[i] + runs[j] - shared):
                        found.append((ids[i], ids[j]))
                        joined[joined == joined[j - lo]] = joined[i - lo]
        return pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])

    return (dealt.groupBy(F.pmod("group", F.lit(tiles)).alias("tile")).applyInPandas(compare, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id`` (the smallest id among its near duplicates, itself included) of every row.

    Texts with the same words are always together.  A text without words is
    a group of its own, as is a row without an id.  Repeated rows are
    answered each.
    """
    signed = staged(sign(docs), "signatures")
    same = signed.groupBy("same").agg(F.min("doc_id").alias("id"))
    kinds = staged(signed.join(same, "same").where("doc_id = id").dropDuplicates(["id"]).select("id", "runs", "bands", "signature"), "distinct-texts")
    members = kinds.select("id", F.posexplode("bands").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("bucket"), "id", (F.col("band") % CENTRES).alias("turn"))
    centre = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min_by("id", F.xxhash64("id", "turn")).alias("centre")).where("n > 1")
    shared = staged(members.drop("turn").join(centre, "bucket"), "buckets")
    stars = staged(shared.where("id <> centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct(), "stars")
    links = staged(verified(stars, docs), "near-links")

    parts = staged(linked_groups(links), "near-parts")
    placed = shared.where("n > 2").join(parts.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("part"))
    still_open = placed.groupBy("bucket").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y").select("bucket")
    rows = placed.join(still_open, "bucket").join(kinds.select("id", "runs", "signature"), "id")
    rows = staged(rows, "open-parts")
    more = staged(connecting_links(rows.join(text_runs(docs, rows), "id")), "more-links")
    if not more.isEmpty():
        parts = linked_groups(links.unionByName(more))
    of_text = same.join(parts, F.col("id") == F.col("node"), "left").select("same", F.coalesce("root", "id").alias("group_id"))
    grouped = signed.where("doc_id is not null").select("doc_id", "same").distinct().join(of_text, "same").groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    return docs.select(F.col("doc_id").cast("bigint")).join(grouped, "doc_id", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
