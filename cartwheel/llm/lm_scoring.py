"""Scoring texts with a word-pair language model kept in a log-frequency Bloom filter.

Counts of words and word pairs are gathered from the whole corpus.  The
filter holds one entry per doubling of an n-gram's count; probing those
entries one after the other tells the count to within a factor of two.
Beside it stand the exact counts of words, for a plain word-frequency score.

N-grams are dealt to segments by a hash, and the number of segments follows
the size of the corpus, so a segment stays small and nothing is left out.
Where all segments together are small they are broadcast and every task
probes them.  Larger ones stay where they are: each block of texts sends every
segment the n-grams that belong there, each once however often it occurs, and
gets the counts back.  Both ways give the same scores.

A token's probability mixes the pair's share of its first word with the
word's own share.  The weight of the pair's share is the chance that a pair
has been seen before, which is one minus the share of tokens whose pair
occurs once in the corpus (Good and Turing's estimate).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import staged

SEGMENT_BYTES, LEAST_SEGMENTS = 1 << 25, 32  # text whose n-grams share a segment
BROADCAST_BYTES = 1 << 22  # largest model that every task gets whole
PROBES, BITS_PER_ENTRY = 3, 12  # an n-gram that was never seen then passes for a seen one in 1% of cases
WEIGHTS = 0.001, 0.999  # the least and the greatest weight of a pair's share
BLOCK_TEXTS, BLOCK_CHARS = 4_096, 1 << 22  # that a task turns into n-grams at once
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
END = 0  # key of the mark before and after every text; no word has it in practice
SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all their bits."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


LOW = np.uint64(0xFFFFFFFF)  # of a pair's key; these bits tell all but one in a thousand pairs of a segment apart


def level_of(count: np.ndarray) -> np.ndarray:
    """1 for a count of 1, and one more for each doubling; 0 for none."""
    return np.frexp(count)[1].astype(np.int64)


def rounded(level: np.ndarray) -> np.ndarray:
    """The count that stands for all counts of a level; 0 for level 0."""
    return np.where(level > 1, 1.4 * 2.0 ** (level - 1.0), level)


def small(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed: the bytes each takes, the bytes of all, the data."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    data = numbers.astype(kind).tobytes()
    return bytes([kind.itemsize]) + len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def large(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[1:9], "little")
    return np.frombuffer(pa.decompress(data[9:], size, "zstd", asbytes=True) if size else b"", f"u{data[0]}").astype(np.int64)


def places(pairs: np.ndarray) -> np.ndarray:
    """Numbers given in order of first use, as how far back each lies, 0 for a new one; mostly 0, which compresses well."""
    highest = np.maximum.accumulate(pairs)
    return np.where(np.diff(highest, prepend=-1) > 0, 0, highest + 1 - pairs)


def numbers_at(back: np.ndarray) -> np.ndarray:
    """The numbers that ``places`` was given."""
    seen = np.cumsum(back == 0)
    return np.where(back == 0, seen - 1, seen - back)


NONE = small(np.zeros(0, np.int64))


class Block:
    """The n-grams of some texts: distinct words and pairs, and which of them each token is.

    Words are runs without ASCII white space, with A-Z in lower case; every
    text ends with an end mark, which is a token too.
    """

    def __init__(self, texts: list[str | None]):
        flat: list[bytes | None] = []
        ends = []
        for text in texts:
            flat += (text or "").encode("utf-8", "surrogatepass").lower().split()
            flat.append(None)
            ends.append(len(flat))
        numbers: dict[bytes | None, int] = {None: 0}
        self.tokens = np.fromiter((numbers.setdefault(w, len(numbers)) for w in flat), np.int64, len(flat))
        self.ends = np.array(ends, np.int64)
        keys = np.array([END, *(xxhash.xxh3_64_intdigest(w) for w in numbers if w is not None)], np.uint64)
        before = np.concatenate([[0], self.tokens[:-1]])  # an end mark stands before the first token of every text
        codes, first, place, self.pair_counts = np.unique(before * len(keys) + self.tokens, return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(first)  # pairs as they come, which leaves their places nearly in sequence
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.pairs, self.pair_counts, codes = rank[place], self.pair_counts[order], codes[order]
        self.word_keys, self.word_counts = mix(keys), np.bincount(self.tokens, minlength=len(keys))
        self.pair_keys = mix(keys[codes // len(keys)] * GOLDEN + keys[codes % len(keys)] + np.uint64(1))


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) * np.uint64(segments) >> np.uint64(24)).astype(np.int64)


def by_segment(own: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each segment in ``own`` with the places that have it, in order."""
    order = np.argsort(own, kind="stable")
    found, first = np.unique(own[order], return_index=True)
    return zip(found.tolist(), np.split(order, first[1:]))


def blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """The texts of a task in portions of limited size; a text is never divided."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            end = min(max(at + 1, int(np.searchsorted(sizes, done + BLOCK_CHARS, "right"))), at + BLOCK_TEXTS)
            part = batch.slice(at, end - at)
            yield part, Block(part.column(column).to_pylist())
            at = end


@dataclass
class Segment:
    """Filter bits for the levels of a segment's n-grams, and the exact counts of its words (sorted keys)."""

    bits: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def spots(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        """Bit positions of the entry for ``level``."""
        h = mix((keys & LOW) + np.uint64(int(GOLDEN) * level % (1 << 64)))
        step = h >> np.uint64(32)
        for j in range(PROBES):
            yield (((h + np.uint64(j) * step) & np.uint64(0xFFFFFFFF)) * np.uint64(8 * len(self.bits)) >> np.uint64(32)).astype(np.int64)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each n-gram's count, from repeated probes; 0 for those that were never seen."""
        level, alive, i = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        while len(alive):
            i += 1
            there = np.ones(len(alive), bool)
            for at in self.spots(keys[alive], i):
                there &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            alive = alive[there]
            level[alive] = i
        return level

    def known(self, words: np.ndarray) -> np.ndarray:
        """The exact count of each word; 0 for one that was never seen."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0)

    @staticmethod
    def of(keys: np.ndarray, counts: np.ndarray, words: np.ndarray, word_counts: np.ndarray, bits_per_entry: int) -> Segment:
        """A segment whose filter holds ``keys`` (words among them)."""
        level = level_of(counts)
        own = Segment(np.zeros(bits_per_entry * int(level.sum()) // 8 + 1, np.uint8), words, word_counts)
        marked = np.zeros(8 * len(own.bits), bool)
        for i in range(1, int(level.max(initial=0)) + 1):
            for at in own.spots(keys[level >= i], i):
                marked[at] = True
        own.bits = np.packbits(marked, bitorder="little")
        return own

    @staticmethod
    def read(row) -> Segment:
        return Segment(np.frombuffer(row["bits"], np.uint8), np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.int64))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with their counts added up."""
    order = np.argsort(keys)
    keys, first = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(counts[order], first) if len(keys) else counts


@dataclass
class LanguageScorer:
    """The model's segments as a table, and in memory if they are few; corpus totals and the mixing weight."""

    table: DataFrame
    segments: int
    held: dict[int, Segment] | None
    tokens: int
    words: int
    weight: float

    def finish(self, ends: np.ndarray, tokens: np.ndarray, pairs: np.ndarray, counts: np.ndarray, levels: np.ndarray,
               pair_levels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, plain score and model score of each text, given what the model knows of its n-grams."""
        size, first = self.tokens + 0.5 * (self.words + 1), np.concatenate([[0], ends[:-1]])
        plain, single = np.log10((counts + 0.5) / size), rounded(levels)
        before = np.concatenate([[0], tokens[:-1]])
        share = np.minimum(rounded(pair_levels)[pairs] / np.maximum(single[before], 1), 1)
        score = np.log10(self.weight * share + (1 - self.weight) * ((single + 0.5) / size)[tokens])
        return (ends - first, np.add.reduceat((counts > 0).astype(np.int64)[tokens], first),
                np.add.reduceat(plain[tokens], first), np.add.reduceat(score, first))


def fit_scorer(texts: DataFrame, segment_bytes: int = SEGMENT_BYTES, broadcast_bytes: int = BROADCAST_BYTES,
               bits_per_entry: int = BITS_PER_ENTRY) -> LanguageScorer:
    """Count the whole of ``text`` in every row; null texts hold only the end mark.

    ``segment_bytes`` of text share a segment; models of up to
    ``broadcast_bytes`` are sent to every task.  More ``bits_per_entry`` make
    it rarer that an unseen n-gram passes for a seen one.
    """
    texts = texts.select(F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = max(LEAST_SEGMENTS, math.ceil(size / segment_bytes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in blocks(batches, 0):
            rows: dict[int, list[bytes]] = {}
            for s, at in by_segment(segment_of(block.word_keys, segments)):
                rows[s] = [block.word_keys[at].tobytes(), small(block.word_counts[at]), NONE, NONE]
            for s, at in by_segment(segment_of(block.pair_keys, segments)):
                keys = (block.pair_keys[at] & LOW).astype(np.int64)
                order = np.argsort(keys)  # sorted keys lie close to each other, so their steps are small
                rows.setdefault(s, [b"", NONE, NONE, NONE])[2:] = [small(np.diff(keys[order], prepend=0)), small(block.pair_counts[at][order])]
            columns = [pa.array(list(rows), pa.int32()), *(pa.array(c, pa.binary()) for c in zip(*rows.values()))]
            yield pa.RecordBatch.from_arrays(columns, names=["segment", "words", "word_n", "pairs", "pair_n"])

    def build(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        words, word_n = summed(np.concatenate([np.frombuffer(x, np.uint64) for x in own["words"]]), np.concatenate([large(x) for x in own["word_n"]]))
        pairs, pair_n = summed(np.concatenate([np.cumsum(large(x)) for x in own["pairs"]]), np.concatenate([large(x) for x in own["pair_n"]]))
        made = Segment.of(np.concatenate([words, pairs.astype(np.uint64)]), np.concatenate([word_n, pair_n]), words, word_n, bits_per_entry)
        return pd.DataFrame({"segment": [key[0]], "bits": [made.bits.tobytes()], "words": [words.tobytes()], "counts": [word_n.tobytes()],
                             "tokens": [int(word_n.sum())], "n_words": [int((word_n > 0).sum())], "once": [int((pair_n == 1).sum())]})

    table = staged(texts.mapInArrow(count, "segment int, words binary, word_n binary, pairs binary, pair_n binary").groupBy("segment")
                   .applyInPandas(build, "segment int, bits binary, words binary, counts binary, tokens bigint, n_words bigint, once bigint"), "ngram-segments")
    tokens, words, once, held = (x or 0 for x in table.agg(
        F.sum("tokens"), F.sum("n_words"), F.sum("once"), F.sum(F.octet_length("bits") + F.octet_length("words") + F.octet_length("counts"))).first())
    weight = min(max(1 - once / max(1, tokens), WEIGHTS[0]), WEIGHTS[1])
    near = {r["segment"]: Segment.read(r) for r in table.toLocalIterator()} if held <= broadcast_bytes else None
    return LanguageScorer(table, segments, near, tokens, words, weight)


def score_texts(docs: DataFrame, scorer: LanguageScorer) -> DataFrame:
    """Score ``text`` of every row and keep ``doc_id``.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (the exact sum of smoothed log10 word frequencies) and ``score`` (the
    model's log10 probability of the text).  An empty or null text is its
    end mark alone; repeated rows are scored each; an empty table gives none.
    With a model too large to broadcast ``docs`` is read twice and has to come
    in the same order, as it does from files; otherwise the job fails.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    names = [column.split()[0] for column in SCORES.split(", ")]
    n, nothing = scorer.segments, Segment(np.zeros(1, np.uint8), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    plain = LanguageScorer(None, n, None, scorer.tokens, scorer.words, scorer.weight)  # what tasks need besides the segments

    if scorer.held is not None:
        shared = docs.sparkSession.sparkContext.broadcast(scorer.held)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, b in blocks(batches, 1):
                counts, levels, pair_levels = (np.zeros(len(k), np.int64) for k in (b.word_keys, b.word_keys, b.pair_keys))
                for s, at in by_segment(segment_of(b.word_keys, n)):
                    own = shared.value.get(s, nothing)
                    counts[at], levels[at] = own.known(b.word_keys[at]), own.levels(b.word_keys[at])
                for s, at in by_segment(segment_of(b.pair_keys, n)):
                    pair_levels[at] = shared.value.get(s, nothing).levels(b.pair_keys[at])
                found = plain.finish(b.ends, b.tokens, b.pairs, counts, levels, pair_levels)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found)], names=names)

        return texts.mapInArrow(score, SCORES)

    columns = ["segment", "block", "a", "b", "c", "d", "e", "docs", "no_doc"]
    asked = "segment int, block bigint" + "".join(f", {c} binary" for c in columns[2:])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, Block]]:
        return (((part.column(2)[0].as_py() << 32) + k, part, b) for k, (part, b) in enumerate(blocks(batches, 1)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, b in numbered(batches):
            rows = {s: [s, b.word_keys[at].tobytes(), b""] for s, at in by_segment(segment_of(b.word_keys, n))}
            for s, at in by_segment(segment_of(b.pair_keys, n)):
                rows.setdefault(s, [s, b"", b""])[2] = b.pair_keys[at].astype("<u4").tobytes()
            place, words, pairs = zip(*rows.values())
            gaps = [pa.nulls(len(rows), pa.binary())] * 5
            yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array([number] * len(rows)), pa.array(words, pa.binary()),
                                              pa.array(pairs, pa.binary()), *gaps], names=columns)

    def wait(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of each block's own, segment -1, that meets the answers."""
        for number, part, b in numbered(batches):
            ids = part.column(0)
            data = [small(b.ends), small(b.tokens), small(places(b.pairs)), small(segment_of(b.word_keys, n)), small(segment_of(b.pair_keys, n)),
                    ids.fill_null(0).to_numpy().tobytes(), ids.is_null().to_numpy(zero_copy_only=False).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([number]), *(pa.array([x], pa.binary()) for x in data)], names=columns)

    def answer(questions: pd.DataFrame, segment: pd.DataFrame) -> pd.DataFrame:
        own = Segment.read(segment.iloc[0]) if len(segment) else nothing
        words, pairs = [np.frombuffer(x, np.uint64) for x in questions["a"]], [np.frombuffer(x, "<u4").astype(np.uint64) for x in questions["b"]]
        return questions.assign(a=[small(own.known(w)) for w in words], b=[small(own.levels(w)) for w in words], c=[small(own.levels(p)) for p in pairs])

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("segment")
        block, answers = rows.iloc[0], rows.iloc[1:]

        def put(name: str, at: str) -> np.ndarray:
            values, order = np.concatenate([large(x) for x in answers[name]]), np.argsort(large(block[at]), kind="stable")
            if len(values) != len(order):
                raise ValueError("the texts came in another order when they were read again")
            return values[np.argsort(order)]

        pairs = numbers_at(large(block["c"]))
        found = plain.finish(large(block["a"]), large(block["b"]), pairs, put("a", "d"), put("b", "d"), put("c", "e"))
        ids = pd.arrays.IntegerArray(np.frombuffer(block["docs"], np.int64).copy(), np.frombuffer(block["no_doc"], bool).copy())
        return pd.DataFrame(dict(zip(names, [ids, *found])))

    texts = texts.withColumn("part", F.spark_partition_id())
    answers = texts.mapInArrow(ask, asked).groupBy("segment").cogroup(scorer.table.groupBy("segment")).applyInPandas(answer, asked)
    return answers.unionByName(texts.mapInArrow(wait, asked)).groupBy("block").applyInPandas(finish, SCORES)
