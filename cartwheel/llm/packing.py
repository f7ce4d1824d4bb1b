"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised where they lie, cut into pieces that fit a sequence,
and dealt at random into pools of about ``POOL_PIECES`` pieces.  Each pool is
packed on its own by best-two-fit: a sequence is filled greedily with the
largest pieces that fit, then its smallest piece is taken out again if two
waiting pieces together fill the larger gap more tightly.  A pool ends with
at most a few part-filled sequences, so packing pools apart costs next to
nothing, and no task holds more than a pool.  Only lengths go through the
pools; the ids themselves are joined to their places afterwards, and until
then take two bytes each wherever that is enough.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import staged

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
POOL_PIECES = 16_384
PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
PLACED_COLUMNS = [column.split()[0] for column in PLACED.split(", ")]


@lru_cache(maxsize=1)
def encoder(ranks_file: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, over a byte-level BPE vocabulary given as ranks.

    Marks such as an end-of-text token, which the tokenizer's JSON file of the
    same name lists as added tokens, become their own id wherever a text
    contains them; without that file they are plain text.

    The usual split pattern looks ahead so that of several white-space
    characters the last one stays with the next word.  Where no two stand
    together, the same pattern without the look-ahead splits alike and
    runs faster.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    described, marks = os.path.splitext(ranks_file)[0] + ".json", {}
    if os.path.exists(described):
        with open(described, encoding="utf-8") as tokenizer:
            marks = {t["content"]: t["id"] for t in json.load(tokenizer)["added_tokens"]}
    words = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    exact = tiktoken.Encoding("exact", pat_str=words + r"|\s+(?!\S)|\s+", mergeable_ranks={b: i for b, i in ranks.items() if i not in marks.values()}, special_tokens=marks)
    plain = tiktoken.Encoding("plain", pat_str=words + r"|\s+", mergeable_ranks=ranks, special_tokens={})
    runs = re.compile(r"\s\s")

    def encode(text: str) -> np.ndarray:
        if any(mark in text for mark in marks):
            return np.array(exact.encode(text, allowed_special="all"), "<u4")
        return np.array((exact if runs.search(text) else plain).encode_ordinary(text), "<u4")

    return encode


def cut(tokens: int, limit: int) -> list[tuple[int, int]]:
    """(start, length) of each piece: full pieces, the first one taking the remainder."""
    first = tokens % limit or limit
    starts = [0, *range(first, tokens, limit)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], tokens])]


def halves(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """The low and the high 16 bits of each id; None for the high ones when all are zero, as with most vocabularies."""
    pairs = ids.view("<i2").reshape(-1, 2)
    return np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1]) if pairs[:, 1].any() else None


def whole_ids() -> Column:
    """The ids whose halves are in the columns ``low`` and ``high``."""
    low = lambda x: x.cast("int").bitwiseAND(F.lit(0xFFFF))
    return F.when(F.col("high").isNull(), F.transform("low", low)).otherwise(
        F.zip_with("low", "high", lambda x, y: F.shiftleft(y.cast("int"), 16).bitwiseOR(low(x))))


def token_pieces(docs: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``limit`` tokens of every document of ``docs`` (``doc_id``, ``text``).

    A document is its text's ids and one end mark; a null text is empty.
    ``row`` numbers the documents, so that repeated ones stay apart;
    ``with_ids`` adds the ids themselves in halves of 16 bits, ``low`` and
    ``high``, where ``high`` is null if no id of the piece needs it.
    """
    kinds = [("row", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
             ("ids_crc32", pa.int64())] + [("low", pa.list_(pa.int16())), ("high", pa.list_(pa.int16()))] * with_ids
    schema = "row bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", low array<smallint>, high array<smallint>" * with_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, rows = batch.slice(at, 512), []
                for row, doc_id, text in zip(*(part.column(i).to_pylist() for i in (0, 1)), part.column(2)):
                    ids = np.append(encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT))
                    for n, (start, length) in enumerate(cut(len(ids), limit)):
                        own = ids[start:start + length]
                        rows.append((row, doc_id, n, start, length, zlib.crc32(own)) + (halves(own) if with_ids else ()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows), kinds)],
                                                 names=[n for n, _ in kinds])

    return docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pieces, schema)


def best_two_fit(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; pieces of one length are taken in the order given."""
    waiting: list[list[int]] = [[] for _ in range(limit + 1)]
    for i in range(len(lengths) - 1, -1, -1):
        waiting[lengths[i]].append(i)
    there = sum(1 << n for n in range(limit + 1) if waiting[n])  # bit n: pieces of length n wait

    def largest(room: int) -> int:
        return (there & ((2 << room) - 1)).bit_length() - 1 if room > 0 else -1

    def take(n: int) -> int:
        nonlocal there
        i = waiting[n].pop()
        if not waiting[n]:
            there ^= 1 << n
        return i

    def pair(room: int, more_than: int) -> tuple[int, int] | None:
        """The two waiting lengths with the largest sum in (more_than, room]."""
        best, found, a = more_than, None, largest(room - 1)
        while a > 0 and 2 * a > best:
            b = largest(min(a, room - a))
            if b == a and len(waiting[a]) < 2:
                b = largest(a - 1)
            if b > 0 and a + b > best:
                best, found = a + b, (a, b)
                if best == room:
                    break
            a = largest(a - 1)
        return found

    sequence, offset, n = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    while there:
        own, room = [], limit
        while (k := largest(room)) > 0:
            own.append(take(k))
            room -= k
        if room and len(own) > 1:
            smallest = int(lengths[own[-1]])
            if two := pair(room + smallest, smallest):
                back = own.pop()
                own += [take(two[0]), take(two[1])]
                waiting[smallest].append(back)
                there |= 1 << smallest
        at = 0
        for i in own:
            sequence[i], offset[i] = n, at
            at += int(lengths[i])
        n += 1
    return sequence, offset


def pack_documents(docs: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``limit`` tokens.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Returns one
    row per piece: ``start`` in its document, ``length``, the checksum of
    its ids, ``sequence_id`` and ``offset`` there, and with ``with_ids`` the
    ids, which in order of ``offset`` are the sequence.  Null and empty
    texts are a single end mark; repeated rows are packed as often as they
    come; an empty table gives no rows.
    """
    pieces = staged(token_pieces(docs, vocabulary, limit, with_ids), "token-pieces")
    pools = max(1, round(pieces.count() / POOL_PIECES))

    def place(key: tuple, pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool.sort_values(["length", "row", "piece"], ignore_index=True)
        sequence, pool["offset"] = best_two_fit(pool["length"].to_numpy(), limit)
        pool["sequence_id"] = (int(key[0]) << 32) + sequence
        return pool

    pool = F.pmod(F.xxhash64("row", "piece"), F.lit(pools))
    placed = pieces.drop("low", "high").groupBy(pool.alias("pool")).applyInPandas(place, "row bigint, " + PLACED)
    if with_ids:
        placed = placed.join(pieces.select("row", "piece", "low", "high"), ["row", "piece"])
    return placed.select(*PLACED_COLUMNS, *[whole_ids().alias("token_ids")] * with_ids)
