"""Language identification with string kernels.

Two texts are as alike as the sets of their short byte sequences (one, two
and three bytes long: a blended spectrum) overlap.  A kernel ridge regression
per language is fitted on that likeness to a set of landmark texts (the
Nyström approximation), one language against the rest.  The likeness is a
product of presence vectors, so the landmarks and the fitted coefficients
fold into one matrix, and a batch of texts is scored by one matrix product.
Only the landmarks and sums over the other texts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import distinct_sample, staged, with_columns_of_text

UNDETERMINED = "und"
MAX_PER_LANGUAGE = 1_000
LANDMARKS = 400  # shared out among the languages
SUMS = 16  # tasks that add up the fit, each a matrix of landmarks by landmarks
RIDGE = 1e-2
PAIR_BITS, TRIPLE_BITS = 13, 14
SIZE = 256 + (1 << PAIR_BITS) + (1 << TRIPLE_BITS)
BATCH = 256
#: Bytes as the kernel sees them: ASCII letters in lower case, other ASCII as a space, the rest unchanged.
SEEN = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))


def presence(texts: list[str]) -> np.ndarray:
    """One row per text: which one-, two- and three-byte sequences (the longer ones hashed) occur in it."""
    out = np.zeros((len(texts), SIZE), np.float32)
    for row, text in zip(out, texts):
        a = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "replace").translate(SEEN), np.uint8).astype(np.uint32)
        row[a] = 1
        pairs = (a[:-1] << 8) | a[1:]
        row[256 + ((pairs * np.uint32(2654435761)) >> (32 - PAIR_BITS))] = 1
        triples = (pairs[:-1] << 8) | a[2:]
        row[256 + (1 << PAIR_BITS) + ((triples * np.uint32(2654435761)) >> (32 - TRIPLE_BITS))] = 1
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    """Scale presence rows so that a text's likeness to itself is one."""
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language and its score from 0 to 1; ``und`` and 0 for a text without letters."""
        out = [(UNDETERMINED, 0.0)] * len(texts)
        spoken = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        for k in range(0, len(spoken) if self.languages else 0, BATCH):
            own = spoken[k:k + BATCH]
            scores = unit(presence([texts[i] for i in own])) @ self.weights
            for i, best, score in zip(own, scores.argmax(axis=1), np.clip(scores.max(axis=1), 0, 1)):
                out[i] = (self.languages[best], float(score))
        return out


def packed(texts: list[str]) -> list[bytes]:
    return [row.tobytes() for row in np.packbits(presence(texts).astype(bool), axis=1)]


def unpacked(rows: list[bytes]) -> np.ndarray:
    bits = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)
    return unit(np.unpackbits(bits, axis=1)[:, :SIZE].astype(np.float32))


def fit_languages(labelled: DataFrame, per_language: int = MAX_PER_LANGUAGE, landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit to ``text`` and ``lang``; uses about ``per_language`` distinct texts of each language, drawn by a hash.

    Rows without a language or a letter are left out.  Without any row left
    every text is undetermined.
    """
    known = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = staged(distinct_sample(known, per_language, "lang"), "language-sample")
    sizes = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    languages, total = sorted(sizes), sum(sizes.values())
    if not languages:
        return LanguageModel([], np.zeros((SIZE, 0), np.float32))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                yield pa.RecordBatch.from_arrays([pa.array(packed(batch.column(0).slice(at, BATCH).to_pylist()), pa.binary())], names=["bits"])

    first = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    chosen = sample.withColumn("place", first).where(F.col("place") <= max(1, landmarks // len(languages)))
    bits = sorted(r["bits"] for r in chosen.select("text").mapInArrow(reduce, "bits binary").collect())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = unpacked(bits).T
        gram, told = np.zeros((len(bits), len(bits))), np.zeros((len(bits), len(languages)))
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                likeness = (unit(presence(part.column(0).to_pylist())) @ marks).astype(np.float64)
                own = np.array([languages.index(v) for v in part.column(1).to_pylist()])
                even = total / (len(languages) * np.array([sizes[v] for v in languages]))[own]  # languages weigh alike
                gram += (likeness.T * even) @ likeness
                told += (likeness.T * even) @ np.eye(len(languages))[own]
        yield pa.RecordBatch.from_arrays([pa.array([gram.tobytes()]), pa.array([told.tobytes()])], names=["gram", "told"])

    gram, told = np.zeros((len(bits), len(bits))), np.zeros((len(bits), len(languages)))
    for row in sample.select("text", "lang").coalesce(SUMS).mapInArrow(add_up, "gram binary, told binary").collect():
        gram += np.frombuffer(row["gram"]).reshape(gram.shape)
        told += np.frombuffer(row["told"]).reshape(told.shape)
    marks = unpacked(bits)
    alpha = np.linalg.solve(gram + RIDGE * total / len(bits) * (marks @ marks.T) + 1e-6 * np.eye(len(bits)), told)
    return LanguageModel(languages, marks.T @ alpha.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` from the whole text; only ``text`` is looked at."""
    return with_columns_of_text(docs, {"lang_pred": "string", "lang_score": "double"}, model.predict)
