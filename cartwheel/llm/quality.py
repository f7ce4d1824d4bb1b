"""Quality rules for texts, applied as a cascade that stops at the first rule a text breaks.

The verdict does not depend on the order of the rules, the work does.  So
each rule is timed on a sample, together with which texts it rejects, and the
rules are put in order: first the one that rejects most texts per second,
then the best one for the texts it leaves, and so on.  Counts that the caller
wants for every text are taken first and cost a rule nothing.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import with_columns_of_text

SAMPLE_ROWS = 2_000  # texts that the order of the rules is estimated on
BLANKS, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"


class Counts:
    """Counts over one whole text, each taken when it is first asked for; words are runs without ASCII white space."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def raw(self) -> bytes:
        return self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - len(self.raw) + len(self.raw.translate(None, BLANKS))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any three words in a row that the text has at least twice."""
        if self.n_words < 4:
            return 0
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in self.words), np.int64, self.n_words)
        pairs = ids[:-1] * len(numbers) + ids[1:]
        if len(numbers) >= 1 << 21:  # keep the product of three numbers within 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, place, n = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        again, inside = n[place] > 1, np.zeros(self.n_words, bool)
        for shift in range(3):
            inside[shift:shift + len(again)] |= again
        return int(inside.sum())

    @cached_property
    def n_capitals(self) -> int:
        return sum(map(str.isupper, self.text))

    @cached_property
    def n_small(self) -> int:
        return sum(map(str.islower, self.text))

    @cached_property
    def n_spelled(self) -> int:
        """Words with a letter; every character beyond ASCII counts as one."""
        return sum(w.lower() != w.upper() or not w.isascii() for w in self.words)

    @cached_property
    def packed_share(self) -> float:
        """How small the text becomes when it is compressed; repetitive texts shrink most."""
        return len(zlib.compress(self.raw, 1)) / max(1, len(self.raw))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Counts], bool]


RULES = (
    Rule("few_words", lambda t: t.n_words < 50),
    Rule("repeated_phrases", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
    Rule("repeated_lines", lambda t: 10 * t.n_dup_lines > 3 * len(t.lines)),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("capitals", lambda t: t.n_capitals > t.n_small),
    Rule("few_spelled_words", lambda t: 10 * t.n_spelled < 7 * t.n_words),
    Rule("compressible", lambda t: t.packed_share < 0.1),
)


def cheapest_order(rejected: dict[int, int], seconds: Sequence[float]) -> list[int]:
    """Rules by falling rejections per second, each judged on the texts that the rules before it leave.

    ``rejected`` counts texts by the set of rules they break (bit i: rule i).
    Rules that reject nothing more come last, the cheap ones first.
    """
    left, order = dict(rejected), []
    while len(order) < len(seconds):
        def gain(i: int) -> tuple[float, float]:
            return sum(n for broken, n in left.items() if broken >> i & 1) / max(seconds[i], 1e-9), -seconds[i]

        best = max((i for i in range(len(seconds)) if i not in order), key=gain)
        order.append(best)
        left = {broken: n for broken, n in left.items() if not broken >> best & 1}
    return order


def ordered_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = (), sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` in the order that should reject the texts of ``docs`` soonest, judged on about ``sample_rows`` of them."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            broken, seconds = [], []
            for text in batch.column(0).to_pylist():
                marks, took, first = 0, [], Counts(text)
                for name in report:
                    getattr(first, name)
                for i, rule in enumerate(rules):
                    counts = Counts(text)
                    vars(counts).update(vars(first))
                    began = time.perf_counter()
                    marks |= bool(rule.rejects(counts)) << i
                    took.append(time.perf_counter() - began)
                broken.append(marks)
                seconds.append(took)
            yield pa.RecordBatch.from_arrays([pa.array(broken, pa.int64()), pa.array(seconds, pa.list_(pa.float64()))], names=["broken", "seconds"])

    share = min(1.0, sample_rows / max(1, docs.count()))
    tried = (docs.select("text").sample(share, seed=7).mapInArrow(judge, "broken bigint, seconds array<double>")
             .groupBy("broken").agg(F.count(F.lit(1)).alias("n"), *(F.sum(F.get("seconds", F.lit(i))).alias(f"s{i}") for i in range(len(rules)))).collect())
    seconds = [sum(r[f"s{i}"] for r in tried) for i in range(len(rules))]
    return [rules[i] for i in cheapest_order({r["broken"]: r["n"] for r in tried}, seconds)]


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = (), sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``rejected_by``, the rule that rejects each whole text, null for texts that break none.

    ``report`` names counts of ``Counts`` to add as bigint columns for every
    text, rejected or not.  A text that breaks several rules is given the one
    tried first, which depends on the sample; whether it is rejected does
    not.  A null text counts as empty; an empty table stays empty; repeated
    rows are judged each; a clash with columns of ``docs`` is an error.
    """
    ordered = ordered_rules(docs, rules, report, sample_rows)

    def judge(texts: list[str | None]) -> list[tuple]:
        rows = []
        for text in texts:
            counts = Counts(text)
            told = [getattr(counts, name) for name in report]
            rows.append((*told, next((r.name for r in ordered if r.rejects(counts)), None)))
        return rows

    return with_columns_of_text(docs, {**dict.fromkeys(report, "bigint"), "rejected_by": "string"}, judge)
