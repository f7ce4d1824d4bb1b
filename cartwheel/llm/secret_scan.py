"""Finding credentials in texts with a trigram index.

Each rule is a regular expression.  From it follows which three-character
sequences every match must contain, as a choice between sets of trigrams.
An inverted index lists the texts in which each of these trigrams occurs;
intersecting its postings leaves few candidates per rule, and only those are
searched with the expression itself.  A rule whose matches need no particular
trigram searches every text.

The index covers the trigrams that the rules ask for.  Everything runs as
DataFrame expressions; positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as kinds  # the parse tree of an expression, as the standard library reads it
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import ascii_lower, free_name, let, staged

MOST_CHOICES = 64  # spellings followed up in an expression before it is read as "anything"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched from the left without overlaps; then matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
]
#: Published token formats of common services.
MORE_RULES = [
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("slack", r"xox[abprs]-[0-9A-Za-z-]{10,}"),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("privatekey", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]
RULES = BASE_RULES + MORE_RULES


def spellings(tree) -> list[tuple[str, ...]]:
    """What a match can look like: each choice is a row of literal stretches with anything in between."""
    out = [("",)]
    for kind, value in tree:
        unknown = [("", "")]
        if kind is kinds.LITERAL:
            more = [(chr(value).lower(),)]
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            more = [(c,) for c in sorted({chr(v).lower() for _, v in value})]
        elif kind is kinds.SUBPATTERN:
            more = spellings(value[3])
        elif kind is kinds.BRANCH:
            more = [s for branch in value[1] for s in spellings(branch)]
        elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
            more = [("",), *spellings(value[2])]
        elif kind is kinds.MAX_REPEAT and value[0] > 0:
            more = [(*s, "") for s in spellings(value[2])]
        else:
            more = unknown
        if len(out) * len(more) > MOST_CHOICES:
            more = unknown
        out = [(*a[:-1], a[-1] + b[0], *b[1:]) for a in out for b in more]
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; every match contains all of at least one set.  An empty list: no trigram is certain."""
    sets = {frozenset(s[i:i + 3] for s in choice for i in range(len(s) - 2)) for choice in spellings(_parser.parse(pattern))}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings: ``trigram`` and the ``key`` of each text in which it occurs, upper or lower case."""
    ends: dict[str, list[str]] = {}
    for t in sorted(trigrams):
        ends.setdefault(re.escape(t[0]), []).append(re.escape(t[1:]))
    each = "|".join(f"{a}(?:{'|'.join(b)})" for a, b in ends.items())
    found = F.array_distinct(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(f"(?=({each}))"), F.lit(1)))
    return texts.select("key", F.explode(found).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``key`` and the ``kinds`` of rule whose trigram query the text meets, by intersecting postings."""
    terms = [(kind, n, len(own), t) for kind, sets in queries.items() for n, own in enumerate(sets) for t in sorted(own)]
    asked = index.sparkSession.createDataFrame(terms, "kind string, choice int, needed int, trigram string")
    return (index.join(F.broadcast(asked), "trigram").groupBy("key", "kind", "choice", "needed")
            .agg(F.count_distinct("trigram").alias("met")).where("met = needed")
            .groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def spans_of(text: Column, rule: Rule, rank: int) -> Column:
    """All matches of a rule as an array of (start, rank, end, kind), in time linear in the text.

    The text is split at the matches; a match starts after all earlier
    pieces and matches.  Their lengths are added up in blocks, so that very
    many matches in one text do not take quadratic time.
    """
    pattern, block = F.lit(rule.pattern), 256
    total = lambda values: F.aggregate(values, F.lit(0), lambda a, x: a + x)

    def place(found: Column) -> Column:
        def add_up(gaps: Column) -> Column:
            steps = F.transform(found, lambda m, i: F.get(gaps, i) + F.char_length(m))
            return let(steps, lambda step: let(
                F.transform(F.sequence(F.lit(0), F.floor(F.size(step) / block).cast("int")), lambda b: total(F.slice(step, b * block + 1, block))),
                lambda blocks: F.transform(found, lambda m, i: let(
                    total(F.slice(blocks, 1, F.floor(i / block).cast("int")))
                    + total(F.slice(step, F.floor(i / block).cast("int") * block + 1, i % block)) + F.get(gaps, i),
                    lambda start: F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.char_length(m)).alias("end"),
                                           F.lit(rule.kind).alias("kind"))))))
        return let(F.transform(F.split(text, rule.pattern, -1), lambda gap: F.char_length(gap)), add_up)

    placed = let(F.regexp_extract_all(text, pattern, F.lit(0)), place)
    if rule.least > 1:
        long_enough = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda g: F.char_length(g) >= rule.least)
        placed = let(long_enough, lambda ok: F.filter(placed, lambda _, i: F.get(ok, i)))
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return F.when(text.rlike(rule.pattern), placed).otherwise(nothing)


def scan_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Add ``secrets`` to every row: (start, rank, end, kind) of each match in the whole ``text``, by start and then by rule.

    Null and empty texts have none.  Rows with the same text share their
    entries in the index, and each row gets the full answer.
    """
    if clash := sorted({"secrets"} & set(docs.columns)):
        raise ValueError(f"columns would be overwritten: {clash}")
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    key, kinds = free_name(docs, "_key"), free_name(docs, "_kinds")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    found = F.array().cast("array<string>")
    if queries:
        index = trigram_index(docs.where("text is not null").select("text", F.xxhash64("text").alias("key")),
                              sorted({t for q in queries.values() for s in q for t in s}))
        hits = staged(candidates(index, queries), "secret-candidates").select(F.col("key").alias(key), F.col("kinds").alias(kinds))
        keyed = keyed.join(hits.hint("shuffle_hash"), key, "left")
        found = F.coalesce(kinds, found)
    text = F.coalesce("text", F.lit(""))
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    parts = [spans_of(text, r, n) if r.kind not in queries else F.when(F.array_contains(found, r.kind), spans_of(text, r, n)).otherwise(nothing)
             for n, r in enumerate(rules)]
    return keyed.withColumn("secrets", F.array_sort(F.concat(*parts))).select(*docs.columns, "secrets")


def mask_secrets(docs: DataFrame, rules: list[Rule] = RULES, mark: str = "[secret]") -> DataFrame:
    """The same rows with every found span of ``text`` replaced by ``mark``; spans that overlap share one.

    A column ``n_chars`` follows the new text.
    """
    text, spans = F.col("text"), F.col("secrets")
    apart = F.aggregate(  # spans come by start: what begins inside the stretch before it is swallowed by it
        spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("upto")),
        lambda done, s: F.struct(
            F.when(s["start"] >= done["upto"], F.concat(done["out"], F.substring(text, done["upto"] + 1, s["start"] - done["upto"]), F.lit(mark)))
            .otherwise(done["out"]).alias("out"),
            F.greatest(done["upto"], s["end"]).alias("upto")),
        lambda done: F.concat(done["out"], F.substring(text, done["upto"] + 1, F.char_length(text))))
    masked = scan_secrets(docs, rules).withColumn("text", F.when(F.size(spans) > 0, apart).otherwise(text))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.size(spans) > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)
