"""Finding passages of a benchmark in a corpus by winnowing.

Of every ten consecutive words, the smallest of the six five-word hashes is
kept as a fingerprint.  Any ten words that a document shares with a
benchmark item therefore share a fingerprint, so joining fingerprints misses
nothing; each hit is then extended word by word to both sides and counts
when it covers a whole window.  Items of fewer than ten words are one window
and are found by the hash of all their words.

Everything runs as DataFrame expressions.  Documents with the same text are
examined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import BROADCAST_ROWS, ascii_lower, free_name, let, staged

WINDOW = 10
GRAM = 5
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def grams(words: Column, length: int) -> Column:
    """The hash of every ``length`` consecutive words, in order; empty if there are fewer."""
    n = F.size(words) - length
    return F.when(n >= 0, F.transform(F.sequence(F.lit(0), F.greatest(n, F.lit(0))),
                                      lambda i: F.xxhash64(F.lit(length), *[F.get(words, i + j) for j in range(length)]))
                  ).otherwise(F.array().cast("array<bigint>"))


def minima(hashes: Column) -> Column:
    """The smallest hash of each window, without repeats."""
    span = WINDOW - GRAM + 1
    n = F.size(hashes) - span
    return F.when(n >= 0, F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(n, F.lit(0))), lambda i: F.least(*[F.get(hashes, i + j) for j in range(span)])))
                  ).otherwise(F.array().cast("array<bigint>"))


def text_key(text: Column) -> Column:
    """Stands for a whole text in joins (96 bits)."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def fingerprints(text: Column, short: list[int]) -> Column:
    """Fingerprints of a text, and the hashes of all its runs as long as a ``short`` item."""
    return let(words_of(text), lambda words: F.array_distinct(F.concat(
        let(grams(words, GRAM), minima), *[grams(words, n) for n in short])))


def same_words(a: Column, i: Column, b: Column, j: Column, step: int, most: Column) -> Column:
    """How many words agree, going from ``a[i]`` and ``b[j]`` in steps of 1 or -1, at most ``most``."""
    agree = F.transform(F.sequence(F.lit(0), F.greatest(most - 1, F.lit(0))),
                        lambda k: F.get(a, i + k * step) == F.get(b, j + k * step))
    first = F.array_position(agree, False)
    return F.when(most <= 0, 0).when(first > 0, first - 1).otherwise(most).cast("int")


def shared_spans(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every span of words that a text shares with an item, long enough to hold a window.

    ``docs`` has ``text``; ``items`` has ``item_id`` and ``text``.  Returns
    ``key`` (see ``text_key``), ``item_id``, ``first`` and ``last`` word.
    """
    kept = staged(items.select("item_id", "text", words_of(F.col("text")).alias("item")).where(F.size("item") > 0).distinct(), "benchmark-items")
    short = [r["n"] for r in kept.select(F.size("item").alias("n")).where(F.col("n") < WINDOW).distinct().orderBy("n").collect()]
    own = fingerprints(F.col("text"), [])
    for n in short:
        own = F.when(F.size("item") == n, grams(F.col("item"), n)).otherwise(own)
    marks = staged(kept.select("item_id", "item", F.when(F.size("item") < WINDOW, F.size("item")).otherwise(GRAM).alias("gram"),
                               F.explode(own).alias("mark")), "benchmark-marks")

    texts = docs.where("text is not null").select("text", text_key(F.col("text")).alias("key"))
    marked = texts.withColumn("mark", F.explode(fingerprints(F.col("text"), short)))
    wanted = marks.select("mark").distinct()
    if marks.count() <= BROADCAST_ROWS:  # texts stay where they are until one is hit
        hit = marked.join(F.broadcast(wanted), "mark", "left_semi")
    else:  # only keys meet the benchmark; the texts that are hit follow
        hit = texts.join(staged(marked.select("key", "mark").join(wanted, "mark", "left_semi").distinct(), "marked-texts"), "key")
    texts = staged(hit.groupBy("key").agg(F.min("text").alias("text"), F.collect_set("mark").alias("marks"))
                   .select("key", words_of(F.col("text")).alias("words"), "marks"), "hit-texts")

    pairs = texts.select("key", "words", F.explode("marks").alias("mark")).join(marks, "mark")
    at_item = F.filter(F.sequence(F.lit(0), F.size("item") - F.col("gram")), lambda j: hash_at(F.col("item"), j, F.col("gram")) == F.col("mark"))
    at_text = F.filter(F.sequence(F.lit(0), F.size("words") - F.col("gram")), lambda i: hash_at(F.col("words"), i, F.col("gram")) == F.col("mark"))
    met = (pairs.withColumn("j", F.explode(at_item)).withColumn("i", F.explode(at_text)))
    i, j = F.col("i"), F.col("j")
    left = same_words(F.col("words"), i - 1, F.col("item"), j - 1, -1, F.least(i, j))
    right = same_words(F.col("words"), i, F.col("item"), j, 1, F.least(F.size("words") - i, F.size("item") - j))
    return (met.select("key", "item_id", (i - left).alias("first"), (i + right - 1).alias("last"), F.size("item").alias("n"))
            .where(F.col("last") - F.col("first") + 1 >= F.least(F.lit(WINDOW), F.col("n"))).drop("n").distinct())


def hash_at(words: Column, i: Column, length: Column) -> Column:
    """The hash that ``grams`` gives the run of ``length`` (1 to 9) words from ``i`` on; null words do not change it."""
    return F.xxhash64(length, *[F.when(length > j, F.get(words, i + j)) for j in range(WINDOW - 1)])


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside any shared window) and
    ``item_ids`` (items with a shared window, as strings in order).  Null
    texts have no words; an empty benchmark hits nothing; repeated documents
    get the same answer each.
    """
    if clash := sorted({"n_words", "n_hit", "item_ids"} & set(docs.columns)):
        raise ValueError(f"columns would be overwritten: {clash}")
    spans = staged(shared_spans(docs, items), "shared-spans")
    covered = (spans.select("key", F.explode(F.sequence("first", "last")).alias("word")).distinct()
               .groupBy("key").agg(F.count(F.lit(1)).alias("n_hit")))
    named = spans.groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    key = free_name(docs, "_key")
    found = covered.join(named, "key").withColumnRenamed("key", key)
    text = F.col("text")
    return (docs.withColumn(key, text_key(text)).join(found, key, "left").drop(key)
            .withColumn("n_words", F.coalesce(F.regexp_count(text, F.lit(ANY_CASE_WORD)), F.lit(0)).cast("bigint"))
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("bigint"))
            .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>"))))
