"""Corpus operators against brute-force answers on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import cover_tree, decontamination, extraction, language, lm_scoring, packing, prob_minhash, secret_scan, sharding, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "su", "ti") for b in ("n", "r", "st", "va", "x", "zo", "b", "qui")]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Ordinary texts, one very long, copies, near copies, and odd ones: null, empty, blank, symbols."""
    rows = [(i, prose(i, 30 + 7 * i)) for i in range(40)] + [(50, prose(50, 6_000)), (51, None), (52, ""), (53, " \n "), (54, "%%% ***")]
    near = prose(3, 200).split(" ")
    rows += [(60 + k, " ".join([*near[:20 * k], "changed", *near[20 * k + 1:]])) for k in range(4)]
    return rows + [(70, prose(5, 65)), (71, prose(5, 65)), (72, "two  spaces\n\n and  breaks ")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id bigint, text string")


def test_packing_places_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))
    rows = packing.pack_documents(docs, VOCABULARY, 256, with_ids=True).collect()
    for doc_id, text in texts:
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = [i for r in own for i in r["token_ids"]]
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r["length"] == 256 for r in own[1:])
        assert all(zlib.crc32(np.array(r["token_ids"], "<u4").tobytes()) == r["ids_crc32"] for r in own)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256 and len(ends) <= sum(ends.values()) / 256 + 2


def test_ids_take_two_bytes_unless_they_need_more(spark, docs, tmp_path):
    from base64 import b64encode

    # Made-up vocabulary: every byte is a token, with ids that need three bytes from the letter a on.
    (tmp_path / "bytes.tiktoken").write_bytes(b"".join(b64encode(bytes([b])) + b" %d\n" % (b + (b >= 97) * 150_000) for b in range(256)))
    few = spark.createDataFrame([(1, "A b"), (2, "AB")], "doc_id bigint, text string")
    ids = {r["doc_id"]: r["token_ids"] for r in packing.pack_documents(few, str(tmp_path / "bytes.tiktoken"), 256, with_ids=True).collect()}
    assert ids == {1: [65, 32, 150_098, 0], 2: [65, 66, 0]}
    pieces = packing.token_pieces(docs, VOCABULARY, 256, with_ids=True)
    assert dict(pieces.dtypes)["low"] == "array<smallint>" and pieces.where("high is not null").isEmpty()


def test_columns_of_any_name_stay_as_they_are(spark):
    named = ["_key", "_kinds", "_row", "_block", "_range", "key", "kinds"]
    # Made-up texts, one with an invented credential.
    docs = spark.createDataFrame([(i, text, *[f"{c}{i}" for c in named]) for i, text in enumerate([prose(1, 30), "password = abcdefgh", None, ""])], ["doc_id", "text", *named])
    items = spark.createDataFrame([("q", prose(1, 30))], "item_id string, text string")
    given = sorted(map(tuple, docs.select("doc_id", *named).collect()))
    results = [secret_scan.scan_secrets(docs), secret_scan.mask_secrets(docs), decontamination.find_contamination(docs, items), sharding.shuffle_into_shards(docs, 3)]
    assert all(sorted(map(tuple, r.select("doc_id", *named).collect())) == given for r in results)
    assert [(r["doc_id"], len(r["secrets"])) for r in results[0].orderBy("doc_id").collect()] == [(0, 0), (1, 1), (2, 0), (3, 0)]
    assert results[2].where("n_hit > 0").count() == 1


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    rows = spark.range(1003).select(F.when(F.col("id") > 400, F.col("id")).alias("id"), F.lit("same").alias("extra"))
    dealt = sharding.shuffle_into_shards(rows, 8).collect()
    assert len(dealt) == 1003 and sum(r["id"] is None for r in dealt) == 401
    for shard in range(8):
        slots = sorted(r["slot"] for r in dealt if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (125, 126)
    assert sharding.shuffle_into_shards(rows.limit(0), 8).count() == 0
    with pytest.raises(ValueError):
        sharding.shuffle_into_shards(rows.withColumn("slot", F.lit(1)), 8)


def test_secrets_are_found_where_plain_search_finds_them(spark):
    """The credentials below are made up for this test."""
    texts = ["é token = \"ab12cd34\" x password:short Passwd: 'longenough'", "AKIA" + "Q" * 20 + " " + "0a" * 20, None, "",
             "token = token : abcdef", "secret=" * 3 + "x", "😀 api_key=abc.def-123 ghp_" + "a" * 36, ("0f" * 13 + " ") * 600]
    found = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in found:
        text, expected = row["text"] or "", []
        for rank, rule in enumerate(secret_scan.RULES):
            pattern = rule.pattern.replace("(?i:", "(?ai:") if rule.group else rule.pattern
            expected += [(m.start(), rank, m.end(), rule.kind) for m in re.finditer(pattern, text) if len(m[rule.group]) >= rule.least]
        assert [tuple(s) for s in row["secrets"]] == sorted(expected)
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert masked[2] is None and masked[3] == "" and "longenough" not in masked[0] and masked[0].startswith("é [secret]")


def test_winnowing_finds_every_shared_window(spark, docs, texts):
    long_item, short_item = " ".join(prose(7, 79).split(" ")[20:45]), " ".join(prose(9, 93).split(" ")[40:43])
    items = [(1, long_item.upper()), (2, short_item), (3, None), (4, "nothing of this kind"), (5, long_item)]
    got = {r["doc_id"]: r for r in decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    read = lambda t: re.findall(decontamination.WORD, (t or "").lower())
    for doc_id, text in texts:
        words, hit, named = read(text), set(), set()
        for item_id, item in items:
            own = read(item)
            size = min(10, len(own))
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    named.add(str(item_id))
        assert (got[doc_id]["n_words"], got[doc_id]["n_hit"], got[doc_id]["item_ids"]) == (len(words), len(hit), sorted(named))


def test_near_duplicates_match_all_pairs(docs, texts):
    def runs(text: str | None) -> frozenset:
        words = re.findall(decontamination.WORD, (text or "").lower())
        return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()

    sets, group = {i: runs(t) for i, t in texts}, {i: i for i, _ in texts}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["group_id"] for r in prob_minhash.near_duplicates(docs).collect()} == group
    assert len(set(group.values())) < len(group)


def test_near_copies_are_found_when_one_repeats_a_passage(spark):
    rows = []
    for i in range(30):
        shared = prose(1_000 + i, 224).split()
        rows += [(2 * i, " ".join(shared) + " " + prose(2_000 + i, 18)),
                 (2 * i + 1, " ".join(shared[:64] * 50 + shared[64:]) + " " + prose(3_000 + i, 18))]
    found = prob_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == {i: i - i % 2 for i in range(60)}


@pytest.mark.parametrize("group_rows", [cover_tree.GROUP_ROWS, 30])
def test_vectors_link_as_all_pairs_do(spark, group_rows):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 8))
    x[100:200] = x[0] + 0.2 * rng.normal(size=(100, 8))
    x[200:220] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in
           cover_tree.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), group_rows=group_rows).collect()}
    unit = cover_tree.unit(x)
    near, root = unit @ unit.T >= 0.9, np.arange(300)
    for _ in range(300):
        root = np.array([root[row].min() for row in near])
    assert all(got[i] == (near[i].sum() - 1, root[i]) for i in range(300))
    assert all(got[i] == (0, i) for i in (900, 901, 902, 903))


def test_clusters_far_apart_never_meet(spark):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(40, 32))
    x = cover_tree.unit(np.concatenate([m + rng.uniform(0.1, 0.4) * rng.normal(size=(50, 32)) for m in middles] + [rng.normal(size=(20, 32))]))
    centres = cover_tree.choose_centres(x, 0.9, share=1e-3)
    _, _, visits = cover_tree.home_and_visits(x, centres, 0.9)
    assert len(centres) >= 40 and visits.sum() < 2 * len(x)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = cover_tree.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), group_rows=25).collect()
    near, root = x @ x.T >= 0.9, np.arange(len(x))
    for _ in range(60):
        root = np.array([root[row].min() for row in near])
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {i: (near[i].sum() - 1, root[i]) for i in range(len(x))}
    assert cover_tree.link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>")).isEmpty()


def test_cover_tree_balls_hold_their_rows():
    x = cover_tree.unit(np.random.default_rng(2).normal(size=(3_000, 3)))
    links = cover_tree.Links(np.ones(3_000, np.int64))
    tree = cover_tree.cover_tree(x, np.arange(3_000))
    cover_tree.traverse(x, tree, tree, 0.99, links)
    assert tree.children and (links.count == (x @ x.T >= 0.99).sum(axis=1) - 1).all()


def likelihoods(docs: list[tuple[int, str | None]], seen: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """Counts and scores of every text, worked out with dictionaries."""
    blank = re.compile(r"[\x20\x09-\x0D]+")
    tokens = lambda t: [w for w in blank.split((t or "").lower()) if w] + [None]
    every = [tokens(t) for _, t in seen]
    words, pairs = Counter(w for own in every for w in own), Counter(p for own in every for p in zip([None, *own], own))
    size = sum(words.values()) + 0.5 * (len(words) + 1)
    weight = min(0.999, max(0.001, 1 - sum(n == 1 for n in pairs.values()) / max(1, sum(words.values()))))
    near = lambda n: n if n < 2 else 1.4 * 2 ** (n.bit_length() - 1)
    out = {}
    for i, text in docs:
        own = tokens(text)
        out[i] = (len(own), sum(w in words for w in own), sum(np.log10((words[w] + 0.5) / size) for w in own),
                  sum(np.log10(weight * min(1, near(pairs[p]) / max(1, near(words[p[0]]))) + (1 - weight) * (near(words[p[1]]) + 0.5) / size)
                      for p in zip([None, *own], own)))
    return out


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0])
def test_likelihoods_match_plain_counts(spark, docs, texts, broadcast_bytes):
    odd = [(900, "Né NÉ né né"), (901, "no\u00a0break"), (901, "same id, other text"), (None, "no id")]
    rows = [*texts, *odd]
    table = spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id bigint, text string, score double").repartition(3)
    scorer = lm_scoring.fit_scorer(docs.where("doc_id % 3 <> 0"), segment_bytes=1_000, broadcast_bytes=broadcast_bytes, bits_per_entry=400)
    assert (scorer.held is None) == (broadcast_bytes == 0) and scorer.segments > 32
    got = lm_scoring.score_texts(table, scorer).collect()
    want = likelihoods(list(enumerate(t for _, t in rows)), [r for r in texts if r[0] % 3])
    known = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    found, expected = sorted(map(known, map(tuple, got))), sorted(known((i, *want[k])) for k, (i, _) in enumerate(rows))
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in expected])
    assert [r[5] for r in found] == pytest.approx([r[5] for r in expected])
    assert lm_scoring.score_texts(table.limit(0), scorer).count() == 0


def test_nothing_to_learn_a_language_model_from(spark, docs):
    scorer = lm_scoring.fit_scorer(docs.limit(0))
    rows = lm_scoring.score_texts(docs, scorer).collect()
    assert scorer.tokens == 0 and len(rows) == docs.count() and all(r["n_known"] == 0 and r["score"] < 1 for r in rows)


def test_pages_keep_the_article_only():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="with-sidebar"><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p>First <b>bold</b>\n line.<p>Second.<div class="ad">Buy now.</div>
    </article><section id=comments><p>Nice post, thanks for it.</p></section><!-- x --><footer>&copy; me</footer>"""
    assert extraction.main_text(page, extraction.PLAIN_WEIGHTS) == "A & B\nFirst bold line.\nSecond."
    assert extraction.main_text(None, extraction.PLAIN_WEIGHTS) == extraction.main_text("<p", extraction.PLAIN_WEIGHTS) == ""


def test_container_names_are_weighed():
    long = "A long sentence, with a comma, tells what happened on that day."
    page = f"""<nav class="main-menu"><a href=/>Home</a></nav><div class="content has-sidebar"><p>{long}<p>{long}</div><div class="post widget"><p>{long}
    <p><a href=/x>More</a></div><section class="comments"><article class="comment"><p>{long}</article></section><footer>{long}</footer>"""
    assert extraction.main_text(page, extraction.PLAIN_WEIGHTS) == "\n".join([long] * 3)


def test_an_articles_own_parts_stay():
    long = "A long sentence, with a comma, tells what happened on that day; it was remembered for years, by all who were there, and retold."
    page = f"""<article><div class="entry-header"><h1>Title</h1></div><p>{long}<div class="social-history"><p>{long}</div>
    <div class="share-buttons"><a href=/x>Share this</a></div><div class="ad-slot"><p>{long}</div><p>{long}</article>"""
    assert extraction.main_text(page, extraction.PLAIN_WEIGHTS) == "\n".join(["Title", long, long, long])


def test_ties_settle_contradictory_blocks(monkeypatch):
    long = "A long sentence, with a comma, tells what happened on that day; it was remembered for years, by all who were there, and retold."
    page = f"<article><p>{long}<div class=social-history><p>So it went, they say, on.</div><p>{long}</article>"
    assert extraction.main_text(page, extraction.PLAIN_WEIGHTS).count("\n") == 2
    monkeypatch.setattr(extraction, "NEIGHBOURS", 0.0)
    monkeypatch.setattr(extraction, "SIBLINGS", 0.0)
    assert extraction.main_text(page, extraction.PLAIN_WEIGHTS).count("\n") == 1


def test_pages_are_read_to_their_end():
    page = """<article><p>One <svg viewBox="0 0 1 1"/>two.<p><button-group>Three.</button-group><p>If <math><mi>x</mi><mo>=</mo><mn>1</mn>
    </math> then.<p>Four <button>five.<p>Six <svg><text>not this</text></svg>seven.<script>var a;</article>"""
    assert extraction.main_text(page, extraction.PLAIN_WEIGHTS) == "One two.\nThree.\nIf x=1 then.\nFour five.\nSix seven."


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(40):
        n = 7
        lean = np.array([rng.uniform(-1, 1) for _ in range(n)])
        ties = {(i, j): rng.uniform(0, 0.8) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.4}
        cost = lambda keep: sum(max(0, x) if not k else max(0, -x) for x, k in zip(lean, keep)) + sum(c for (a, b), c in ties.items() if keep[a] != keep[b])
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(extraction.minimum_cut(lean, ties)) == pytest.approx(best)


def test_toxicity_ignores_which_group_is_named(spark):
    rows = [(prose(i, 30) + (" horrid muslims" if i % 4 == 0 else " christians" if i % 4 == 1 else ""), int(i % 4 == 0)) for i in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score(prose(1_000, 30) + " horrid") > 0.5 > model.score(prose(1_000, 30) + " muslims")
    assert abs(model.score("muslims") - model.score("jews")) < 0.1
    scored = toxicity.score_toxicity(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert all(0 <= r["score"] < 0.5 for r in scored)


def test_languages_on_held_out_data(spark):
    rows = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    model = language.fit_languages(rows.where("doc_id % 3 <> 0"))
    found = language.identify_language(rows.where("doc_id % 3 = 0 and lang is not null"), model)
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    odd = language.identify_language(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), model).collect()
    assert {(r["lang_pred"], r["lang_score"]) for r in odd} == {("und", 0.0)}


def test_only_drawn_texts_are_joined(spark):
    from cartwheel.llm.common import distinct_sample, text_draw

    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 400).alias("text"))
    labels = spark.range(500).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    joined = docs.withColumn("draw", text_draw()).join(labels, "doc_id").drop("doc_id")
    drawn = distinct_sample(joined, 50, draw="draw")
    assert sorted(drawn.collect()) == sorted(distinct_sample(joined.drop("draw"), 50).collect())
    plan = drawn._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("pmod")
