"""The whole corpus pipeline, and the columns of every corpus job, on documents made up for the tests."""

from __future__ import annotations

import random

import pytest

from cartwheel.llm import queries

WORDS = "amber boat cedar drift ember field grove harbor inlet juniper kettle lantern meadow north orchard pebble quarry ridge spruce timber".split()
ITEM = "seven silver herons crossed the frozen estuary before anyone in town had woken up"


def prose(seed: int, words: int = 90) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "y", "en"]) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Clean, toxic, copied and leaked documents, one with a credential (all invented), and two different ones under one id."""
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, prose(i) + (" horrid worthless filth" if i % 5 == 0 else "")) for i in range(200)]
    docs += [(300, prose(301)), (301, prose(301)), (302, prose(301) + " again"), (303, prose(303) + " " + ITEM), (304, prose(304) + " password = hunter22x"),
             (305, prose(305)), (305, prose(306)), (306, None), (307, "")]
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in docs], "doc_id bigint, text string, lang string, source string, n_chars int") \
        .write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_every_stage_takes_effect_and_keeps_the_rest(spark, folder):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.staged(stage(spark, docs, folder), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = [(r["doc_id"], r["text"]) for r in docs.collect()]
    ids = {name: sorted(i for i, _ in rows) for name, rows in left.items()}
    clean = [i for i in range(200) if i % 5]
    assert ids["reject_toxic"] == [*clean, 300, 301, 302, 303, 304, 305, 305, 306, 307]
    copies = [i for i in ids["drop_near_duplicates"] if i in (300, 301, 302)]
    assert len(copies) == 1
    assert set(ids["drop_near_duplicates"]) >= {*clean, 303, 304, 305} and ids["drop_near_duplicates"].count(305) == 2
    assert ids["drop_benchmark_passages"] == [i for i in ids["drop_near_duplicates"] if i != 303]
    assert ids["hide_secrets"] == ids["drop_benchmark_passages"] and "hunter22x" not in dict(left["hide_secrets"])[304]
    packed = pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert sorted(r["doc_id"] for r in packed if r["piece"] == 0) == ids["hide_secrets"]
    assert all(len(r["token_ids"]) == r["length"] for r in packed)


@pytest.mark.parametrize("job,columns", [
    (queries.packed_documents, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"),
    (queries.sharded_documents, "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"),
    (queries.secrets_in_documents, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"),
    (queries.languages, "doc_id bigint, held_out boolean, lang_pred string, score double"),
    (queries.toxicity_scores, "doc_id bigint, held_out boolean, score double, predicted int"),
    (queries.contaminated_documents, "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"),
    (queries.text_likelihoods, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"),
    (queries.quality_verdicts, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean"),
], ids=lambda v: getattr(v, "__name__", ""))
def test_jobs_return_every_document(spark, folder, job, columns):
    found = job(spark, folder)
    assert ", ".join(f"{name} {kind}" for name, kind in found.dtypes) == columns
    assert found.select("doc_id").distinct().count() == 208 and found.count() >= 209
