"""The corpus jobs over a folder of tables: each applies one operator to the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.centroids import cluster_vectors
from cartwheel.llm.common import fold, read_table, text_draw
from cartwheel.llm.cover_tree import link_vectors
from cartwheel.llm.decontamination import find_contamination
from cartwheel.llm.extraction import extract_main_text
from cartwheel.llm.language import fit_languages, identify_language
from cartwheel.llm.lm_scoring import fit_scorer, score_texts
from cartwheel.llm.packing import pack_documents
from cartwheel.llm.prob_minhash import near_duplicates
from cartwheel.llm.quality import judge_quality
from cartwheel.llm.secret_scan import BASE_RULES, scan_secrets
from cartwheel.llm.sharding import shuffle_into_shards
from cartwheel.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cartwheel.llm.whitening import whiten


def vocabulary() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), vocabulary())


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into eight shards with row counts at most one apart."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(sized, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those whose language is known."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(fold(F.col("doc_id")) != 0))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> ToxicityModel:
    """A model learnt from the labels of four fifths of ``docs``; a document with several labels is toxic if one says so."""
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = docs.where(fold(F.col("doc_id")) != 0).select("doc_id", "text", text_draw().alias("draw"))
    return fit_toxicity(known.join(labels, "doc_id"), draw="draw")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be toxic."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, docs, root)).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a language model learnt from four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scorer = fit_scorer(docs.where(fold(F.col("doc_id")) != 1))
    return score_texts(docs, scorer).select(
        "doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(scorer.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how much of them does."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where credentials stand in every document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("bigint").alias(f"n_{r.kind}") for r in BASE_RULES]
    found = scan_secrets(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates each document belongs to, and which one of each group to keep."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings are near copies of each other, and which one of each component to keep."""
    found = link_vectors(read_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are well-formed text, with the counts that say so."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge_quality(read_table(spark, root, "documents").select("doc_id", "text"), report=counts).select(
        "doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of forty centroids to every embedding."""
    return cluster_vectors(read_table(spark, root, "embeddings"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as its sixteen strongest uncorrelated components of unit variance."""
    return whiten(read_table(spark, root, "embeddings"))
