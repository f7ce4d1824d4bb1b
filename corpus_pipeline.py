"""From raw documents to training sequences: five stages, each reading what the one before it kept.

    from corpus_pipeline import run
    run(spark, "/data/corpus")        # a folder with documents, labels and benchmark

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  All but
the last return the columns of ``docs``; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import queries
from cartwheel.llm.common import read_table, staged
from cartwheel.llm.decontamination import find_contamination
from cartwheel.llm.packing import pack_documents
from cartwheel.llm.prob_minhash import near_duplicates
from cartwheel.llm.secret_scan import mask_secrets
from cartwheel.llm.toxicity import score_toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = queries.toxicity_model(spark, docs, sf_dir)
    return score_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Documents are told apart by a number given to each row, so different
    texts that share an id, or have none, all stay.
    """
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("kept")), "numbered-documents")
    first = near_duplicates(rows.select(F.col("row").alias("doc_id"), "kept.text")).where("doc_id = group_id")
    return rows.join(first.select(F.col("doc_id").alias("row")), "row", "left_semi").select("kept.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item."""
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit = 0").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its credentials replaced by a mark."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each piece of each document and its place in a sequence of 2048 tokens."""
    return pack_documents(docs, queries.vocabulary(), with_ids=True)


STAGES = [
    ("reject_toxic", reject_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("hide_secrets", hide_secrets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each one keeps before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
