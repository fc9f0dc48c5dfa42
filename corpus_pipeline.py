"""From raw documents to packed training sequences, in stages that each read what the last one wrote.

Stages: quality rules, quality classifier, near-duplicate removal, packing.  Every stage works on all
documents that reach it; all but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionflow.llm import line_rules, near_duplicates, packing, queries, site_quality
from captionflow.llm.staging import Workspace


def follow_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    changes = (line_rules.judge(docs).where(~F.col("kept") | F.col("common_lines").isNotNull())
               .select(F.col("doc_id").alias("_judged_id"), F.struct("kept", "common_lines").alias("_change"))
               .dropDuplicates(["_judged_id"]))
    text = line_rules.without_lines(F.col("text"), F.col("_change.common_lines"))
    return (docs.join(changes, F.col("doc_id") == F.col("_judged_id"), "left")
            .where(F.coalesce("_change.kept", F.lit(True)))
            .withColumn("n_chars", F.when(F.col("_change").isNull(), F.col("n_chars")).otherwise(F.length(text).cast("long")))
            .withColumn("text", text).select(docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    judged = site_quality.classify(docs, queries.good_labels(spark, sf_dir), F.col("source"), F.col("lang"))
    return docs.join(judged.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    judged = near_duplicates.near_duplicates(docs)
    return docs.join(judged.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", follow_rules),
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored before the next stage."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
