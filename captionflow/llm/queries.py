"""The corpus operators applied to whole tables: each takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from captionflow.llm import (byte_bpe, fill_in_middle, line_rules, near_duplicates, packing, secret_parts, sharding, site_quality,
                             staging, token_counts, vector_search)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of eight shards, and say where it would go with a ninth.

    The key decides, so sizes are near equal only by chance; ``slot`` numbers a shard's documents.
    """
    tree = sharding.grid(8)
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = sharding.assign_shards(sharding.assign_shards(docs, "doc_id", tree),
                                    "doc_id", sharding.grow(tree), "grown_shard")
    return (staging.number_rows(placed, "shard", "doc_id", "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document, and reject short, repetitive and boilerplate-only ones."""
    return line_rules.judge(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _tokenizer(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    docs = _documents(spark, tables_dir).select(
        F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("row"), "text")
    counted = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"), key="row")
    return counted.select("row.*", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and keep checksums of both."""
    return byte_bpe.round_trip(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir), near_duplicates.Likeness(words=3, percent=85))


def good_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled documents; good means of high quality and not toxic."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject poor and toxic documents, by their words and by the source and language they are from."""
    return site_quality.classify(_documents(spark, tables_dir), good_labels(spark, tables_dir), F.col("source"), F.col("lang"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return vector_search.nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transform every document for infilling, restore it again, and keep checksums of both."""
    made = fill_in_middle.fill_in_middle(_documents(spark, tables_dir))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the secrets of every document; ``base_sha256`` covers those that count by themselves."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = secret_parts.find_secrets(_documents(spark, tables_dir))
    strong = F.filter("spans", lambda s: ~s["weak"])
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(listed(strong), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
