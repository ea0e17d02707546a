"""Corpus queries: each applies one operator to a whole table of ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm import (
    alignment,
    backoff,
    licenses,
    mixing,
    ngram_join,
    packing,
    passages,
    quality,
    secret_scan,
    sharding,
    source_terms,
    toxicity,
    vectors,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage standing earlier in the corpus, and a digest of the rest."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, also under URL, Unicode, base64 and compressed encodings."""
    return secret_scan.secret_spans(_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document with their coverage and place."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenized and packed into training sequences of at most 1,024 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts and the likelihood-ratio verdict of every document; well-rated ones are the target."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1")
    return quality.quality_rules(_table(spark, tables_dir, "documents"), trusted)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels that aren't held out."""
    return toxicity.toxicity_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings with the same label."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix_sizes(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, none over its byte limit."""
    return sharding.assign_shards(_table(spark, tables_dir, "documents"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word 5-grams."""
    return ngram_join.near_duplicates(_table(spark, tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return alignment.tokenizer_alignment(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under a backoff model learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return backoff.backoff_scores(_table(spark, tables_dir, "documents"), held_out)


def source_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each one apart."""
    return source_terms.source_divergence(_table(spark, tables_dir, "documents"))
