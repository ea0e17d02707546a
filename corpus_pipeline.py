"""From raw documents to training sequences, in five stages.

Each stage takes what the one before it kept, stored as Parquet in the shared folder.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm import mixing, ngram_join, packing, secret_scan, toxicity
from telemark.sources.storage import new_run_folder


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, and the others in one, so that the operator's own columns clash with none."""
    return docs.select(*used, F.struct(*(c for c in docs.columns if c not in used)).alias("others"))


def _whole(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Undo :func:`_apart`."""
    others = rows.schema["others"].dataType.names
    return rows.select(*(F.col("others")[c].alias(c) if c in others else F.col(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.fit_toxicity(docs.select("doc_id", "text"), labels).score(_apart(docs, "doc_id", "text"))
    return _whole(scored.where(F.col("score") < toxicity.THRESHOLD), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a placeholder for every credential."""
    length = F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    return secret_scan.redact_secrets(docs).withColumn("n_chars", length)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return _whole(mixing.mixed_documents(_apart(docs, "doc_id", "text", "source")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; returns the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_run_folder(spark, "corpus-stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
