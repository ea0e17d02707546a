"""Per-batch array transforms over device value batches, all in Spark's array functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemark.functions import arrays
from telemark.sources.tables import read_table

DEFAULT_SEED = 42


def value_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "value_batches")


def random_arrays(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per batch, ``sample_size`` reproducible pseudo-random integers in ``[0, sample_size)``."""
    return df.select(
        "batch_id",
        "sample_size",
        arrays.random_ints("sample_size", seed, "batch_id").alias("values"),
    )


def batch_random_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Seeded random arrays for every batch."""
    return random_arrays(value_batches(spark, root), DEFAULT_SEED)


def batch_swap_adjacent(spark: SparkSession, root: str) -> DataFrame:
    """Deltas with neighbours swapped in pairs."""
    return value_batches(spark, root).select(
        "batch_id", arrays.swap_adjacent("temp_deltas").alias("swapped")
    )


BATCH_SWAP_ADJACENT_SQL = (
    "SELECT batch_id, CASE WHEN temp_deltas IS NULL THEN NULL ELSE "
    "[CASE WHEN i % 2 = 0 THEN temp_deltas[i - 1] WHEN i < len(temp_deltas) THEN temp_deltas[i + 1] "
    "ELSE temp_deltas[i] END FOR i IN range(1, len(temp_deltas) + 1)] END AS swapped FROM value_batches"
)


def batch_positives_first(spark: SparkSession, root: str) -> DataFrame:
    """Deltas with positives first, each part in its original order."""
    return value_batches(spark, root).select(
        "batch_id", arrays.positives_first("temp_deltas").alias("reordered")
    )


BATCH_POSITIVES_FIRST_SQL = (
    "SELECT batch_id, CASE WHEN temp_deltas IS NULL THEN NULL ELSE "
    "list_concat([x FOR x IN temp_deltas IF x > 0], [x FOR x IN temp_deltas IF x IS NULL OR x <= 0]) "
    "END AS reordered FROM value_batches"
)


def batch_level_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each batch's levels; null for a null, empty or null-holding list."""
    return value_batches(spark, root).select(
        "batch_id", arrays.mean_of("levels").alias("mean_level")
    )


BATCH_LEVEL_MEAN_SQL = (
    "SELECT batch_id, CASE WHEN levels IS NULL OR len(levels) = 0 OR list_count(levels) < len(levels) "
    "THEN NULL ELSE list_reduce(levels, lambda a, b: a + b) / len(levels) END AS mean_level "
    "FROM value_batches"
)


def batch_dedup_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Deltas without repeats, first occurrences kept in order, one null kept."""
    return value_batches(spark, root).select(
        "batch_id", arrays.dedup_keep_first("temp_deltas").alias("distinct_deltas")
    )


BATCH_DEDUP_DELTAS_SQL = (
    "SELECT batch_id, CASE WHEN temp_deltas IS NULL THEN NULL ELSE "
    "[temp_deltas[i] FOR i IN range(1, len(temp_deltas) + 1) IF len([1 FOR j IN range(1, i) "
    "IF temp_deltas[j] IS NOT DISTINCT FROM temp_deltas[i]]) = 0] END AS distinct_deltas "
    "FROM value_batches"
)


def batch_keep_first_negative(spark: SparkSession, root: str) -> DataFrame:
    """Deltas with every negative but the first removed."""
    df = value_batches(spark, root).withColumn(
        "_first_negative", arrays.first_negative_position("temp_deltas")
    )
    return df.select(
        "batch_id", arrays.keep_first_negative("temp_deltas", "_first_negative").alias("kept")
    )


BATCH_KEEP_FIRST_NEGATIVE_SQL = (
    "SELECT batch_id, CASE WHEN temp_deltas IS NULL THEN NULL ELSE "
    "[temp_deltas[i] FOR i IN range(1, len(temp_deltas) + 1) IF temp_deltas[i] IS NULL "
    "OR temp_deltas[i] >= 0 OR i = list_position([coalesce(x < 0, false) FOR x IN temp_deltas], true)] "
    "END AS kept FROM value_batches"
)
