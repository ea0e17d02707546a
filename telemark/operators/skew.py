"""Hot-key detection and salting for joins where one key dominates.

A plain equi-join sends every row of a key to one task, so a key holding a
large share of the fact table makes one straggler. Salting spreads such a key:

- the fact side gives each hot row one salt in ``[0, n)``, hashed from the
  row's own columns so that a rerun or a retried task picks the same salt;
- the dimension side copies each hot row once per salt;
- cold rows keep salt 0 on both sides, so they join exactly as before.

Every fact row then meets exactly one copy of its dimension row, so the
salted join returns the same pairs as the plain join, each once. Salts live in
their own integer column rather than being glued to the key text, where they
could collide with a real key such as ``"0_1"``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "salt"


def top_keys(df: DataFrame, key: str, k: int = 100, count_col: str = "count") -> DataFrame:
    """The ``k`` most frequent non-null values of ``key`` with their row counts.

    Ties break by the key ascending, so the cut is deterministic. Null is never
    a hot key: it matches nothing in an equi-join. ``orderBy`` next to ``limit``
    plans as a top-k (``TakeOrderedAndProject``), not a full sort.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(F.desc(count_col), F.asc(key))
        .limit(k)
    )


def hot_key_list(df: DataFrame, key: str, k: int = 100) -> list:
    """Collect the ``k`` hottest keys to the driver; at most ``k`` values travel."""
    return [row[key] for row in top_keys(df, key, k).select(key).collect()]


def _is_hot(key: str, hot: Sequence) -> Column:
    if not hot:
        return F.lit(False)
    return F.coalesce(F.col(key).isin(list(hot)), F.lit(False))


def row_salt(salts: int, columns: Sequence[str], seed: int = 0) -> Column:
    """A salt in ``[0, salts)`` hashed from the given columns of the row."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns], F.lit(seed)), F.lit(salts)).cast("int")


def salt_facts(
    df: DataFrame,
    key: str,
    hot: Sequence,
    salts: int,
    hash_columns: Sequence[str] | None = None,
    salt_col: str = SALT,
) -> DataFrame:
    """Give each fact row with a hot key one salt; other rows get salt 0."""
    if salts < 1:
        raise ValueError("salts must be at least 1")
    cols = list(hash_columns) if hash_columns else df.columns
    return df.withColumn(
        salt_col, F.when(_is_hot(key, hot), row_salt(salts, cols)).otherwise(F.lit(0))
    )


def replicate_hot_rows(
    df: DataFrame, key: str, hot: Sequence, salts: int, salt_col: str = SALT
) -> DataFrame:
    """Copy each dimension row with a hot key once per salt ``0..salts-1``.

    Cold rows stay single with salt 0. The copies come from ``explode`` of a
    per-row array, so no extra join or shuffle is needed.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1")
    all_salts = F.sequence(F.lit(0), F.lit(salts - 1))
    return df.withColumn(
        salt_col, F.explode(F.when(_is_hot(key, hot), all_salts).otherwise(F.array(F.lit(0))))
    )


def salted_join(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    hot: Sequence,
    salts: int,
    how: str = "inner",
    hash_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to ``dims`` on ``key`` with hot keys salted.

    ``how`` is ``inner`` or ``left`` (facts kept). The result has the plain
    join's rows and columns; the salt column is dropped.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    f = salt_facts(facts, key, hot, salts, hash_columns)
    d = replicate_hot_rows(dims, key, hot, salts)
    return f.join(d, on=[key, SALT], how=how).drop(SALT)


def largest_group(df: DataFrame, keys: Sequence[str]) -> int:
    """Row count of the largest group of ``keys``: the biggest join task's input."""
    row = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.max("rows").alias("largest"))
        .collect()[0]
    )
    return int(row["largest"] or 0)


def replicate_labelled(df: DataFrame, key: str, hot_value: str, salts: int, label_col: str) -> DataFrame:
    """Copy the row of one known hot key once per label ``key_0 .. key_{salts-1}``.

    Other rows get their own key as label. Replication goes through
    ``explode_outer`` of an array that is null for cold rows, so they are kept.
    """
    suffixes = F.transform(
        F.sequence(F.lit(0), F.lit(salts - 1)),
        lambda s: F.concat(F.col(key), F.lit("_"), s.cast("string")),
    )
    return (
        df.withColumn(label_col, F.explode_outer(F.when(F.col(key) == F.lit(hot_value), suffixes)))
        .withColumn(label_col, F.coalesce(F.col(label_col), F.col(key)))
    )


def join_dimension(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    how: str = "left",
    hot_keys: int = 100,
    salts: int = 32,
) -> DataFrame:
    """Join a fact table to a dimension table on ``key``, safely under skew.

    The ``hot_keys`` most frequent fact keys are spread over ``salts`` copies
    of their dimension rows, so no task receives a dominant key. Spark itself
    broadcasts a dimension table whose bytes lie under its threshold.
    """
    return salted_join(facts, dims, key, hot_key_list(facts, key, hot_keys), salts, how=how)
