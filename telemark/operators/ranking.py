"""Ranks and running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, value: str, key: str) -> DataFrame:
    """``rows`` with ``rank``, ``before`` and ``total``, from the greatest ``value`` down, ties by ``key``.

    ``before`` is the sum of all rows ranked before, ``total`` that of all rows. Rows are dealt to tasks by
    ranges of their value; one row a range tells each where it starts. The ranges are kept in the
    checkpoint folder, so that a repeated task finds the same ones.
    """
    order = [F.desc(value), F.asc(key)]
    placed = rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("part_sum"))
    # One row a range, so a window over all of them is small.
    every = Window.partitionBy(F.lit(0))
    earlier = every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "part",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rank_start"),
        F.coalesce(F.sum("part_sum").over(earlier), F.lit(0)).alias("sum_start"),
        F.sum("part_sum").over(every).alias("total"),
    )
    within = Window.partitionBy("part").orderBy(*order)
    so_far = F.coalesce(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = placed.withColumn("place", F.row_number().over(within)).withColumn("within", so_far).join(parts, "part")
    return ranked.select(*rows.columns, (F.col("rank_start") + F.col("place")).alias("rank"), (F.col("sum_start") + F.col("within")).alias("before"), "total")
