"""Heavy hitters in one bounded-memory pass."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(
    df: DataFrame,
    key: str,
    support: float = 0.01,
    error: float = 0.005,
    count_col: str = "est_sales",
) -> DataFrame:
    """Keys holding at least ``support`` of all rows, in one bounded pass.

    Spark's frequent-items sketch misses a count by at most 3.5 rows in every
    ``tracked``, here half of ``error``. Keys whose estimate reaches
    ``support - error / 2`` of the rows are returned: every key at or above
    ``support`` appears, no key below ``support - error`` does, and each
    estimate is within ``error`` of the truth. Null keys are never returned,
    but count among the rows.
    """
    tracked = math.ceil(7 / error)
    most = math.ceil(1 / (support - error)) + 1
    sketch = F.expr(f"approx_top_k(`{key}`, {most}, {tracked}) FILTER (WHERE `{key}` IS NOT NULL)")
    found = df.agg(sketch.alias("top"), F.count(F.lit(1)).alias("rows")).select(F.explode("top").alias("top"), "rows")
    return found.where(F.col("top.count") >= (support - error / 2) * F.col("rows")).select(
        F.col("top.item").alias(key), F.col("top.count").alias(count_col)
    )
