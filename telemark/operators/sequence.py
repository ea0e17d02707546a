"""Ordered scans over keyed events without sending a whole key to one task.

Run numbers, session numbers and per-key positions all ask, row by row, how
the row relates to the previous row of the same key. A window over the whole
key would put a hot key (a user or account with a third of all rows) into a
single task. Here each key's rows are split into time buckets instead:

1. Within each (key, bucket) a window gives the previous row and a running
   count of rows that start something new, treating the bucket's first row as
   unknown.
2. A small per-bucket table (first row, last row, count) is scanned per key in
   bucket order; it has one row per non-empty bucket, not per event.
3. Joining it back decides each bucket's first row and adds the offset of all
   earlier buckets.

Buckets follow the time column, so bucket order agrees with the row order
as long as the ordering starts with that time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Row = Mapping[str, Column]
StartsNew = Callable[[Row, Row], Column]

DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(time_col: str | Column, bucket_seconds: int) -> Column:
    """Floor of the timestamp's epoch microseconds over the bucket width."""
    micros = F.unix_micros(F.col(time_col) if isinstance(time_col, str) else time_col)
    width = F.lit(bucket_seconds * 1_000_000)
    # Non-nullable, so that no inferred not-null filter makes the two branches
    # of sequence_numbers differ and stop sharing their shuffle.
    return F.coalesce(F.call_function("div", micros - F.pmod(micros, width), width), F.lit(0).cast("long"))


def sequence_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    carried: Sequence[str],
    starts_new: StartsNew,
    out_col: str = "seq_no",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Number the stretches of each key's rows, 1 for the first, in ``order``.

    ``starts_new(current, previous)`` returns a boolean column: true when the
    current row opens a new stretch after the previous row. Both arguments map
    each name in ``carried`` to a column. A key's first row always opens
    stretch 1. ``time_col`` must be a timestamp column leading ``order``, and
    null ``time_col`` rows must be removed beforehand.
    """
    keys, order, carried = list(keys), list(order), list(carried)
    key, bucket = "_seq_key", "_seq_bucket"
    payload = [c for c in df.columns if c not in keys]
    # One non-null struct stands for the key columns: struct equality treats
    # null fields as equal, and the join below can reuse the window's
    # partitioning instead of shuffling the rows again.
    w = Window.partitionBy(key, bucket).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    staged = (
        df.select(F.struct(*[F.col(k) for k in keys]).alias(key), *payload)
        .withColumn(bucket, time_bucket(time_col, bucket_seconds))
        .withColumn("_seq_rn", F.row_number().over(w))
    )
    cur = {c: F.col(c) for c in carried}
    prev = {c: F.lag(c).over(w) for c in carried}
    local_flag = F.when(F.col("_seq_rn") == 1, F.lit(0)).otherwise(
        F.when(starts_new(cur, prev), F.lit(1)).otherwise(F.lit(0))
    )
    staged = staged.withColumn("_seq_flag", local_flag).withColumn(
        "_seq_local", F.sum("_seq_flag").over(running)
    )

    position = F.struct(*[F.col(c) for c in order])
    # The per-bucket rows carry every payload column, so both branches read the
    # same columns and Spark shuffles the input once for both.
    values = F.struct(*[F.col(c) for c in payload])
    buckets = staged.groupBy(key, bucket).agg(
        F.min_by(values, position).alias("_first"),
        F.max_by(values, position).alias("_last"),
        F.sum("_seq_flag").alias("_inner"),
    )
    wb = Window.partitionBy(key).orderBy(bucket)
    prev_last = F.lag("_last").over(wb)
    first_cur = {c: F.col("_first").getField(c) for c in carried}
    prev_vals = {c: prev_last.getField(c) for c in carried}
    first_flag = F.when(prev_last.isNull(), F.lit(1)).otherwise(
        F.when(starts_new(first_cur, prev_vals), F.lit(1)).otherwise(F.lit(0))
    )
    buckets = buckets.withColumn("_seq_first", first_flag).withColumn(
        "_seq_total", F.col("_seq_first") + F.col("_inner")
    )
    buckets = buckets.withColumn(
        "_seq_offset",
        F.coalesce(
            F.sum("_seq_total").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select(key, bucket, "_seq_first", "_seq_offset")

    joined = staged.join(buckets, on=[key, bucket], how="inner")
    number = (F.col("_seq_offset") + F.col("_seq_first") + F.col("_seq_local")).cast("long")
    restored = [F.col(key).getField(k).alias(k) for k in keys]
    return joined.select(*restored, *payload, number.alias(out_col))


def positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_col: str,
    out_col: str = "n",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """1-based position of each row within its key, in ``order``."""
    return sequence_numbers(
        df, keys, order, time_col, [], lambda cur, prev: F.lit(True), out_col, bucket_seconds
    )
