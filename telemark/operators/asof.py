"""The newest earlier record of each row's key, without sending a whole key to one task.

Rows and records of a key are cut into buckets of time. Within a bucket a window finds the last
record before each row. A small table with the newest record of each bucket tells the rows that have
none in their own bucket which one came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MILLIS = 3_600_000


def latest_before(rows: DataFrame, history: DataFrame, key: str, time: str, value: str, bucket: int = HOUR_MILLIS) -> DataFrame:
    """``rows`` with ``previous``, a struct of the newest ``history`` record (``time``, ``value``) strictly before each.

    Both tables have the columns ``key`` and ``time``, a whole number. Of records at one time the greatest
    value counts; records with a null key, time or value don't. ``previous`` is null where there is no earlier record,
    and for rows with a null key or time.
    """
    place = F.floor(F.col(time) / F.lit(bucket))
    known = history.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(F.max(value).alias(value))
    known = known.where(F.col(value).isNotNull()).withColumn("record", F.struct(time, value))
    asked = rows.select(F.col(key).alias("k"), F.col(time).alias("t"), place.alias("bucket"), F.lit(False).alias("stored"), F.struct("*").alias("row"))
    told = known.select(F.col(key).alias("k"), F.col(time).alias("t"), place.alias("bucket"), F.lit(True).alias("stored"), "record")
    both = asked.unionByName(told, allowMissingColumns=True)

    # At one time, rows come before records, which are not earlier than they are.
    so_far = Window.partitionBy("k", "bucket").orderBy("t", "stored").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("own", F.last("record", ignorenulls=True).over(so_far)).where(~F.col("stored"))
    earlier = Window.partitionBy("k").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("k", "bucket").agg(F.max("record").alias("newest"))
    carried = carried.select("k", "bucket", F.last("newest", ignorenulls=True).over(earlier).alias("carried")).where("carried is not null")
    found = found.join(carried, ["k", "bucket"], "left")
    return found.select("row.*", F.coalesce("own", "carried").alias("previous"))
