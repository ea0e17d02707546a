"""Results that must not depend on how many files a table has, or on how small its groups are."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from telemark.plans import streams
from telemark.streaming.sinks import EPOCH, StreamTarget, read_result
from telemark.streaming.windows import window_distinct_approx

STREAMS = [
    streams.activity_stream_ingest,
    streams.window_user_counts_10m,
    streams.watermarked_sliding_counts_append,
    streams.activity_dedup_counts,
    streams.user_activity_state,
    streams.user_sessions,
    streams.user_session_event_counts,
]


@pytest.fixture(scope="module")
def dealt_tables(tiny_tables, tmp_path_factory):
    """The activity events dealt out to 40 files in turn."""
    root = tmp_path_factory.mktemp("dealt")
    folder = root / "activity_events.parquet"
    folder.mkdir()
    events = pq.read_table(Path(tiny_tables) / "activity_events.parquet")
    for i in range(40):
        pq.write_table(events.take(list(range(i, len(events), 40))), folder / f"part-{i:05}.parquet")
    return str(root)


def rounded(df):
    numbers = [c for c, kind in df.dtypes if kind == "double"]
    return sorted(map(str, df.withColumns({c: F.round(c, 6) for c in numbers}).collect()))


@pytest.mark.parametrize("query", STREAMS, ids=lambda q: q.__name__)
def test_streams_over_many_files(spark, tiny_tables, dealt_tables, query):
    assert rounded(query(spark, dealt_tables)) == rounded(query(spark, tiny_tables))


def test_small_groups_are_estimated_closely(spark):
    events = spark.range(100_000).select(
        F.timestamp_seconds(F.floor(F.col("id") / 5) * 600).alias("event_time"), F.concat(F.lit("u"), "id").alias("User")
    )
    off = window_distinct_approx(events, "User").where("abs(users_estimate - 5) > 0.5")
    assert off.count() == 0


def test_updates_are_read_in_one_scan(spark, scratch):
    like = spark.createDataFrame([("a", 1)], "user string, n long")
    target = StreamTarget(f"{scratch}/table", f"{scratch}/checkpoint")
    for epoch in range(12):
        like.withColumn("n", F.lit(epoch).cast("long")).write.parquet(f"{target.table}/{EPOCH}={epoch}/attempt-{epoch}")
    found = read_result(spark, target, like, "update")
    assert sorted(tuple(r) for r in found.collect()) == [("a", i, i) for i in range(12)]
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
