"""Event-time window counts, deduplication and session counts as stream operators.

All of these also accept a batch DataFrame, which gives the same result as a
stream that saw every row in one micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_counts(
    events: DataFrame,
    size: str = "10 minutes",
    slide: str | None = None,
    by: Sequence[str] = (),
    watermark: str | None = None,
    time_col: str = "event_time",
    count_col: str = "events",
) -> DataFrame:
    """Rows per event-time window (and per ``by`` columns).

    Windows are ``[start, start + size)`` aligned to the epoch; with ``slide``
    a new window starts every ``slide``, so each row counts in
    ``size / slide`` windows. ``watermark`` bounds lateness: in append mode a
    window is emitted once the watermark passes its end.
    """
    df = events.where(F.col(time_col).isNotNull())
    if watermark:
        df = df.withWatermark(time_col, watermark)
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (
        df.groupBy(w.alias("window"), *by)
        .agg(F.count(F.lit(1)).alias(count_col))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *by,
            count_col,
        )
    )


def window_distinct_approx(
    events: DataFrame,
    column: str,
    size: str = "10 minutes",
    lg_k: int = 12,
    time_col: str = "event_time",
    out: str = "users_estimate",
) -> DataFrame:
    """HyperLogLog sketch estimate of distinct ``column`` values per tumbling window."""
    df = events.where(F.col(time_col).isNotNull())
    return (
        df.groupBy(F.window(time_col, size).alias("window"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double").alias(out))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            out,
        )
    )


def dedup_events(
    events: DataFrame,
    keys: Sequence[str] = ("User", "event_time"),
    watermark: str = "5 seconds",
    time_col: str = "event_time",
) -> DataFrame:
    """One row per ``keys``; the watermark lets Spark drop old keys from state.

    The event time must be among ``keys`` so that a kept key expires once the
    watermark passes it; rows older than the watermark are dropped as late.
    """
    return (
        events.where(F.col(time_col).isNotNull())
        .withWatermark(time_col, watermark)
        .dropDuplicates(list(keys))
    )


def dedup_counts(
    events: DataFrame,
    key: str = "User",
    watermark: str = "5 seconds",
    time_col: str = "event_time",
    count_col: str = "events",
) -> DataFrame:
    """Running count per ``key`` of events left after :func:`dedup_events`."""
    return (
        dedup_events(events, (key, time_col), watermark, time_col)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def session_counts(
    events: DataFrame,
    gap: str = "5 seconds",
    watermark: str = "5 seconds",
    key: str = "User",
    time_col: str = "event_time",
) -> DataFrame:
    """Events per inactivity session of each ``key``, with first and last event time.

    Events at most ``gap`` apart share a session. In append mode a session
    is emitted once the watermark passes its last event plus ``gap``.
    """
    df = events.where(F.col(time_col).isNotNull()).withWatermark(time_col, watermark)
    return (
        df.groupBy(F.col(key).alias("uid"), F.session_window(time_col, gap).alias("session"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            F.count(F.lit(1)).alias("events"),
        )
        .select("uid", "session_start", "session_end", "events")
    )
