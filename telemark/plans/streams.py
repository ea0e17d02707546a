"""Streaming queries over the activity event files.

Each query streams ``activity_events`` with its declared schema, at most ten
files per micro-batch, runs until all present files are processed, and
returns the table its sink wrote. Sinks and checkpoints go to ``folder``, by
default a fresh one under the cluster's shared checkpoint folder; call the query
with the same folder again to resume its stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.plans.activity import USER_ACTIVITY_RUNS_SQL, sessions_sql
from telemark.sources.storage import new_run_folder
from telemark.sources.tables import ACTIVITY_EVENT_SCHEMA
from telemark.streaming import windows
from telemark.streaming.sinks import StreamTarget, latest_versions, read_result, run
from telemark.streaming.sources import stream_files, stream_table, timed_events, with_event_micros, with_event_time
from telemark.streaming.state import activity_state, closed_sessions

SESSION_GAP_SECONDS = 30 * 60


def activity_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, root, "activity_events", max_files_per_trigger=max_files_per_trigger)


def run_to_table(
    spark: SparkSession,
    name: str,
    stream: DataFrame,
    mode: str,
    keys: Sequence[str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Run ``stream`` to a table under ``folder`` (fresh if not given) and read it back.

    For the update mode the table keeps every emitted version; the result is
    each key's latest one.
    """
    target = StreamTarget.under(folder or new_run_folder(spark, name))
    run(stream, target, mode)
    result = read_result(spark, target, stream, mode)
    if mode == "update":
        result = latest_versions(result, keys or [])
    return result


INGEST_COLUMNS = [f.name for f in ACTIVITY_EVENT_SCHEMA.fields] + ["event_time"]


#: Files that one micro-batch of the ingestion takes at most.
INGEST_FILES_PER_TRIGGER = 10


def ingest_stream(events: DataFrame) -> DataFrame:
    return with_event_time(events).select(*INGEST_COLUMNS)


def activity_stream_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every activity event with its event time, appended exactly once to a table."""
    events = activity_stream(spark, root, max_files_per_trigger=INGEST_FILES_PER_TRIGGER)
    df = run_to_table(spark, "activity_stream_ingest", ingest_stream(events), "append", folder=folder)
    return df.select(*INGEST_COLUMNS)


_EVENT_TIME = "make_timestamp(Creation_Time // 1000)"

ACTIVITY_STREAM_INGEST_SQL = f"SELECT *, {_EVENT_TIME} AS event_time FROM activity_events"


def window_counts_10m(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Events per 10-minute tumbling window, complete mode."""
    stream = windows.window_counts(timed_events(activity_stream(spark, root)), "10 minutes")
    return run_to_table(spark, "window_counts_10m", stream, "complete", folder=folder).select(
        "window_start", "window_end", "events"
    )


def _buckets_sql(size_s: int, slide_s: int | None, by: str = "", where: str = "") -> str:
    size, slide = size_s * 1_000_000, (slide_s or size_s) * 1_000_000
    copies = size // slide
    starts = ", ".join(f"b - {k * slide}" for k in range(copies))
    sel_by = f"{by}, " if by else ""
    return (
        f"WITH e AS (SELECT {sel_by}(epoch_us({_EVENT_TIME}) // {slide}) * {slide} AS b "
        f"FROM activity_events WHERE Creation_Time IS NOT NULL), "
        f"w AS (SELECT {sel_by}unnest([{starts}]) AS s FROM e) "
        f"SELECT make_timestamp(s) AS window_start, make_timestamp(s + {size}) AS window_end, "
        f"{sel_by}count(*)::BIGINT AS events FROM w {where}GROUP BY s{', ' + by if by else ''}"
    )


WINDOW_COUNTS_10M_SQL = _buckets_sql(600, None)


def window_user_counts_10m(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Events per user and 10-minute tumbling window, complete mode."""
    stream = windows.window_counts(timed_events(activity_stream(spark, root)), "10 minutes", by=["User"])
    return run_to_table(spark, "window_user_counts_10m", stream, "complete", folder=folder).select(
        "window_start", "window_end", "User", "events"
    )


WINDOW_USER_COUNTS_10M_SQL = _buckets_sql(600, None, by='"User"')


def sliding_window_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Events per 10-minute window starting every 5 minutes, complete mode."""
    stream = windows.window_counts(timed_events(activity_stream(spark, root)), "10 minutes", "5 minutes")
    return run_to_table(spark, "sliding_window_counts", stream, "complete", folder=folder).select(
        "window_start", "window_end", "events"
    )


SLIDING_WINDOW_COUNTS_SQL = _buckets_sql(600, 300)


def watermarked_sliding_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Sliding counts under a 30-minute watermark; complete mode keeps every window."""
    stream = windows.window_counts(
        timed_events(activity_stream(spark, root)), "10 minutes", "5 minutes", watermark="30 minutes"
    )
    return run_to_table(spark, "watermarked_sliding_counts", stream, "complete", folder=folder).select(
        "window_start", "window_end", "events"
    )


WATERMARKED_SLIDING_COUNTS_SQL = SLIDING_WINDOW_COUNTS_SQL


def watermarked_sliding_counts_append(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Sliding counts, each window written once when the 30-minute watermark passes its end."""
    stream = windows.window_counts(
        timed_events(activity_stream(spark, root)), "10 minutes", "5 minutes", watermark="30 minutes"
    )
    return run_to_table(spark, "watermarked_sliding_counts_append", stream, "append", folder=folder).select(
        "window_start", "window_end", "events"
    )


WATERMARKED_SLIDING_COUNTS_APPEND_SQL = (
    f"SELECT * FROM ({SLIDING_WINDOW_COUNTS_SQL}) WHERE window_end <= "
    f"(SELECT max({_EVENT_TIME}) - INTERVAL 30 MINUTE FROM activity_events)"
)


def activity_dedup(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One event per (user, event time) under a 5-second watermark, appended once."""
    stream = windows.dedup_events(timed_events(activity_stream(spark, root))).select(
        "User", "event_time", "gt", "x"
    )
    return run_to_table(spark, "activity_dedup", stream, "append", folder=folder).select("User", "event_time", "gt", "x")


def activity_dedup_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running count per user of deduplicated events, complete mode."""
    stream = windows.dedup_counts(timed_events(activity_stream(spark, root)))
    return run_to_table(spark, "activity_dedup_counts", stream, "complete", folder=folder).select("User", "events")


ACTIVITY_DEDUP_COUNTS_SQL = (
    'SELECT "User", count(DISTINCT Creation_Time // 1000)::BIGINT AS events FROM activity_events '
    'WHERE Creation_Time IS NOT NULL GROUP BY "User"'
)


def window_distinct_users_approx(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Approximate distinct users per 10-minute window, complete mode."""
    stream = windows.window_distinct_approx(timed_events(activity_stream(spark, root)), "User")
    return run_to_table(spark, "window_distinct_users_approx", stream, "complete", folder=folder).select(
        "window_start", "window_end", "users_estimate"
    )


def state_input(events: DataFrame) -> DataFrame:
    return with_event_micros(events.where(F.col("Creation_Time").isNotNull()))


def user_activity_state(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each user's current activity run, kept as per-user state in update mode."""
    stream = activity_state(state_input(activity_stream(spark, root)))
    return run_to_table(spark, "user_activity_state", stream, "update", keys=["user"], folder=folder).select(
        "user", "activity", "start", "end", "seconds"
    )


def session_input(events: DataFrame) -> DataFrame:
    kept = events.where(F.col("Creation_Time").isNotNull() & F.col("x").isNotNull())
    return with_event_micros(with_event_time(kept))


def user_sessions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """30-minute-inactivity sessions, each written once when the 5-second watermark closes it."""
    stream = closed_sessions(session_input(activity_stream(spark, root)), SESSION_GAP_SECONDS, "5 seconds")
    return run_to_table(spark, "user_sessions", stream, "append", folder=folder).select(
        "uid", "session_start", "session_end", "activities", "xAvg", "events"
    )


def user_session_event_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Events per 5-second-inactivity session under a 5-second watermark, append mode."""
    stream = windows.session_counts(timed_events(activity_stream(spark, root)), "5 seconds", "5 seconds")
    return run_to_table(spark, "user_session_event_counts", stream, "append", folder=folder).select(
        "uid", "session_start", "session_end", "events"
    )


#: Files that one micro-batch of the label counts takes at most.
COUNT_FILES_PER_TRIGGER = 10


def label_counts(spark: SparkSession, events_folder: str, folder: str | None = None) -> DataFrame:
    """Running count of events per exact activity label from a folder of JSON files, complete mode.

    The stream borrows the schema that a batch read infers from the files present. Null
    labels are one group. With ``folder`` the stream goes on where it stopped.
    """
    schema = spark.read.json(events_folder).schema
    events = stream_files(spark, events_folder, schema, "json", COUNT_FILES_PER_TRIGGER)
    stream = events.groupBy(F.col("gt").cast("string").alias("gt")).agg(F.count(F.lit(1)).alias("events"))
    return run_to_table(spark, "activity_label_counts", stream, "complete", folder=folder)


USER_SESSIONS_SQL = sessions_sql(SESSION_GAP_SECONDS * 1_000_000, 5_000_000, True)

USER_SESSION_EVENT_COUNTS_SQL = sessions_sql(5_000_000, 5_000_000, False)

USER_ACTIVITY_STATE_SQL = (
    'SELECT "user", activity, start, "end", (epoch_us("end") - epoch_us(start)) / 1000000.0 AS seconds '
    "FROM (" + USER_ACTIVITY_RUNS_SQL + ') QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY run_no DESC) = 1'
)
