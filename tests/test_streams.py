"""Streaming queries: final tables against DuckDB, and restarts over growing folders."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from telemark.plans import streams
from telemark.streaming import windows
from telemark.streaming.sinks import StreamTarget, read_result, run
from telemark.streaming.sources import stream_files, timed_events
from telemark.sources.tables import ACTIVITY_EVENT_SCHEMA
from tests.oracle import assert_same, rows_of

CASES = [
    (streams.activity_stream_ingest, streams.ACTIVITY_STREAM_INGEST_SQL),
    (streams.window_counts_10m, streams.WINDOW_COUNTS_10M_SQL),
    (streams.window_user_counts_10m, streams.WINDOW_USER_COUNTS_10M_SQL),
    (streams.sliding_window_counts, streams.SLIDING_WINDOW_COUNTS_SQL),
    (streams.watermarked_sliding_counts, streams.WATERMARKED_SLIDING_COUNTS_SQL),
    (streams.watermarked_sliding_counts_append, streams.WATERMARKED_SLIDING_COUNTS_APPEND_SQL),
    (streams.activity_dedup_counts, streams.ACTIVITY_DEDUP_COUNTS_SQL),
    (streams.user_activity_state, streams.USER_ACTIVITY_STATE_SQL),
    (streams.user_sessions, streams.USER_SESSIONS_SQL),
    (streams.user_session_event_counts, streams.USER_SESSION_EVENT_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_matches_duckdb(spark, tables, query, sql):
    assert_same(query(spark, tables), tables, sql, rel=1e-9)


EPOCH_2024 = 1704067200  # 2024-01-01 00:00:00 UTC in epoch seconds


def _write_files(folder, batches, start_file=0):
    """One Parquet file per batch, with increasing modification times."""
    import os

    import pyarrow as pa

    fields = [
        pa.field("Arrival_Time", pa.int64()),
        pa.field("Creation_Time", pa.int64()),
        pa.field("Device", pa.string()),
        pa.field("Index", pa.int64()),
        pa.field("Model", pa.string()),
        pa.field("User", pa.string()),
        pa.field("gt", pa.string()),
        pa.field("x", pa.float64()),
        pa.field("y", pa.float64()),
        pa.field("z", pa.float64()),
    ]
    schema = pa.schema(fields)
    for i, rows in enumerate(batches, start=start_file):
        if isinstance(rows, pa.Table):
            table = rows.cast(schema)
        else:
            table = pa.Table.from_pylist(rows, schema=schema)
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _event(user, seconds, index=0, gt="walk", x=1.0):
    ns = None if seconds is None else (EPOCH_2024 + seconds) * 1_000_000_000
    return {
        "Arrival_Time": (EPOCH_2024 + (seconds or 0)) * 1000 + index,
        "Creation_Time": ns,
        "Device": "d",
        "Index": index,
        "Model": "m",
        "User": user,
        "gt": gt,
        "x": x,
        "y": 0.0,
        "z": 9.8,
    }


# Made-up events: user@seconds after 2024-01-01, one file per trigger.
LATE_BATCHES = [
    [_event("a", 60, 1), _event("a", 60, 1), _event("a", 7200, 2)],
    [_event("b", 120, 3), _event("a", 7260, 4)],
    [_event("c", 180, 5), _event("a", 14400, 6)],
]


def _source(spark, folder):
    return stream_files(spark, folder, ACTIVITY_EVENT_SCHEMA, max_files_per_trigger=1)


def _offsets(rows, key="window_start"):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    return {int((r[key] - base).total_seconds()): r for r in rows}


@pytest.mark.parametrize(
    "mode,want",
    [
        ("complete", {0: 4, 7200: 2, 14400: 1}),
        ("update", {0: 3, 7200: 2, 14400: 1}),
        ("append", {0: 3, 7200: 2}),
    ],
)
def test_late_rows_by_output_mode(spark, scratch, mode, want):
    src = f"{scratch}/src"
    import os

    os.makedirs(src)
    _write_files(src, LATE_BATCHES)
    stream = windows.window_counts(timed_events(_source(spark, src)), "10 minutes", watermark="30 minutes")
    df = streams.run_to_table(spark, "late", stream, mode, keys=["window_start"], folder=f"{scratch}/out")
    got = {k: r["events"] for k, r in _offsets(df.collect()).items()}
    assert got == want


def test_dedup_then_count_and_sessions_with_late_rows(spark, scratch):
    import os

    src = f"{scratch}/src"
    os.makedirs(src)
    _write_files(src, LATE_BATCHES)
    counts = streams.run_to_table(
        spark, "dedup", windows.dedup_counts(timed_events(_source(spark, src))), "complete", folder=f"{scratch}/d"
    )
    assert {r.User: r.events for r in counts.collect()} == {"a": 4, "b": 1}
    sessions = streams.run_to_table(
        spark, "sessions", windows.session_counts(timed_events(_source(spark, src))), "append", folder=f"{scratch}/s"
    )
    got = {(r.uid, k): r.events for k, r in _offsets(sessions.collect(), "session_start").items()}
    assert got == {("a", 60): 2, ("a", 7200): 1, ("a", 7260): 1, ("b", 120): 1}


def test_activity_state_across_batches(spark, scratch):
    import os

    from telemark.streaming.sinks import StreamTarget, read_result, run
    from telemark.streaming.state import activity_state

    src = f"{scratch}/src"
    os.makedirs(src)
    _write_files(
        src,
        [
            [_event("u", 20, 1, "sit"), _event("u", 10, 2, "sit")],
            [_event("u", 5, 3, "sit"), _event("u", None, 4, "walk")],
            [_event("u", 30, 5, "walk"), _event("u", 40, 6, "walk")],
            [_event("u", 25, 7, "stand")],
        ],
    )
    target = StreamTarget.under(f"{scratch}/out")
    stream = activity_state(streams.state_input(_source(spark, src)))
    run(stream, target, "update")
    versions = read_result(spark, target, stream, "update").orderBy("batch_epoch").collect()
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    seen = [(r.activity, (r.start - base).seconds, (r.end - base).seconds) for r in versions]
    assert seen == [("sit", 10, 20), ("sit", 5, 20), ("walk", 30, 40), ("walk", 30, 40)]


def _arrival_parts(spark, tables, parts):
    table = spark.read.parquet(f"{tables}/activity_events.parquet").toArrow()
    table = table.sort_by([("Arrival_Time", "ascending"), ("Index", "ascending")])
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _restart_pair(spark, scratch, tables, build, mode, keys=None):
    """Run ``build(source)`` once over all files, and once stopped after half of them."""
    import os

    parts = _arrival_parts(spark, tables, 4)
    one, two = f"{scratch}/one", f"{scratch}/two"
    os.makedirs(one)
    os.makedirs(two)
    _write_files(one, parts)
    whole = streams.run_to_table(spark, "whole", build(_source(spark, one)), mode, keys, folder=f"{scratch}/w")
    _write_files(two, parts[:2])
    streams.run_to_table(spark, "split", build(_source(spark, two)), mode, keys, folder=f"{scratch}/r")
    _write_files(two, parts[2:], start_file=2)
    resumed = streams.run_to_table(spark, "split", build(_source(spark, two)), mode, keys, folder=f"{scratch}/r")
    return rows_of(whole), rows_of(resumed)


def test_restart_window_counts_without_double_counting(spark, scratch, tables):
    whole, resumed = _restart_pair(
        spark, scratch, tables, lambda s: windows.window_counts(timed_events(s), "10 minutes"), "complete"
    )
    assert sorted(whole) == sorted(resumed)
    from tests.oracle import duck

    assert sum(r[2] for r in resumed) == duck(tables).execute(
        "SELECT count(*) FROM activity_events WHERE Creation_Time IS NOT NULL"
    ).fetchone()[0]


def test_restart_ingest_keeps_each_row_once(spark, scratch, tables):
    whole, resumed = _restart_pair(spark, scratch, tables, streams.ingest_stream, "append")
    assert sorted(whole, key=repr) == sorted(resumed, key=repr)
    from tests.oracle import duck

    assert len(resumed) == duck(tables).execute("SELECT count(*) FROM activity_events").fetchone()[0]


def test_restart_sessions_emit_each_session_once(spark, scratch, tables):
    from telemark.streaming.state import closed_sessions

    whole, resumed = _restart_pair(
        spark,
        scratch,
        tables,
        lambda s: closed_sessions(streams.session_input(s), streams.SESSION_GAP_SECONDS),
        "append",
    )
    assert sorted(whole, key=repr) == sorted(resumed, key=repr)
    keys = [(r[0], r[1]) for r in resumed]
    assert len(keys) == len(set(keys)) and keys


def test_restart_activity_state_resumes(spark, scratch, tables):
    from telemark.streaming.state import activity_state

    whole, resumed = _restart_pair(
        spark, scratch, tables, lambda s: activity_state(streams.state_input(s)), "update", keys=["user"]
    )
    assert sorted(whole, key=repr) == sorted(resumed, key=repr)


def test_state_sessions_agree_with_session_windows(spark, scratch):
    import os

    from telemark.streaming.state import closed_sessions

    src = f"{scratch}/src"
    os.makedirs(src)
    _write_files(src, LATE_BATCHES)
    by_state = streams.run_to_table(
        spark, "state", closed_sessions(streams.session_input(_source(spark, src)), 5), "append", folder=f"{scratch}/a"
    )
    by_window = streams.run_to_table(
        spark, "window", windows.session_counts(timed_events(_source(spark, src))), "append", folder=f"{scratch}/b"
    )
    a = sorted((r.uid, r.session_start, r.session_end, r.events) for r in by_state.collect())
    b = sorted((r.uid, r.session_start, r.session_end, r.events) for r in by_window.collect())
    assert a == b and len(a) == 4
    assert all(r.activities == ["walk"] and r.xAvg == 1.0 for r in by_state.collect())


def test_streamed_state_is_the_last_batch_run(spark, tables):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from telemark.plans import activity

    runs = activity.user_activity_runs(spark, tables)
    last = (
        runs.withColumn("_r", F.row_number().over(Window.partitionBy("user").orderBy(F.desc("run_no"))))
        .where("_r = 1")
        .select("user", "activity", "start", "end")
    )
    state = streams.user_activity_state(spark, tables).select("user", "activity", "start", "end")
    assert sorted(rows_of(state), key=repr) == sorted(rows_of(last), key=repr)


ODD_CASES = [
    (streams.user_activity_state, streams.USER_ACTIVITY_STATE_SQL),
    (streams.user_sessions, streams.USER_SESSIONS_SQL),
    (streams.user_session_event_counts, streams.USER_SESSION_EVENT_COUNTS_SQL),
    (streams.activity_dedup_counts, streams.ACTIVITY_DEDUP_COUNTS_SQL),
    (streams.watermarked_sliding_counts_append, streams.WATERMARKED_SLIDING_COUNTS_APPEND_SQL),
]


@pytest.mark.parametrize("query,sql", ODD_CASES, ids=[q.__name__ for q, _ in ODD_CASES])
def test_stream_matches_duckdb_on_odd_rows(spark, odd_tables, query, sql):
    assert_same(query(spark, odd_tables), odd_tables, sql, rel=1e-9)


def test_replayed_epoch_is_read_once(spark, scratch):
    from telemark.streaming.sinks import write_epoch, committed_epochs

    target = StreamTarget.under(f"{scratch}/out")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    second = spark.createDataFrame([("a", 3)], "k string, v long")
    write = write_epoch(target.table)
    write(first, 0)
    write(first, 0)
    write(second, 1)
    assert sorted(committed_epochs(spark, target.table)) == [0, 1]
    latest = read_result(spark, target, first, "complete")
    assert sorted(tuple(r) for r in latest.collect()) == [("a", 3)]
    versions = read_result(spark, target, first, "update")
    assert versions.count() == 3
    from telemark.streaming.sinks import latest_versions

    assert sorted(tuple(r) for r in latest_versions(versions, ["k"]).collect()) == [("a", 3), ("b", 2)]


# Made-up events for one user: seconds after 2024-01-01, label and x.
SESSION_EDGE = [(0, "walk", 1.0), (1800, None, 2.0), (3601, "sit", 3.0), (3602, None, 4.0), (3602, None, 4.0)]


def test_session_edges_in_batch_and_stream(spark, scratch):
    import datetime as dt
    import os

    from telemark.plans import activity
    from telemark.streaming.state import closed_sessions

    rows = [_event("u", s, i, gt, x) for i, (s, gt, x) in enumerate(SESSION_EDGE)]
    rows[-1]["Index"] = rows[-2]["Index"]
    base = dt.datetime(2024, 1, 1)
    want = [
        (0, 1800, ["walk", None], 1.5, 2),
        (3601, 3602, ["sit", None], 11.0 / 3, 3),
    ]

    def summary(df):
        out = []
        for r in sorted(df.collect(), key=lambda r: r.session_start):
            start = int((r.session_start - base).total_seconds())
            end = int((r.session_end - base).total_seconds())
            out.append((start, end, r.activities, round(r.xAvg, 12), r.events))
        return out

    batch = activity.sessions(spark.createDataFrame(rows, ACTIVITY_EVENT_SCHEMA), 1800)
    assert summary(batch) == [(a, b, c, round(d, 12), e) for a, b, c, d, e in want]

    src = f"{scratch}/src"
    os.makedirs(src)
    _write_files(src, [rows, [_event("u", 9000, 99, "walk", 0.0)]])
    stream = closed_sessions(streams.session_input(_source(spark, src)), 1800)
    done = streams.run_to_table(spark, "edges", stream, "append", folder=f"{scratch}/out")
    assert summary(done) == [(a, b, c, round(d, 12), e) for a, b, c, d, e in want]
