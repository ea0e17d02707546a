"""Per-user state over the activity stream, kept by ``applyInPandasWithState``.

Spark groups each micro-batch by user and calls a pandas function with that
user's new rows and its saved state; state lives in the checkpointed state
store, so it survives restarts. A user's rows come in Arrow batches, each folded
into the state as it comes, so a user with very many rows is never held whole; the
state itself is a handful of values per user.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ORDER = ["t_us", "Arrival_Time", "Index"]

ACTIVITY_STATE = T.StructType(
    [
        T.StructField("activity", T.StringType()),
        T.StructField("start_us", T.LongType()),
        T.StructField("end_us", T.LongType()),
        T.StructField("events", T.LongType()),
    ]
)

ACTIVITY_OUT = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("activity", T.StringType()),
        T.StructField("start_us", T.LongType()),
        T.StructField("end_us", T.LongType()),
        T.StructField("events", T.LongType()),
    ]
)


def _in_order(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values([*ORDER, "gt"], kind="mergesort", na_position="last").reset_index(drop=True)


def _last_run(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of the last label's run and the one before it: older rows can't start the last run."""
    if not len(rows):
        return rows
    differ = np.flatnonzero(~_same_label(rows["gt"], rows["gt"].iloc[-1]))
    return rows.iloc[differ[-1] :] if len(differ) else rows


def _same_label(labels: pd.Series, label) -> np.ndarray:
    if label is None or (isinstance(label, float) and math.isnan(label)):
        return labels.isna().to_numpy()
    return (labels == label).fillna(False).to_numpy(dtype=bool)


def _is_null(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _track_activity(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (user,) = key
    if state.exists:
        activity, start, end, events = state.get
        has_run = True
    else:
        activity, start, end, events = None, None, None, 0
        has_run = False
    rows = pd.DataFrame({c: [] for c in [*ORDER, "gt"]})
    for pdf in pdfs:
        events += len(pdf)
        if has_run:
            late = pdf["t_us"].to_numpy() < end
            same = _same_label(pdf["gt"], activity) & late
            if same.any():
                start = min(start, int(pdf["t_us"].to_numpy()[same].min()))
            pdf = pdf[~late]
        pdf = pdf[[*ORDER, "gt"]]
        rows = _last_run(_in_order(pd.concat([rows, pdf]) if len(rows) else pdf)).reset_index(drop=True)
    if len(rows):
        t = rows["t_us"].to_numpy()
        last = rows["gt"].iloc[-1]
        last = None if _is_null(last) else last
        differ = np.flatnonzero(~_same_label(rows["gt"], last))
        first = int(differ[-1]) + 1 if len(differ) else 0
        continues = first == 0 and has_run and (
            (activity is None and last is None) or (activity is not None and activity == last)
        )
        if not continues:
            activity, start = last, int(t[first])
        end = int(t[-1])
        has_run = True
    if not has_run:
        return
    state.update((activity, int(start), int(end), int(events)))
    yield pd.DataFrame(
        {"user": [user], "activity": [activity], "start_us": [start], "end_us": [end], "events": [events]}
    )


def activity_state(events: DataFrame) -> DataFrame:
    """Each user's current activity run, re-emitted whenever the user has new rows.

    ``events`` needs ``User, t_us, Arrival_Time, Index, gt`` with ``t_us`` the
    event time in epoch microseconds and no null ``t_us``. Rows of a batch are
    taken by (t_us, Arrival_Time, Index, then gt with nulls last). The first
    row opens a run; a row with the run's label (compared exactly, null equal
    to null) extends its end; a row with another label opens a new run. Across batches a row earlier than
    the run's end cannot reopen the past: with the run's label it may move
    the start back, otherwise it is ignored. State never expires. Use the
    ``update`` output mode; returns ``user, activity, start, end, seconds``.
    """
    out = events.select("User", "t_us", "Arrival_Time", "Index", "gt").groupBy("User").applyInPandasWithState(
        _track_activity, ACTIVITY_OUT, ACTIVITY_STATE, "update", GroupStateTimeout.NoTimeout
    )
    return out.select(
        "user",
        "activity",
        F.timestamp_micros("start_us").alias("start"),
        F.timestamp_micros("end_us").alias("end"),
        ((F.col("end_us") - F.col("start_us")) / F.lit(1_000_000.0)).alias("seconds"),
        "events",
    )


SESSION_STATE = T.StructType([T.StructField("sessions", T.StringType())])

SESSION_OUT = T.StructType(
    [
        T.StructField("uid", T.StringType()),
        T.StructField("start_us", T.LongType()),
        T.StructField("end_us", T.LongType()),
        T.StructField("activities", T.ArrayType(T.StringType(), True)),
        T.StructField("sum_x", T.DoubleType()),
        T.StructField("events", T.LongType()),
    ]
)


def _segments(rows: pd.DataFrame, gap_us: int) -> list[list]:
    """Split sorted rows into sessions: [start, end, sum_x, n, [[key..., label], ...]]."""
    if not len(rows):
        return []
    t = rows["t_us"].to_numpy(dtype=np.int64)
    breaks = np.concatenate([[True], np.diff(t) > gap_us])
    seg = np.cumsum(breaks) - 1
    rows = rows.assign(_seg=seg)
    firsts = rows.drop_duplicates(subset=["_seg", "gt"], keep="first")
    labels: dict[int, list] = {}
    for s, ts, arr, idx, gt in zip(
        firsts["_seg"], firsts["t_us"], firsts["Arrival_Time"], firsts["Index"], firsts["gt"]
    ):
        labels.setdefault(int(s), []).append([int(ts), int(arr), int(idx), None if _is_null(gt) else gt])
    grouped = rows.groupby("_seg", sort=True).agg(
        start=("t_us", "min"), end=("t_us", "max"), sum_x=("x", "sum"), n=("t_us", "size")
    )
    return [
        [int(r.start), int(r.end), float(r.sum_x), int(r.n), labels[int(s)]]
        for s, r in grouped.iterrows()
    ]


def _first_seen(entry: list) -> tuple:
    """Sort key of a label's first row: time, arrival, index, then the label, nulls last."""
    return (entry[0], entry[1], entry[2], entry[3] is None, entry[3] or "")


def _merge_labels(a: list, b: list) -> list:
    first: dict = {}
    for entry in a + b:
        label = entry[3]
        if label not in first or _first_seen(entry) < _first_seen(first[label]):
            first[label] = entry
    return sorted(first.values(), key=_first_seen)


def _merge_sessions(sessions: list[list], gap_us: int) -> list[list]:
    merged: list[list] = []
    for s in sorted(sessions, key=lambda s: s[0]):
        if merged and s[0] - merged[-1][1] <= gap_us:
            m = merged[-1]
            m[1] = max(m[1], s[1])
            m[2] += s[2]
            m[3] += s[3]
            m[4] = _merge_labels(m[4], s[4])
        else:
            merged.append([s[0], s[1], s[2], s[3], list(s[4])])
    return merged


def _session_tracker(gap_us: int):
    def track(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (uid,) = key
        kept = json.loads(state.get[0]) if state.exists else []
        if not state.hasTimedOut:
            for pdf in pdfs:
                kept = _merge_sessions(kept + _segments(_in_order(pdf), gap_us), gap_us)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        closed = [s for s in kept if s[1] + gap_us <= watermark_us]
        open_ = [s for s in kept if s[1] + gap_us > watermark_us]
        if open_:
            state.update((json.dumps(open_),))
            due_ms = min(-((-(s[1] + gap_us)) // 1000) for s in open_) - 1
            state.setTimeoutTimestamp(max(due_ms, state.getCurrentWatermarkMs()))
        else:
            state.remove()
        if closed:
            yield pd.DataFrame(
                {
                    "uid": [uid] * len(closed),
                    "start_us": [s[0] for s in closed],
                    "end_us": [s[1] for s in closed],
                    "activities": [[e[3] for e in s[4]] for s in closed],
                    "sum_x": [s[2] for s in closed],
                    "events": [s[3] for s in closed],
                }
            )

    return track


def closed_sessions(events: DataFrame, gap_seconds: int, watermark: str = "5 seconds") -> DataFrame:
    """Per-user inactivity sessions, each emitted once when the watermark closes it.

    ``events`` needs ``User, event_time, t_us, Arrival_Time, Index, gt, x``
    with no null ``x`` or event time. Events at most ``gap_seconds`` apart share
    a session; a session is emitted when the watermark reaches its last event
    plus the gap, with its distinct labels by first appearance, the mean of
    ``x`` and its event count. Open sessions wait in state, a few summary
    values each, with an event-time timeout that fires when they close. Use
    the ``append`` output mode.
    """
    gap_us = gap_seconds * 1_000_000
    out = (
        events.withWatermark("event_time", watermark)
        .select("User", "event_time", "t_us", "Arrival_Time", "Index", "gt", "x")
        .groupBy("User")
        .applyInPandasWithState(
            _session_tracker(gap_us), SESSION_OUT, SESSION_STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
    )
    return out.select(
        "uid",
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"),
        "activities",
        (F.col("sum_x") / F.col("events")).alias("xAvg"),
        "events",
    )
