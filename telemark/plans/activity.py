"""Phone and watch activity events as a batch: runs, sessions, labels and a classifier.

Each user's events are taken in the order (event time, arrival time, sample
index). Runs and sessions are numbered with
:func:`telemark.operators.sequence.sequence_numbers`, so a user who sends a
large share of all events is split over time buckets rather than scanned in
one task; their statistics then aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemark.functions.time import nanos_to_timestamp
from telemark.functions.udfs import clean_label
from telemark.operators.classify import cleaned_label, fit_activity_model, has_features, predict_activity
from telemark.operators.sequence import DEFAULT_BUCKET_SECONDS, sequence_numbers
from telemark.sources.tables import read_table

# Row order within a user: event time, arrival time, sample index, then the
# label (nulls last), so that rows tied on the first three still have one order.
ORDER = ["t", "Arrival_Time", "Index", "gt_missing", "gt"]
SESSION_GAP_SECONDS = 30 * 60


def activity_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activity_events")


def timed(df: DataFrame) -> DataFrame:
    """Rows with an event time ``t`` (microseconds kept exact), untimed rows dropped."""
    return (
        df.where(F.col("Creation_Time").isNotNull())
        .withColumn("t", nanos_to_timestamp("Creation_Time"))
        .withColumn("gt_missing", F.col("gt").isNull())
    )


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def activity_runs(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Maximal stretches of a user's consecutive events with the same label.

    Labels compare exactly (case and spaces matter; null equals null). Returns
    ``user, run_no, activity, start, end, events``. ``bucket_seconds`` is the
    time slice in which each user's rows are ordered (see
    :func:`telemark.operators.sequence.sequence_numbers`).
    """
    rows = timed(events).select(F.col("User").alias("user"), *ORDER)
    numbered = sequence_numbers(
        rows,
        keys=["user"],
        order=ORDER,
        time_col="t",
        carried=["gt"],
        starts_new=lambda cur, prev: ~_same(cur["gt"], prev["gt"]),
        out_col="run_no",
        bucket_seconds=bucket_seconds,
    )
    return numbered.groupBy("user", "run_no").agg(
        F.min("gt").alias("activity"),
        F.min("t").alias("start"),
        F.max("t").alias("end"),
        F.count(F.lit(1)).alias("events"),
    )


def user_activity_runs(spark: SparkSession, root: str) -> DataFrame:
    """The full history of each user's activity runs."""
    return activity_runs(activity_events(spark, root))


_TIMED_CTE = (
    "WITH e AS (SELECT \"User\" AS uid, make_timestamp(Creation_Time // 1000) AS t, Arrival_Time, "
    "\"Index\" AS idx, gt, x FROM activity_events WHERE Creation_Time IS NOT NULL)"
)

USER_ACTIVITY_RUNS_SQL = (
    _TIMED_CTE
    + ", f AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(gt) OVER w IS NOT DISTINCT FROM gt "
    "THEN 0 ELSE 1 END AS flag FROM e WINDOW w AS (PARTITION BY uid ORDER BY t, Arrival_Time, idx, gt ASC NULLS LAST)), "
    "g AS (SELECT *, sum(flag) OVER (PARTITION BY uid ORDER BY t, Arrival_Time, idx, gt ASC NULLS LAST "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no FROM f) "
    "SELECT uid AS \"user\", run_no::BIGINT AS run_no, min(gt) AS activity, min(t) AS start, "
    "max(t) AS \"end\", count(*)::BIGINT AS events FROM g GROUP BY uid, run_no"
)


def sessions(
    events: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per-user sessions: consecutive events at most ``gap_seconds`` apart.

    Rows with null ``x`` or null event time are dropped first. Each session
    lists its distinct labels by first appearance (a null label kept once as
    a null element), the mean of ``x`` and its event count. Labels are
    gathered per (session, label) first, so each session's list holds one
    entry per distinct label however long the session is.
    """
    rows = timed(events.where(F.col("x").isNotNull())).select(F.col("User").alias("uid"), *ORDER, "x")
    gap = gap_seconds * 1_000_000
    numbered = sequence_numbers(
        rows,
        keys=["uid"],
        order=ORDER,
        time_col="t",
        carried=["t"],
        starts_new=lambda cur, prev: (F.unix_micros(cur["t"]) - F.unix_micros(prev["t"])) > gap,
        out_col="session_no",
        bucket_seconds=bucket_seconds,
    )
    first_seen = F.struct(*[F.col(c) for c in ORDER])
    per_label = numbered.groupBy("uid", "session_no", "gt").agg(
        F.min(first_seen).alias("first_seen"),
        F.min("t").alias("start"),
        F.max("t").alias("end"),
        F.sum("x").alias("sum_x"),
        F.count(F.lit(1)).alias("n"),
    )
    ordered = F.array_sort(F.collect_list(F.struct(F.col("first_seen"), F.col("gt"))))
    return per_label.groupBy("uid", "session_no").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.transform(ordered, lambda e: e.getField("gt")).alias("activities"),
        (F.sum("sum_x") / F.sum("n")).alias("xAvg"),
        F.sum("n").cast("long").alias("events"),
    ).drop("session_no")


def user_sessions_all(spark: SparkSession, root: str) -> DataFrame:
    """Every 30-minute-inactivity session over the whole table, open ones included."""
    return sessions(activity_events(spark, root), SESSION_GAP_SECONDS)


def sessions_sql(gap_us: int, watermark_us: int | None, with_x: bool) -> str:
    keep = " AND x IS NOT NULL" if with_x else ""
    sql = (
        "WITH e AS (SELECT \"User\" AS uid, make_timestamp(Creation_Time // 1000) AS t, Arrival_Time, "
        "\"Index\" AS idx, gt, x FROM activity_events WHERE Creation_Time IS NOT NULL" + keep + "), "
        "f AS (SELECT *, row_number() OVER w AS rn, CASE WHEN row_number() OVER w > 1 AND "
        f"epoch_us(t) - epoch_us(lag(t) OVER w) <= {gap_us} THEN 0 ELSE 1 END AS flag FROM e "
        "WINDOW w AS (PARTITION BY uid ORDER BY t, Arrival_Time, idx, gt ASC NULLS LAST)), "
        "g AS (SELECT *, sum(flag) OVER (PARTITION BY uid ORDER BY rn "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno FROM f), "
        "l AS (SELECT uid, sno, gt, min(rn) AS first_rn FROM g GROUP BY uid, sno, gt), "
        "a AS (SELECT uid, sno, list(gt ORDER BY first_rn) AS activities FROM l GROUP BY uid, sno), "
        "s AS (SELECT uid, sno, min(t) AS session_start, max(t) AS session_end, avg(x) AS xAvg, "
        "count(*)::BIGINT AS events FROM g GROUP BY uid, sno) "
    )
    cols = (
        "s.uid, s.session_start, s.session_end, a.activities, s.xAvg, s.events"
        if with_x
        else "s.uid, s.session_start, s.session_end, s.events"
    )
    sql += f"SELECT {cols} FROM s JOIN a USING (uid, sno)"
    if watermark_us is not None:
        sql += (
            f" WHERE epoch_us(s.session_end) + {gap_us} <= "
            f"(SELECT epoch_us(max(t)) - {watermark_us} FROM e)"
        )
    return sql


USER_SESSIONS_ALL_SQL = sessions_sql(SESSION_GAP_SECONDS * 1_000_000, None, True)


def label_normalized(events: DataFrame) -> DataFrame:
    """Each event with ``activity``: its label trimmed and lower-cased by a vectorized user function."""
    return events.select("User", "Creation_Time", "Index", "gt", clean_label("gt").alias("activity"))


def activity_label_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Every event with a cleaned activity label; null labels stay null."""
    return label_normalized(activity_events(spark, root))


ACTIVITY_LABEL_NORMALIZED_SQL = (
    "SELECT \"User\", Creation_Time, \"Index\", gt, lower(trim(gt)) AS activity FROM activity_events"
)


def held_out(index: str = "Index") -> Column:
    """Rows kept out of training: sample index divisible by 5."""
    return F.pmod(F.col(index), F.lit(5)) == 0


def classify_activities(events: DataFrame) -> DataFrame:
    """Fit an activity model on labelled rows outside the held-out fifth, label every row.

    Labelled rows have x, y, z and a known activity after cleaning. Every row
    with x, y and z gets ``predicted``, a function of (x, y, z) alone.
    """
    featured = events.where(has_features())
    train = featured.withColumn("label", cleaned_label("gt")).where(
        F.col("label").isNotNull() & ~held_out()
    )
    model = fit_activity_model(train.select("label", "x", "y", "z"))
    return predict_activity(model, featured.select("User", "Creation_Time", "Index", "x", "y", "z")).select(
        "User", "Creation_Time", "Index", "predicted"
    )


def activity_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted activity from acceleration for every event with x, y and z."""
    return classify_activities(activity_events(spark, root))



def activity_durations(events: DataFrame) -> DataFrame:
    """Per user and label: runs, events, and total seconds spent, from the run history.

    A run lasts from its first to its last event; durations add up exactly in
    microseconds before conversion to seconds.
    """
    runs = activity_runs(events)
    micros = F.unix_micros("end") - F.unix_micros("start")
    return runs.groupBy("user", "activity").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("events").cast("long").alias("events"),
        (F.sum(micros) / F.lit(1_000_000.0)).alias("seconds"),
    )


def user_activity_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time each user spent in each activity, summed over all runs."""
    return activity_durations(activity_events(spark, root))


USER_ACTIVITY_DURATIONS_SQL = (
    'SELECT "user", activity, count(*)::BIGINT AS runs, sum(events)::BIGINT AS events, '
    'sum(epoch_us("end") - epoch_us(start)) / 1000000.0 AS seconds FROM ('
    + USER_ACTIVITY_RUNS_SQL
    + ') GROUP BY "user", activity'
)


LATENESS_SECONDS = 30 * 60
ARRIVAL_BUCKET_MS = 60_000


def late_events(
    events: DataFrame,
    lateness_seconds: int = LATENESS_SECONDS,
    window: str = "10 minutes",
    arrival_bucket_ms: int = ARRIVAL_BUCKET_MS,
) -> DataFrame:
    """Per event-time window: events, and events that arrived too late for a watermark.

    An event is late when its event time is more than ``lateness_seconds``
    behind the latest event time among events that arrived strictly before it
    (by ``Arrival_Time``): the rows an event-time watermark of that delay
    would drop, at the finest granularity. The running maximum over arrival
    order is split by arrival minute: a window within each minute, and a small
    per-minute table whose prefix maximum carries the earlier minutes, so no
    task sees more than one minute of arrivals.
    """
    rows = timed(events).select("Arrival_Time", F.unix_micros("t").alias("us"), "t")
    bucket = F.call_function("div", F.col("Arrival_Time"), F.lit(arrival_bucket_ms))
    staged = rows.withColumn("_arrival_bucket", bucket)
    earlier = (
        Window.partitionBy("_arrival_bucket")
        .orderBy("Arrival_Time")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    staged = staged.withColumn("_in_bucket", F.max("us").over(earlier))
    per_bucket = staged.groupBy("_arrival_bucket").agg(F.max("us").alias("_bucket_max"))
    prefix = per_bucket.select(
        "_arrival_bucket",
        F.max("_bucket_max")
        .over(Window.orderBy("_arrival_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    seen = staged.join(prefix, on="_arrival_bucket", how="inner").withColumn(
        "_latest_seen", F.greatest("_before", "_in_bucket")
    )
    late = F.col("us") < F.col("_latest_seen") - F.lit(lateness_seconds * 1_000_000)
    return (
        seen.groupBy(F.window("t", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(late, 1)).alias("late_events"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "events",
            "late_events",
        )
    )


def window_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Events per 10-minute window and how many arrived over 30 minutes behind the stream."""
    return late_events(activity_events(spark, root))


WINDOW_LATE_EVENTS_SQL = (
    "WITH e AS (SELECT Arrival_Time AS a, epoch_us(make_timestamp(Creation_Time // 1000)) AS us "
    "FROM activity_events WHERE Creation_Time IS NOT NULL), "
    "m AS (SELECT a, max(us) AS mx FROM e GROUP BY a), "
    "p AS (SELECT a, max(mx) OVER (ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM m), "
    "j AS (SELECT e.us, p.before FROM e JOIN p USING (a)) "
    "SELECT make_timestamp((us // 600000000) * 600000000) AS window_start, "
    "make_timestamp((us // 600000000) * 600000000 + 600000000) AS window_end, "
    "count(*)::BIGINT AS events, count(*) FILTER (WHERE us < before - 1800000000)::BIGINT AS late_events "
    "FROM j GROUP BY 1, 2"
)


ACTIVITIES = ("sit", "stand", "walk", "bike", "stairsup", "stairsdown")
FEATURE_WINDOW_MICROS = 600 * 1_000_000


def activity_window_features(spark: SparkSession, root: str) -> DataFrame:
    """Acceleration features per user and 10-minute window, with the window's most frequent known label.

    Means, deviations and the counts of the few labels all combine in the map tasks.
    """
    axes = ("x", "y", "z")
    events = read_table(spark, root, "activity_events").dropna(subset=["Creation_Time", *axes])
    micros = F.expr("Creation_Time div 1000")
    start = F.timestamp_micros(micros - F.pmod(micros, F.lit(FEATURE_WINDOW_MICROS)))
    label = F.lower(F.trim("gt"))
    events = events.select("User", start.alias("window_start"), *axes, F.when(label.isin(*ACTIVITIES), label).alias("label"))
    magnitude = F.sqrt(sum((F.col(c) * F.col(c) for c in axes), F.lit(0.0)))
    return events.groupBy("User", "window_start").agg(
        F.count(F.lit(1)).alias("events"),
        *(F.avg(c).alias(f"mean_{c}") for c in axes),
        *(F.stddev_pop(c).alias(f"sd_{c}") for c in axes),
        F.avg(magnitude).alias("mean_magnitude"),
        F.mode("label", deterministic=True).alias("activity"),
    )


ACTIVITY_WINDOW_FEATURES_SQL = f"""
WITH e AS (SELECT "User", make_timestamptz((Creation_Time // 1000) // {FEATURE_WINDOW_MICROS} * {FEATURE_WINDOW_MICROS}) AS window_start,
                  x, y, z, CASE WHEN lower(trim(gt)) IN {ACTIVITIES} THEN lower(trim(gt)) END AS label
           FROM activity_events WHERE Creation_Time IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL),
n AS (SELECT "User", window_start, label, count(*) AS n FROM e WHERE label IS NOT NULL GROUP BY ALL),
l AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY "User", window_start ORDER BY n DESC, label) = 1)
SELECT e."User", e.window_start, count(*) AS events, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
       stddev_pop(x) AS sd_x, stddev_pop(y) AS sd_y, stddev_pop(z) AS sd_z, avg(sqrt(x * x + y * y + z * z)) AS mean_magnitude,
       any_value(l.label) AS activity
FROM e LEFT JOIN l ON e."User" = l."User" AND e.window_start = l.window_start GROUP BY e."User", e.window_start
"""
