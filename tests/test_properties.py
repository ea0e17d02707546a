"""Laws and brute-force checks on generated inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemark.functions import arrays
from telemark.operators.ledger import run_ledger
from telemark.operators.sequence import positions, sequence_numbers
from telemark.operators.sketches import heavy_hitters
from telemark.operators.skew import hot_key_list, salted_join
from telemark.sources.tables import ACCOUNT_TXN_SCHEMA
from tests.oracle import duck

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

int_lists = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=9))


@SETTINGS
@given(st.lists(int_lists, min_size=1, max_size=8))
def test_swap_twice_is_identity_and_positives_first_permutes(spark, lists):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(lists)], "id int, a array<int>")
    out = df.select(
        "id",
        arrays.swap_adjacent(arrays.swap_adjacent("a")).alias("twice"),
        arrays.positives_first("a").alias("pf"),
        arrays.dedup_keep_first("a").alias("dd"),
    ).collect()
    for r in out:
        a = lists[r.id]
        assert r.twice == a
        if a is None:
            assert r.pf is None and r.dd is None
            continue
        key = lambda v: (v is None, v)
        assert sorted(r.pf, key=key) == sorted(a, key=key)
        assert r.pf == [v for v in a if v is not None and v > 0] + [v for v in a if v is None or v <= 0]
        seen, want = [], []
        for v in a:
            if v not in seen:
                seen.append(v)
                want.append(v)
        assert r.dd == want


def _brute_runs(events, gap_us=None):
    """Expected numbering from a plain loop over each key's rows in order."""
    out = {}
    by_key = {}
    for e in events:
        by_key.setdefault(e[0], []).append(e)
    for key, rows in by_key.items():
        rows.sort(key=lambda e: (e[1], e[2]))
        n = 0
        prev = None
        for e in rows:
            if prev is None:
                n = 1
            elif gap_us is None and e[3] != prev[3]:
                n += 1
            elif gap_us is not None and (e[1] - prev[1]) * 1_000_000 > gap_us:
                n += 1
            out[e[2]] = n
            prev = e
    return out


def _event_frame(spark, events):
    rows = [(k, BASE + dt.timedelta(seconds=s), tie, label) for k, s, tie, label in events]
    return spark.createDataFrame(rows, "k string, t timestamp, tie long, label string")


def test_sequence_numbers_match_a_loop_across_buckets(spark):
    rng = random.Random(5)
    for trial in range(4):
        events = []
        for tie in range(400):
            k = rng.choice(["hot"] * 6 + ["a", "b", None])
            events.append((k, rng.randrange(0, 4000), tie, rng.choice(["sit", "walk", None])))
        df = _event_frame(spark, events)
        runs = sequence_numbers(
            df, ["k"], ["t", "tie"], "t", ["label"],
            lambda cur, prev: ~cur["label"].eqNullSafe(prev["label"]),
            bucket_seconds=[60, 300, 7, 3600][trial],
        )
        got = {r.tie: r.seq_no for r in runs.collect()}
        assert got == _brute_runs(events)
        gap = 90
        sess = sequence_numbers(
            df, ["k"], ["t", "tie"], "t", ["t"],
            lambda cur, prev: (F.unix_micros(cur["t"]) - F.unix_micros(prev["t"])) > gap * 1_000_000,
            bucket_seconds=[60, 300, 7, 3600][trial],
        )
        assert {r.tie: r.seq_no for r in sess.collect()} == _brute_runs(events, gap * 1_000_000)
        pos = {r.tie: r.n for r in positions(df, ["k"], ["t", "tie"], "t", "n", bucket_seconds=50).collect()}
        want = {}
        for key in {e[0] for e in events}:
            rows = sorted((e for e in events if e[0] == key), key=lambda e: (e[1], e[2]))
            want.update({e[2]: i + 1 for i, e in enumerate(rows)})
        assert pos == want


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(11)
    facts = [(i, rng.choice(["0"] * 10 + ["1", "2", "3", None, "x", " 1"]), rng.randrange(-3, 9)) for i in range(600)]
    facts += facts[:40]
    dims = [("0", Decimal("1.50")), ("1", Decimal("2.00")), ("2", None), ("3", Decimal("0.10")), ("9", Decimal("7"))]
    f = spark.createDataFrame(facts, "order_id long, product_id string, n long")
    d = spark.createDataFrame(dims, "product_id string, price decimal(12,2)")
    hot = hot_key_list(f, "product_id", 2)
    assert hot[0] == "0" and None not in hot
    for how in ("inner", "left"):
        plain = f.join(d, on="product_id", how=how)
        salted = salted_join(f, d, "product_id", hot, 7, how=how)
        assert _multiset(salted.select(*plain.columns)) == _multiset(plain)


def _ledger_loop(rows):
    balances, out = {}, {}
    for txn_id, acct, kind, amount, sec in sorted(rows, key=lambda r: (r[1], r[4], r[0])):
        bal = balances.get(acct, Decimal("0"))
        k = kind.strip().lower() if kind is not None else None
        ok = amount is not None and amount >= 0 and (k == "deposit" or (k == "withdraw" and bal >= amount))
        if ok:
            bal = bal + amount if k == "deposit" else bal - amount
        balances[acct] = bal
        out[txn_id] = (ok, bal)
    return out


def test_ledger_matches_a_loop_and_never_goes_negative(spark):
    rng = random.Random(3)
    kinds = ["deposit", "withdraw", " Withdraw", "DEPOSIT ", "transfer", None]
    rows = []
    for i in range(1500):
        amount = rng.choice([None, Decimal(rng.randrange(-200, 2000)) / 100])
        rows.append((i + 1, rng.choice([1, 1, 1, 2, 3]), rng.choice(kinds), amount, rng.randrange(0, 50)))
    df = spark.createDataFrame(
        [(t, a, k, m, BASE + dt.timedelta(seconds=s)) for t, a, k, m, s in rows], ACCOUNT_TXN_SCHEMA
    )
    got = {r.txn_id: (r.accepted, r.balance) for r in run_ledger(df, partitions=3).collect()}
    assert got == _ledger_loop(rows)
    assert all(b >= 0 for _, b in got.values())


def test_heavy_hitters_guarantees(spark, tables):
    from telemark.plans import sales

    df = sales.sales(spark, tables)
    n = df.count()
    exact = dict(
        duck(tables).execute(
            "SELECT product_id, count(*) FROM product_sales WHERE product_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.product_id: r.est_sales for r in heavy_hitters(df.repartition(6), "product_id").collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.005 * n


def test_late_events_match_a_loop_over_arrival_order(spark):
    from telemark.plans.activity import late_events
    from telemark.sources.tables import ACTIVITY_EVENT_SCHEMA

    rng = random.Random(21)
    epoch = 1_709_251_200  # 2024-03-01 00:00:00 UTC
    rows = []
    for i in range(1500):
        arrival_s = rng.randrange(0, 6 * 3600)
        delay = rng.choice([0, 5, 60, 0, 2400, 4000, 9000])
        event_s = arrival_s - delay
        arrival_ms = (epoch + arrival_s) * 1000 + rng.choice([0, 0, 500])
        rows.append((arrival_ms, (epoch + event_s) * 1_000_000_000 + i, "d", i, "m", "u", "walk", 1.0, 0.0, 9.8))
    df = spark.createDataFrame(rows, ACTIVITY_EVENT_SCHEMA)
    got = {
        (r.window_start.replace(tzinfo=None), r.events, r.late_events)
        for r in late_events(df, lateness_seconds=1800, arrival_bucket_ms=60_000).collect()
    }
    by_arrival = sorted(rows, key=lambda r: r[0])
    windows: dict = {}
    latest_before = None
    i = 0
    while i < len(by_arrival):
        j = i
        while j < len(by_arrival) and by_arrival[j][0] == by_arrival[i][0]:
            j += 1
        for r in by_arrival[i:j]:
            us = r[1] // 1000
            start = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=(us // 600_000_000) * 600_000_000)
            n, late = windows.get(start, (0, 0))
            is_late = latest_before is not None and us < latest_before - 1_800_000_000
            windows[start] = (n + 1, late + int(is_late))
        top = max(r[1] // 1000 for r in by_arrival[i:j])
        latest_before = top if latest_before is None else max(latest_before, top)
        i = j
    assert got == {(k, n, late) for k, (n, late) in windows.items()}
    assert sum(late for _, _, late in got) > 0
