"""Queries whose exact rows are open, checked against their stated bounds."""

from __future__ import annotations

import math
from collections import Counter

from telemark.plans import activity, batches, devices, sales, streams
from tests.oracle import duck, rows_of


def test_take_ten_is_a_sub_multiset(spark, tables):
    got = Counter(rows_of(devices.readings_take_ten(spark, tables)))
    assert sum(got.values()) == 10
    table = Counter(rows_of(devices.readings(spark, tables)))
    assert all(table[r] >= c for r, c in got.items())
    high = Counter(rows_of(devices.high_co2_take_ten(spark, tables)))
    want = Counter(
        duck(tables).execute(
            "SELECT device_name, cca3, c02_level FROM device_readings WHERE c02_level > 1300"
        ).fetchall()
    )
    assert sum(high.values()) == 10 and all(want[r] >= c for r, c in high.items())


def test_distinct_estimates_within_ten_percent(spark, tables):
    est = {r.cca3: r.device_estimate for r in devices.country_distinct_devices_approx(spark, tables).collect()}
    exact = dict(
        duck(tables).execute(
            "SELECT cca3, count(DISTINCT device_id) FROM device_readings GROUP BY cca3"
        ).fetchall()
    )
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert (est[k] == 0) if n == 0 else abs(est[k] - n) <= 0.1 * n


def test_quantiles_within_rank_tolerance(spark, tables):
    got = {r.cca3: (r.p50, r.p90) for r in devices.country_temp_quantiles_approx(spark, tables).collect()}
    temps: dict = {}
    for cca3, temp in duck(tables).execute(
        "SELECT cca3, temp FROM device_readings WHERE temp IS NOT NULL"
    ).fetchall():
        temps.setdefault(cca3, []).append(temp)
    assert set(got) == set(temps)
    for k, values in temps.items():
        values.sort()
        n = len(values)
        tol = max(1, 0.01 * n)
        for q, v in zip((0.5, 0.9), got[k]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_salted_hot_product_join(spark, tables):
    df = sales.sales_join_salted_hot_product(spark, tables)
    rows = rows_of(df)
    plain = duck(tables).execute(
        "SELECT s.order_id, s.product_id, s.num_pieces_sold, p.price FROM product_sales s "
        "JOIN products p ON s.product_id = p.product_id"
    ).fetchall()
    assert Counter(r[:4] for r in rows) == Counter(tuple(r) for r in plain)
    labels = {r[4] for r in rows if r[1] == "0"}
    assert labels == {f"0_{k}" for k in range(5)}
    assert all(r[4] == r[1] for r in rows if r[1] != "0")


def test_random_arrays_query(spark, tables):
    first = {r.batch_id: (r.sample_size, r.values) for r in batches.batch_random_arrays(spark, tables).collect()}
    again = {r.batch_id: r.values for r in batches.batch_random_arrays(spark, tables).collect()}
    for bid, (n, values) in first.items():
        assert values == again[bid]
        if n is None:
            assert values is None
        else:
            assert len(values) == n and all(0 <= v < n for v in values)


def test_classifier_beats_the_majority_label(spark, tables):
    predicted = activity.activity_classifier(spark, tables)
    con = duck(tables)
    total = con.execute(
        "SELECT count(*) FROM activity_events WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL"
    ).fetchone()[0]
    assert predicted.count() == total
    held = con.execute(
        "SELECT \"User\", Creation_Time, \"Index\", lower(trim(gt)) FROM activity_events "
        "WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND \"Index\" % 5 = 0 "
        "AND lower(trim(gt)) IN ('sit', 'stand', 'walk', 'bike', 'stairsup', 'stairsdown')"
    ).fetchall()
    truth = {(u, c, i): g for u, c, i, g in held}
    preds = {(r.User, r.Creation_Time, r.Index): r.predicted for r in predicted.collect()}
    hits = sum(1 for k, g in truth.items() if preds.get(k) == g)
    majority = Counter(truth.values()).most_common(1)[0][1]
    assert hits / len(truth) >= majority / len(truth) + 0.10


def test_dedup_keeps_one_row_per_user_and_time(spark, tables):
    rows = rows_of(streams.activity_dedup(spark, tables))
    keys = Counter((r[0], r[1]) for r in rows)
    assert max(keys.values()) == 1
    want = duck(tables).execute(
        "SELECT count(*) FROM (SELECT DISTINCT \"User\", Creation_Time // 1000 FROM activity_events "
        "WHERE Creation_Time IS NOT NULL)"
    ).fetchone()[0]
    assert len(rows) == want


def test_window_distinct_users_within_ten_percent(spark, tables):
    got = {r.window_start: r.users_estimate for r in streams.window_distinct_users_approx(spark, tables).collect()}
    exact = dict(
        duck(tables).execute(
            "SELECT make_timestamp((epoch_us(make_timestamp(Creation_Time // 1000)) // 600000000) * 600000000), "
            "count(DISTINCT \"User\") FROM activity_events WHERE Creation_Time IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.1 * n for k, n in exact.items())


def test_skewed_join_report(spark, tables):
    row = sales.skewed_join_report(spark, tables).collect()[0]
    con = duck(tables)
    plain = con.execute(
        "SELECT max(c) FROM (SELECT count(*) AS c FROM product_sales WHERE product_id IS NOT NULL GROUP BY product_id)"
    ).fetchone()[0]
    pairs = con.execute(
        "SELECT count(*) FROM product_sales s JOIN products p ON s.product_id = p.product_id"
    ).fetchone()[0]
    assert row.largest_group_plain == plain and row.matched_pairs == pairs
    assert row.hot_keys == 100 and row.salts == 100
    assert row.largest_group_salted * 10 < row.largest_group_plain
