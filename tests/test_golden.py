"""Small built inputs with known answers: explode, arrays, ledger, counters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from telemark.functions import arrays
from telemark.operators.ledger import final_balances, run_ledger
from telemark.plans.accounts import capped_counter, txn_counter
from telemark.plans.profiles import language_rows, property_rows
from telemark.sources.tables import ACCOUNT_TXN_SCHEMA, PROFILE_SCHEMA


@pytest.fixture()
def nested(spark):
    rows = [
        (11, "repeated elements, no map", ["fr", "fr", "nl"], None),
        (12, "only nulls", [None, None], {"unit": None}),
        (13, "no list beside a filled map", None, {"a": "1", "b": "", "c": "é"}),
        (14, "one empty text", [""], {}),
        (15, None, [], {"z": "z"}),
    ]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def test_explode_counts(nested):
    assert language_rows(nested).count() == 6
    assert language_rows(nested, outer=True).count() == 8
    assert property_rows(nested).count() == 5
    assert property_rows(nested, outer=True).count() == 7


def test_explode_keeps_positions_and_nulls(nested):
    got = {(r.profile_id, r.pos, r.language) for r in language_rows(nested, outer=True).collect()}
    assert {(11, 0, "fr"), (11, 1, "fr"), (12, 1, None), (14, 0, "")} <= got
    assert (13, None, None) in got and (15, None, None) in got
    props = {(r.profile_id, r.prop_key, r.prop_value) for r in property_rows(nested).collect()}
    assert {(12, "unit", None), (13, "b", ""), (13, "c", "é")} <= props


ARRAY_CASES = [
    ([1, 2, 3, 4, 5], [2, 1, 4, 3, 5], [1, 2, 3, 4, 5], 3.0, [1, 2, 3, 4, 5], [1, 2, 3, 4, 5]),
    ([3, -1, 0, 3, -4, 2], [-1, 3, 3, 0, 2, -4], [3, 3, 2, -1, 0, -4], 0.5, [3, -1, 0, -4, 2], [3, -1, 0, 3, 2]),
    ([2, None, -1, None, -2], [None, 2, None, -1, -2], [2, None, -1, None, -2], None, [2, None, -1, -2], [2, None, -1, None]),
    ([], [], [], None, [], []),
    (None, None, None, None, None, None),
]


def test_array_transforms(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(ARRAY_CASES)], "id int, a array<int>")
    df = df.withColumn("a_d", F.col("a").cast("array<double>")).withColumn(
        "neg", arrays.first_negative_position("a")
    )
    out = {
        r.id: r
        for r in df.select(
            "id",
            arrays.swap_adjacent("a").alias("swap"),
            arrays.positives_first("a").alias("pos"),
            arrays.mean_of("a_d").alias("mean"),
            arrays.dedup_keep_first("a").alias("dedup"),
            arrays.keep_first_negative("a", "neg").alias("keep"),
        ).collect()
    }
    for i, (_, swap, pos, mean, dedup, keep) in enumerate(ARRAY_CASES):
        r = out[i]
        assert r.swap == swap and r.pos == pos and r.dedup == dedup and r.keep == keep
        assert r.mean == mean


def test_random_arrays_shape_and_reproducibility(spark):
    df = spark.createDataFrame([(1, 5), (2, 0), (3, None), (4, 1), (5, 30)], "batch_id long, sample_size int")
    first = {r.batch_id: r.v for r in df.select("batch_id", arrays.random_ints("sample_size", 7, "batch_id").alias("v")).collect()}
    again = {r.batch_id: r.v for r in df.select("batch_id", arrays.random_ints("sample_size", 7, "batch_id").alias("v")).collect()}
    other = {r.batch_id: r.v for r in df.select("batch_id", arrays.random_ints("sample_size", 8, "batch_id").alias("v")).collect()}
    assert first == again
    assert first[2] == [] and first[3] is None and first[4] == [0]
    assert len(first[5]) == 30 and all(0 <= v < 30 for v in first[5])
    assert first[5] != other[5]


def _txns(spark, rows):
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    data = [
        (i + 1, acct, kind, None if amt is None else Decimal(amt), base + dt.timedelta(seconds=sec))
        for i, (acct, kind, amt, sec) in enumerate(rows)
    ]
    return spark.createDataFrame(data, ACCOUNT_TXN_SCHEMA)


def test_ledger_golden_cases(spark):
    txns = _txns(
        spark,
        [
            (1, "deposit", "10.50", 0),
            (2, "deposit", "10.30", 0),
            (2, "withdraw", "9.90", 1),
            (3, "deposit", "5", 0),
            (3, " Withdraw ", "8", 1),
            (3, "DEPOSIT", "4", 2),
            (3, "withdraw", "9", 3),
            (4, "transfer", "3", 0),
            (4, "deposit", None, 1),
            (4, "deposit", "-2", 2),
            (4, None, "1", 3),
        ],
    )
    ledger = {r.txn_id: (r.accepted, r.balance) for r in run_ledger(txns).collect()}
    assert ledger[1] == (True, Decimal("10.50"))
    assert ledger[3] == (True, Decimal("0.40"))
    assert [ledger[i][0] for i in (4, 5, 6, 7)] == [True, False, True, True]
    assert ledger[7][1] == Decimal("0.00")
    assert all(not ledger[i][0] and ledger[i][1] == 0 for i in (8, 9, 10, 11))
    finals = {r.account_id: (r.balance, r.accepted, r.refused) for r in final_balances(run_ledger(txns)).collect()}
    assert finals[3] == (Decimal("0.00"), 3, 1)
    assert finals[4] == (Decimal("0.00"), 0, 4)


def test_ledger_balance_beyond_64_bits(spark):
    most = Decimal("9999999999999999.99")
    rows = [(i, 1, "deposit", most, dt.datetime(2024, 3, 1)) for i in range(12)]
    txns = spark.createDataFrame(rows, "txn_id long, account_id long, kind string, amount decimal(18,2), booked_at timestamp")
    assert {r.txn_id: r.balance for r in run_ledger(txns).collect()}[11] == 12 * most


def test_ledger_orders_by_time_then_id(spark):
    # Same instant: txn 1 (withdraw) precedes txn 2 (deposit) by id, so it is refused.
    txns = _txns(spark, [(9, "withdraw", "1", 5), (9, "deposit", "1", 5), (9, "deposit", "2", 0)])
    ledger = {r.txn_id: (r.accepted, r.balance) for r in run_ledger(txns).collect()}
    assert ledger[3] == (True, Decimal("2.00"))
    assert ledger[1] == (True, Decimal("1.00"))
    assert ledger[2] == (True, Decimal("2.00"))


def test_counters(spark):
    txns = _txns(spark, [(1, "deposit", "1", s) for s in (5, 1, 3, 3)] + [(2, "deposit", "1", 0)])
    n = {r.txn_id: r.n for r in txn_counter(txns).collect()}
    assert n == {2: 1, 3: 2, 4: 3, 1: 4, 5: 1}
    capped = {r.txn_id: (r.value, r.refused) for r in capped_counter(txn_counter(txns), cap=2).collect()}
    assert capped[1] == (2, True) and capped[4] == (2, True) and capped[3] == (2, False)


def test_five_copies_of_a_hot_sale_use_all_five_labels(spark):
    from telemark.plans.sales import salted_hot_product_join

    sale = (7, "0", "s", dt.date(2024, 3, 1), 2, "bill")
    rows = [sale] * 5 + [(8, "1", "s", dt.date(2024, 3, 1), 1, None), (9, None, "s", dt.date(2024, 3, 2), 1, None)]
    sales_df = spark.createDataFrame(
        rows, "order_id long, product_id string, seller_id string, sale_date date, num_pieces_sold long, bill_raw_text string"
    )
    products_df = spark.createDataFrame(
        [("0", "Hot", Decimal("2.50")), ("1", "Cold", Decimal("1.00"))],
        "product_id string, product_name string, price decimal(12,2)",
    )
    out = salted_hot_product_join(sales_df, products_df).collect()
    assert sorted(r.product_id_salted for r in out if r.product_id == "0") == [f"0_{k}" for k in range(5)]
    assert [(r.order_id, r.product_id_salted) for r in out if r.product_id == "1"] == [(8, "1")]
    assert len(out) == 6


def test_runs_compare_labels_exactly(spark):
    from telemark.plans.activity import activity_runs
    from telemark.sources.tables import ACTIVITY_EVENT_SCHEMA

    # Made-up events of one user, one second apart, with tricky labels.
    labels = [None, None, "null", "null", "Walk", " walk", "walk", None]
    base_ns = 1_704_067_200 * 1_000_000_000
    rows = [
        (1_704_067_200_000 + i * 1000, base_ns + i * 1_000_000_000, "d", i, "m", "u", g, 0.0, 0.0, 9.8)
        for i, g in enumerate(labels)
    ]
    rows.append((1_704_067_300_000, None, "d", 99, "m", "u", "walk", 0.0, 0.0, 9.8))
    runs = activity_runs(spark.createDataFrame(rows, ACTIVITY_EVENT_SCHEMA)).orderBy("run_no").collect()
    assert [(r.run_no, r.activity, r.events) for r in runs] == [
        (1, None, 2),
        (2, "null", 2),
        (3, "Walk", 1),
        (4, " walk", 1),
        (5, "walk", 1),
        (6, None, 1),
    ]
