"""Reports, loads and searches against DuckDB or plain Python, odd rows included."""

from __future__ import annotations

import math
import random
from datetime import date
from decimal import Decimal

import pytest

from telemark.operators.asof import latest_before
from telemark.operators.nearest import nearest_neighbours
from telemark.plans import activity, ingest, profiles, readings, sales, sales_reports
from telemark.sources.tables import PRODUCT_SALE_SCHEMA, PRODUCT_SCHEMA, read_table
from tests.oracle import assert_same

CASES = [
    (readings.device_co2_rolling_alerts, readings.DEVICE_CO2_ROLLING_ALERTS_SQL),
    (readings.device_readings_profile, readings.DEVICE_READINGS_PROFILE_SQL),
    (sales_reports.sales_daily_report, sales_reports.SALES_DAILY_REPORT_SQL),
    (sales_reports.product_sales_daily_top, sales_reports.PRODUCT_SALES_DAILY_TOP_SQL),
    (sales_reports.product_best_worst_sellers, sales_reports.PRODUCT_BEST_WORST_SELLERS_SQL),
    (sales_reports.sales_clean_load, sales_reports.SALES_CLEAN_LOAD_SQL),
    (profiles.language_pairs, profiles.LANGUAGE_PAIRS_SQL),
    (activity.activity_window_features, activity.ACTIVITY_WINDOW_FEATURES_SQL),
    (ingest.device_latest_readings, ingest.DEVICE_LATEST_READINGS_SQL),
    (ingest.incoming_reading_changes, ingest.INCOMING_READING_CHANGES_SQL),
    (readings.device_registry, readings.DEVICE_REGISTRY_SQL),
    (readings.device_reading_outliers, readings.DEVICE_READING_OUTLIERS_SQL),
    (sales_reports.product_abc_classes, sales_reports.PRODUCT_ABC_CLASSES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, tables, odd_tables, query, sql):
    for folder in (tables, odd_tables):
        assert_same(query(spark, folder), folder, sql, rel=1e-6)


def test_rolling_mean_leaves_out_a_reading_a_whole_range_older(spark):
    rows = [(1, 0, 10), (1, 100, 20), (1, 100, 40), (1, 99, 0), (2, -1, 7), (2, -150, 1), (None, 0, 5), (1, None, 5), (1, 5, None)]
    got = readings.rolling_means(spark.createDataFrame(rows, "device_id long, timestamp long, v long"), "v", 100).collect()
    want = [(1, 0, 10.0, 1), (1, 99, 5.0, 2), (1, 100, 20.0, 3), (2, -150, 1.0, 1), (2, -1, 7.0, 1)]
    assert sorted(map(tuple, got)) == want


def plain_km(a: tuple, b: tuple) -> float:
    """Distance by the haversine formula."""
    (x, y), (u, v) = (map(math.radians, p[1:]) for p in (a, b))
    h = math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_neighbours_match_all_pairs(spark):
    rng = random.Random(8)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(52 + rng.gauss(0, 0.01), 13 + rng.gauss(0, 0.01)) for _ in range(60)]
    places += [(10.0, 20.0)] * 30 + [(10.000001, 20.0)] * 2 + [(0.0, 179.9999), (0.0, -179.9999), (89.999, 0.0), (89.999, 180.0), (-90.0, 5.0), (-90.0, 90.0)]
    ids = rng.sample(range(1000), len(places))
    rows = [(i, *p) for i, p in zip(ids, places)]
    got = {r.device_id: r for r in nearest_neighbours(spark.createDataFrame(rows, "device_id long, latitude double, longitude double")).collect()}
    assert len(got) == len(rows)
    for row in rows:
        others = {other[0]: plain_km(row, other) for other in rows if other[0] != row[0]}
        nearest = min(others.values())
        assert got[row[0]].distance_km == pytest.approx(nearest, abs=1e-3)
        assert got[row[0]].neighbour_id == min(i for i, km in others.items() if km <= nearest + 1e-3)


@pytest.mark.parametrize("rows,want", [([], 0), ([(1, 0.0, 0.0)], 0), ([(1, 0.0, 0.0), (2, 0.0, 180.0)], 2)])
def test_nearest_neighbours_of_few_devices(spark, rows, want):
    assert nearest_neighbours(spark.createDataFrame(rows, "device_id long, latitude double, longitude double")).count() == want


def test_a_device_lies_where_most_of_its_readings_do(spark, tables):
    got = {r.device_id: (r.latitude, r.longitude) for r in readings.device_positions(read_table(spark, tables, "device_readings")).collect()}
    counts: dict = {}
    for r in read_table(spark, tables, "device_readings").collect():
        if None not in (r.device_id, r.latitude, r.longitude):
            own = counts.setdefault(r.device_id, {})
            own[r.latitude, r.longitude] = own.get((r.latitude, r.longitude), 0) + 1
    assert got == {i: min(own, key=lambda p: (-own[p], p)) for i, own in counts.items()}
    assert readings.device_nearest_neighbour(spark, tables).count() == len(got)


def test_a_second_sales_load_adds_only_new_orders(spark, tables, scratch):
    rows, catalogue = sales.sales(spark, tables), sales.products(spark, tables)
    half = sales_reports.load_sales(rows.where("order_id % 2 = 0"), catalogue, scratch)
    assert half.loaded > 0 and half.quarantined > 0
    whole = sales_reports.load_sales(rows, catalogue, scratch)
    again = sales_reports.load_sales(rows.unionAll(rows), catalogue, scratch)
    assert (again.loaded, again.quarantined) == (0, 0) and whole.loaded > 0
    assert again.orders.count() + again.quarantine.count() == rows.select("order_id").distinct().count()
    assert again.orders.join(again.quarantine, "order_id").count() == 0
    assert again.quarantine.where("reason is null").count() == 0


def test_a_product_named_like_a_salted_label_keeps_its_own_price(spark):
    day = date(2024, 3, 1)
    sold = spark.createDataFrame([(i, "0", "s", day, 1, None) for i in range(10)] + [(10, "0_1", "s", day, 1, None)], PRODUCT_SALE_SCHEMA)
    listed = spark.createDataFrame([("0", "a", Decimal(1)), ("0_1", "b", Decimal(2))], PRODUCT_SCHEMA)
    found = sales.salted_hot_product_join(sold, listed).collect()
    assert sorted((r.order_id, r.price) for r in found) == [(i, 1) for i in range(10)] + [(10, 2)]


def test_the_newest_earlier_record_may_lie_several_buckets_back(spark):
    rng = random.Random(3)
    maybe = lambda x: None if rng.random() < 0.1 else x
    history = [(maybe(rng.randrange(3)), maybe(rng.randrange(-60, 60)), maybe(rng.randrange(9))) for _ in range(40)]
    asked = [(i, maybe(rng.randrange(4)), maybe(rng.randrange(-80, 80))) for i in range(200)]
    schema = "k long, t long, v long"
    got = latest_before(spark.createDataFrame(asked, "record long, k long, t long"), spark.createDataFrame(history * 2, schema), "k", "t", "v", 7)
    assert got.columns == ["record", "k", "t", "previous"]
    want = {}
    for i, k, t in asked:
        earlier = [(u, v) for j, u, v in history if None not in (j, k, t, u, v) and j == k and u < t]
        want[i] = max(earlier, default=None)
    assert {r.record: r.previous and tuple(r.previous) for r in got.collect()} == want


def test_classes_follow_the_share_before_a_product(spark):
    rows = [("a", Decimal(80)), ("b", Decimal(15)), ("d", Decimal("2.5")), ("c", Decimal("2.5")), ("e", Decimal(0)), ("f", Decimal(-9)), ("g", None)]
    got = sales_reports.abc_classes(spark.createDataFrame(rows, "product_id string, revenue decimal(38,2)")).orderBy("rank").collect()
    assert [(r.product_id, r["rank"], r["class"]) for r in got] == [("a", 1, "A"), ("b", 2, "B"), ("c", 3, "C"), ("d", 4, "C")]
    assert [r.cumulative_share for r in got] == [0.8, 0.95, 0.975, 1.0]
    assert sales_reports.abc_classes(spark.createDataFrame([], "product_id string, revenue decimal(38,2)")).count() == 0


def test_one_reading_is_no_outlier_and_a_steady_device_has_many(spark):
    rows = [(1, 0, 50), (2, 0, 5), (2, 1, 5), (2, None, 6), (2, 3, None), (None, 0, 99), *((3, i, i) for i in range(9)), (3, 9, 100)]
    found = readings.reading_outliers(spark.createDataFrame(rows, "device_id long, timestamp long, temp long"), ["temp"])
    assert sorted(tuple(r) for r in found.collect()) == [(2, None, "temp", 6, 5.0, 0.0), (3, 9, "temp", 100, 4.5, 2.5)]
