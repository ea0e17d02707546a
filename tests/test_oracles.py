"""Each query with a fixed answer against its DuckDB statement at the small scale."""

from __future__ import annotations

import pytest

from telemark.plans import accounts, activity, batches, devices, profiles, sales
from tests.oracle import assert_same

CASES = [
    (devices.device_reading_count, devices.DEVICE_READING_COUNT_SQL),
    (devices.hot_humid_readings, devices.HOT_HUMID_READINGS_SQL),
    (devices.hot_reading_projection, devices.HOT_READING_PROJECTION_SQL),
    (devices.charged_devices_by_co2, devices.CHARGED_DEVICES_BY_CO2_SQL),
    (devices.country_hot_averages, devices.COUNTRY_HOT_AVERAGES_SQL),
    (devices.country_device_top100, devices.COUNTRY_DEVICE_TOP_HUNDRED_SQL),
    (devices.high_co2_readings, devices.HIGH_CO2_READINGS_SQL),
    (devices.chatty_devices_top100, devices.CHATTY_DEVICES_TOP_HUNDRED_SQL),
    (devices.reading_temp_fahrenheit, devices.READING_TEMP_FAHRENHEIT_SQL),
    (devices.country_co2_hourly, devices.COUNTRY_CO2_HOURLY_SQL),
    (devices.device_battery_drain, devices.DEVICE_BATTERY_DRAIN_SQL),
    (devices.device_silent_gaps, devices.DEVICE_SILENT_GAPS_SQL),
    (sales.skewed_avg_revenue, sales.SKEWED_AVG_REVENUE_SQL),
    (sales.hot_products_top100, sales.HOT_PRODUCTS_TOP_HUNDRED_SQL),
    (sales.product_sale_counts, sales.PRODUCT_SALE_COUNTS_SQL),
    (sales.sales_with_price, sales.SALES_WITH_PRICE_SQL),
    (sales.product_revenue_totals, sales.PRODUCT_REVENUE_TOTALS_SQL),
    (profiles.profile_languages, profiles.PROFILE_LANGUAGES_SQL),
    (profiles.profile_languages_outer, profiles.PROFILE_LANGUAGES_OUTER_SQL),
    (profiles.profile_properties, profiles.PROFILE_PROPERTIES_SQL),
    (profiles.profile_properties_outer, profiles.PROFILE_PROPERTIES_OUTER_SQL),
    (profiles.profile_name_lookup, profiles.PROFILE_NAME_LOOKUP_SQL),
    (batches.batch_swap_adjacent, batches.BATCH_SWAP_ADJACENT_SQL),
    (batches.batch_positives_first, batches.BATCH_POSITIVES_FIRST_SQL),
    (batches.batch_level_mean, batches.BATCH_LEVEL_MEAN_SQL),
    (batches.batch_dedup_deltas, batches.BATCH_DEDUP_DELTAS_SQL),
    (batches.batch_keep_first_negative, batches.BATCH_KEEP_FIRST_NEGATIVE_SQL),
    (accounts.account_txn_counter, accounts.ACCOUNT_TXN_COUNTER_SQL),
    (accounts.account_txn_counter_capped, accounts.ACCOUNT_TXN_COUNTER_CAPPED_SQL),
    (accounts.account_ledger, accounts.ACCOUNT_LEDGER_SQL),
    (accounts.account_final_balances, accounts.ACCOUNT_FINAL_BALANCES_SQL),
    (accounts.account_daily_statement, accounts.ACCOUNT_DAILY_STATEMENT_SQL),
    (activity.user_activity_runs, activity.USER_ACTIVITY_RUNS_SQL),
    (activity.user_activity_durations, activity.USER_ACTIVITY_DURATIONS_SQL),
    (activity.user_sessions_all, activity.USER_SESSIONS_ALL_SQL),
    (activity.window_late_events, activity.WINDOW_LATE_EVENTS_SQL),
    (activity.activity_label_normalized, activity.ACTIVITY_LABEL_NORMALIZED_SQL),
]

ORDERED = {"charged_devices_by_co2", "high_co2_readings", "country_device_top100"}


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, tables, query, sql):
    assert_same(query(spark, tables), tables, sql, rel=1e-9)


@pytest.mark.parametrize(
    "query,column",
    [
        (devices.charged_devices_by_co2, "c02_level"),
        (devices.high_co2_readings, "c02_level"),
    ],
)
def test_sort_order(spark, tables, query, column):
    values = [r[column] for r in query(spark, tables).collect()]
    if query is devices.charged_devices_by_co2:
        nulls = [v for v in values if v is None]
        assert values[: len(nulls)] == nulls
        rest = values[len(nulls):]
        assert rest == sorted(rest)
    else:
        assert values == sorted(values, reverse=True)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_tables, query, sql):
    assert_same(query(spark, odd_tables), odd_tables, sql, rel=1e-9)


def test_json_ingest_and_schema(spark, tables, odd_tables):
    from telemark.plans import ingest

    for folder in (tables, odd_tables):
        assert_same(ingest.device_json_ingest(spark, folder), folder, ingest.DEVICE_JSON_INGEST_SQL)
        assert_same(ingest.device_json_schema(spark, folder), folder, ingest.DEVICE_JSON_SCHEMA_SQL)
