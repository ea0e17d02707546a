"""Physical plans: pushdown, pruning, top-k, salting keys and where Python runs."""

from __future__ import annotations

import contextlib
import io

import pytest

from telemark.plans import devices, profiles, sales
from tests.oracle import rows_of


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_equality_lookup_reaches_the_scan(spark, tables):
    text = plan(profiles.profile_name_lookup(spark, tables))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,Marento)]" in text
    assert "EvalPython" not in text


def test_udf_lookup_is_not_pushed_but_agrees(spark, tables):
    udf_df = profiles.profile_name_lookup_udf(spark, tables)
    text = plan(udf_df)
    assert "EqualTo(name" not in text
    assert "ArrowEvalPython" in text
    native = profiles.profile_name_lookup(spark, tables)
    assert sorted(rows_of(udf_df)) == sorted(rows_of(native))


def test_projection_reads_only_its_columns(spark, tables):
    text = plan(devices.hot_reading_projection(spark, tables))
    assert "ReadSchema: struct<device_id:bigint,device_name:string,cca3:string,temp:bigint>" in text
    assert "GreaterThan(temp,25)" in text


@pytest.mark.parametrize(
    "query",
    [
        devices.hot_humid_readings,
        devices.charged_devices_by_co2,
        devices.country_hot_averages,
        devices.country_device_top100,
        devices.chatty_devices_top100,
        sales.product_revenue_totals,
        sales.hot_products_top100,
    ],
)
def test_native_queries_stay_in_the_jvm(spark, tables, query):
    df = query(spark, tables)
    df.collect()
    text = plan(df)
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "[codegen id" in text


@pytest.mark.parametrize("query", [devices.chatty_devices_top100, sales.hot_products_top100])
def test_top_k_avoids_a_full_sort(spark, tables, query):
    assert "TakeOrderedAndProject" in plan(query(spark, tables))


def test_fahrenheit_runs_vectorized(spark, tables):
    text = plan(devices.reading_temp_fahrenheit(spark, tables))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_salted_join_uses_the_salt_as_a_join_key(spark, tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run = sales.salted_avg_revenue(sales.sales(spark, tables), sales.products(spark, tables))
        text = plan(run.result)
        assert "SortMergeJoin" in text
        assert "salt" in text.split("SortMergeJoin")[1].split("\n")[0] or "salt#" in text
        assert run.largest_join_group() < 1000
        assert rows_of(run.result) == rows_of(sales.skewed_avg_revenue(spark, tables))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_revenue_totals_aggregate_before_the_join(spark, tables):
    text = plan(sales.product_revenue_totals(spark, tables))
    physical = text.split("\n\n")[0]
    join_at = physical.find("Join")
    assert join_at > 0
    assert "HashAggregate" in physical[join_at:]
