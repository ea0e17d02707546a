"""JSON files, schema binding, dimension joins and user functions."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemark.functions.udfs import clean_label, clean_label_row, column_udf
from telemark.operators.skew import join_dimension
from telemark.plans import devices, sales
from telemark.sources.json_files import read_json
from telemark.sources.tables import ACTIVITY_EVENT_SCHEMA, DEVICE_READING_SCHEMA, bind_schema
from telemark.streaming.sinks import StreamTarget, read_result, run
from telemark.streaming.sources import stream_files, with_event_time
from tests.oracle import rows_of


def test_device_queries_after_a_json_round_trip(spark, tables, scratch):
    readings = devices.readings(spark, tables)
    readings.write.json(f"{scratch}/readings")
    back = read_json(spark, f"{scratch}/readings", DEVICE_READING_SCHEMA)
    assert Counter(rows_of(back)) == Counter(rows_of(readings))
    hot = back.where((F.col("temp") > 30) & (F.col("humidity") > 70))
    assert Counter(rows_of(hot)) == Counter(rows_of(devices.hot_humid_readings(spark, tables)))


def test_json_reader_keeps_bad_lines_aside(spark, scratch):
    os.makedirs(f"{scratch}/j")
    # Made up for the test: two readings around one deliberately truncated line.
    with open(f"{scratch}/j/part.json", "w") as f:
        f.write('{"device_id": 1, "temp": 20}\n{"device_id": \n{"device_id": 2}\n')
    df = read_json(spark, f"{scratch}/j", DEVICE_READING_SCHEMA, corrupt_col="_corrupt")
    rows = df.select("device_id", "temp", "_corrupt").collect()
    assert sorted((r.device_id, r.temp) for r in rows if r._corrupt is None) == [(1, 20), (2, None)]
    assert [r._corrupt for r in rows if r._corrupt is not None] == ['{"device_id": ']


def test_bind_schema_refuses_missing_and_retyped_columns(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    ok = spark.createDataFrame([("x", 1)], "b string, a long")
    assert bind_schema(ok, schema).columns == ["a", "b"]
    with pytest.raises(ValueError):
        bind_schema(spark.createDataFrame([(1,)], "a long"), schema)
    with pytest.raises(ValueError):
        bind_schema(spark.createDataFrame([(1.5, "x")], "a double, b string"), schema)


def test_json_file_stream(spark, tables, scratch):
    src = f"{scratch}/src"
    events = spark.read.parquet(f"{tables}/activity_events.parquet")
    events.repartition(3).write.json(src)
    stream = with_event_time(stream_files(spark, src, ACTIVITY_EVENT_SCHEMA, fmt="json"))
    target = StreamTarget.under(f"{scratch}/out")
    run(stream, target, "append")
    out = read_result(spark, target, stream)
    assert out.count() == events.count()
    assert out.where(F.col("event_time").isNull()).count() == events.where(F.col("Creation_Time").isNull()).count()


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_dimension_join_both_ways(spark, tables, threshold):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    s = sales.sales(spark, tables).select("order_id", "product_id", "num_pieces_sold")
    p = sales.products(spark, tables).select("product_id", "price")
    joined = join_dimension(s, p, "product_id", how="left")
    plain = s.join(p, on="product_id", how="left")
    try:
        assert Counter(rows_of(joined.select(*plain.columns))) == Counter(rows_of(plain))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_label_cleaning_forms_agree_and_are_idempotent(spark):
    # Made-up labels in the shapes the activity data uses.
    labels = [" walk", "Walk", "WALK", None, "null", "sit ", "\tStairsUp\n", ""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "id int, gt string")
    out = df.select(
        "id",
        clean_label("gt").alias("vec"),
        clean_label_row("gt").alias("row"),
        clean_label(clean_label("gt")).alias("twice"),
    ).collect()
    for r in out:
        assert r.vec == r.row == r.twice
    got = {r.id: r.vec for r in out}
    assert got[0] == got[1] == got[2] == "walk" and got[3] is None and got[4] == "null"
    assert got[6] == "stairsup"


def test_column_udf_with_nulls(spark):
    shout = column_udf(lambda s: None if s is None else s.upper() + "!", "string")
    df = spark.createDataFrame([("a",), (None,)], "s string")
    assert [r[0] for r in df.select(shout("s")).collect()] == ["A!", None]


def test_ingest_writes_records_and_quarantine(spark, tables, scratch):
    from telemark.sources.json_lines import ingest_lines
    from telemark.sources.tables import read_table
    from tests.oracle import duck

    lines = read_table(spark, tables, "reading_lines")
    result = ingest_lines(spark, lines, DEVICE_READING_SCHEMA, f"{scratch}/ingest", view_name="ingest_check")
    total = duck(tables).execute("SELECT count(*) FROM reading_lines").fetchone()[0]
    assert result.valid_lines + result.quarantined_lines == total
    assert result.records.count() == result.valid_lines
    assert spark.sql("SELECT count(*) FROM ingest_check").first()[0] == result.valid_lines
    bad = {r.line_id: r.line for r in result.quarantine.collect()}
    assert len(bad) == result.quarantined_lines
    assert all(line is not None and r is not None for r, line in bad.items())
    assert set(bad).isdisjoint({r.line_id for r in result.records.select("line_id").collect()})


# Made-up device JSON lines, one per rule of the strict reading schema.
JSON_CASES = [
    ('{"device_id": 1, "temp": 20, "cn": "Peru"}', True),
    ('  {"device_id": 2}\t', True),
    ("{}", True),
    ('{"device_id": null, "cca3": null}', True),
    ('{"cn": "Z\\u00fcrich", "extra": [1, 2], "Device_ID": "x"}', True),
    ('{"latitude": 12, "longitude": -3.25e1}', True),
    ('{"device_id": 9223372036854775807}', True),
    ('{"temp": "21"}', False),
    ('{"temp": ""}', False),
    ('{"temp": 21.5}', False),
    ('{"temp": 17.0}', False),
    ('{"device_id": 9223372036854775808}', False),
    ('{"cca3": 7}', False),
    ('{"latitude": "12.5"}', False),
    ('{"temp": true}', False),
    ('{"scale": {"unit": "C"}}', False),
    ('{"device_id": 3', False),
    ('{"device_id": 3} trailing', False),
    ("", False),
    ("   ", False),
    ("null", False),
    ("[]", False),
    ('[{"device_id": 4}]', False),
    ('{"device_id":3} {"device_id":4}', False),
    ('{"device_id":3} x}', False),
    ('{"device_id":3}}', False),
    ('{"a":3}],[{"b":1}', False),
]


def test_json_line_rules(spark):
    from telemark.sources.json_lines import parse_lines

    lines = spark.createDataFrame(
        [(i, "made-up.json", text) for i, (text, _) in enumerate(JSON_CASES)],
        "line_id long, source_file string, line string",
    )
    got = {r.line_id: r for r in parse_lines(lines, DEVICE_READING_SCHEMA).collect()}
    for i, (text, valid) in enumerate(JSON_CASES):
        assert got[i].valid == valid, text
    assert (got[0].device_id, got[0].temp, got[0].cn) == (1, 20, "Peru")
    assert got[1].device_id == 2
    assert got[4].cn == "Zürich" and got[4].device_id is None
    assert (got[5].latitude, got[5].longitude) == (12.0, -32.5)
    assert got[6].device_id == 9223372036854775807
    assert all(got[i].device_id is None and got[i].temp is None for i, (_, v) in enumerate(JSON_CASES) if not v)


def test_schema_inference_rules(spark):
    from telemark.sources.json_lines import infer_line_schema

    lines = spark.createDataFrame([(text,) for text, _ in JSON_CASES], "line string")
    got = {r.field: r.type for r in infer_line_schema(lines).collect()}
    assert got == {
        "device_id": "double",
        "temp": "string",
        "cn": "string",
        "cca3": "bigint",
        "extra": "string",
        "Device_ID": "string",
        "latitude": "string",
        "longitude": "double",
        "scale": "string",
    }
