"""JSON files bound to a record by what their values allow, and read as a stream with a restart."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import types as T

from telemark.plans import ingest
from telemark.plans.streams import label_counts
from telemark.sources.json_files import load_json_records
from telemark.streaming.sources import stream_files

RECORD = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("lat", T.DoubleType())])


def write(folder: str, name: str, rows: list) -> None:
    with open(f"{folder}/{name}.json", "w", encoding="utf-8") as file:
        file.writelines(json.dumps(row) + "\n" for row in rows)


@pytest.mark.parametrize(
    "rows",
    [
        [{"id": 1, "name": " Ä ", "lat": 2}, {"id": None, "name": None, "lat": None}],
        [{"id": None, "name": None, "lat": None}],
        [{"id": 2**62, "name": "5", "lat": 0.1, "more": [1]}],
        [],
    ],
)
def test_fitting_files_load_as_they_are(spark, scratch, rows):
    write(scratch, "a", rows)
    found = load_json_records(spark, scratch, RECORD)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in RECORD]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((r["id"], r["name"], None if r["lat"] is None else float(r["lat"]))) for r in rows)


@pytest.mark.parametrize(
    "row,field",
    [
        ({"id": "x", "name": "a", "lat": 1.5}, "id"),
        ({"id": 1.5, "name": "a", "lat": 1.5}, "id"),
        ({"id": 2**70, "name": "a", "lat": 1.5}, "id"),
        ({"id": 1, "name": "a", "lat": "north"}, "lat"),
        ({"id": 1, "name": "a", "lat": 2**60 + 1}, "lat"),
        ({"id": 1, "name": 7, "lat": 1.5}, "name"),
        ({"id": 1, "Name": "a", "lat": 1.5}, "name"),
        ({"id": 1, "name": "a"}, "lat"),
    ],
)
def test_files_that_do_not_fit_are_refused_by_field(spark, scratch, row, field):
    write(scratch, "a", [row, {k: None for k in row}])
    with pytest.raises(ValueError, match=field):
        load_json_records(spark, scratch, RECORD)


def test_label_counts_go_on_after_a_stop(spark, scratch):
    labels = ["walk", "Walk", " sit", "null", None, "walk"]
    os.mkdir(f"{scratch}/events")
    for i in range(23):
        write(f"{scratch}/events", f"part-{i:02}", [{"gt": labels[(i + k) % 6], "x": i} for k in range(5)])
    first = {r.gt: r.events for r in label_counts(spark, f"{scratch}/events", f"{scratch}/run").collect()}
    assert sum(first.values()) == 115
    same = {r.gt: r.events for r in label_counts(spark, f"{scratch}/events", f"{scratch}/run").collect()}
    assert same == first
    write(f"{scratch}/events", "later", [{"gt": "walk", "x": 1}, {"gt": None, "x": 2}])
    now = {r.gt: r.events for r in label_counts(spark, f"{scratch}/events", f"{scratch}/run").collect()}
    assert now == first | {"walk": first["walk"] + 1, None: first[None] + 1}
    assert set(first) == set(labels)


def test_newest_readings_do_not_depend_on_batches_or_restarts(spark, tables, scratch):
    lines = ingest.reading_lines(spark, tables)
    want = sorted(map(str, ingest.device_latest_readings(spark, tables).collect()))
    parts = lines.select("line_id", "line").repartition(6).cache()
    schema = parts.schema
    for keep in (range(0, 2), range(2, 6)):
        for i in keep:
            parts.where(f"line_id % 6 = {(i * 5) % 6}").coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        stream = stream_files(spark, f"{scratch}/lines", schema, max_files_per_trigger=1)
        found = ingest.latest_readings(stream, f"{scratch}/run")
    assert sorted(map(str, found.collect())) == want
    quarantined = ingest.quarantined_lines(spark, f"{scratch}/run")
    valid = ingest.device_json_ingest(spark, tables).count()
    assert quarantined.count() == lines.count() - valid and quarantined.select("line_id").distinct().count() == quarantined.count()
