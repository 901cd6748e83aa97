"""Feed sources: queue messages, landed files, stop pages and delimited dumps."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from builders import readings

from transitflow.sources import landed_files as lf
from transitflow.sources import stop_pages as sp
from transitflow.sources.delimited import parse_track_lines
from transitflow.storage import open_location

T0 = dt.datetime(2026, 9, 6, 8, 0, 0)


def test_landed_files_scan_by_element_and_reject_bad_files(spark):
    # Invented payloads: one array of two records, an empty array, a truncated file.
    files = spark.createDataFrame([
        (dt.date(2026, 9, 7), "3001-1.json", json.dumps([{"EVENT_NO_TRIP": 5, "METERS": 1}, {"EVENT_NO_TRIP": 5}])),
        (dt.date(2026, 9, 7), "3002-1.json", "[]"),
        (dt.date(2026, 9, 7), "3003-1.json", '[{"EVENT_NO_TRIP": 5'),
    ], "ingest_date date, file_name string, content string")
    rows = lf.scan_breadcrumb_json(files).orderBy("position").collect()
    assert [(r["file_name"], r["position"], r["METERS"]) for r in rows] == [("3001-1.json", 0, 1), ("3001-1.json", 1, None)]
    assert [r["file_name"] for r in lf.rejected_files(files).collect()] == ["3003-1.json"]


def test_landing_stores_payloads_byte_for_byte_and_replaces(spark, tmp_path):
    files = spark.createDataFrame([
        (dt.date(2026, 9, 7), "3001-1.json", '[{"a": "é"}]'), (dt.date(2026, 9, 7), "3001-1.json", '[{"a": "é"}]'),
        (dt.date(2026, 9, 8), "3002-1.json", "[1"), (dt.date(2026, 9, 8), "3003-1.json", "")],
        "ingest_date date, file_name string, content string")
    target = str(tmp_path / "landed")
    lf.land_payloads(files, target)
    lf.land_payloads(files, f"file:{target}")
    back = {(r["ingest_date"], r["file_name"]): r for r in lf.read_landed_payloads(spark, target).collect()}
    assert len(back) == 3
    assert back[(dt.date(2026, 9, 7), "3001-1.json")]["bytes"] == len('[{"a": "é"}]'.encode())
    assert back[(dt.date(2026, 9, 8), "3003-1.json")]["content"] == ""
    assert [r["file_name"] for r in lf.read_landed_payloads(spark, target, dt.date(2026, 9, 7)).collect()] == ["3001-1.json"]
    assert lf.read_landed_payloads(spark, target, dt.date(2026, 9, 9)).count() == 0
    assert lf.read_landed_payloads(spark, str(tmp_path / "never")).count() == 0


def test_object_stores_open_under_the_names_that_spark_uses():
    filesystem, path = open_location("s3a://bucket/folder/a.json?region=us-west-2")
    assert filesystem.type_name == "s3" and path == "bucket/folder/a.json"
    with pytest.raises(ValueError, match="no file system for gopher://"):
        open_location("gopher://host/a.json")


def test_published_elements_do_not_carry_their_payload(spark):
    # An invented payload of many elements, every third one a text.
    elements = [str(i) if i % 3 == 0 else {"METERS": i} for i in range(3000)]
    files = spark.createDataFrame([(dt.date(2026, 9, 7), "a.json", json.dumps(elements))], "ingest_date date, file_name string, content string")
    published = lf.published_elements(files)
    assert [json.loads(r["value"]) for r in published.orderBy("position").collect()] == elements
    plan = published._jdf.queryExecution().executedPlan().toString()
    kept = re.findall(r"Generate posexplode\(.*\), \[([^\]]*)\], ", plan)
    assert kept and all(re.sub(r"#\d+", "", columns) == "ingest_date, file_name" for columns in kept)


def test_landed_records_are_published_unchanged_day_by_day(spark, tmp_path):
    # Invented payloads: unknown keys, wrong types, repeated keys, a text element, trailing text and an empty array.
    days = [dt.date(2026, 9, 7), dt.date(2026, 9, 9)]
    files = spark.createDataFrame([
        (days[0], "a.json", '[{"METERS":"7","x":null}, {"METERS":1,"METERS":2}]'), (days[0], "b.json", '["7",7,null]'),
        (days[1], "c.json", '[{"y":[1]}] more'), (days[1], "d.json", "[]"), (days[1], "e.json", '[{"y":[1]}]')],
        "ingest_date date, file_name string, content string")
    landed, topic = str(tmp_path / "landed"), str(tmp_path / "topic")
    lf.land_payloads(files, landed)
    values = [r["value"] for r in lf.published_elements(lf.read_landed_payloads(spark, landed)).orderBy("file_name", "position").collect()]
    assert values == ['{"METERS":"7","x":null}', '{"METERS":1,"METERS":2}', '"7"', "7", "null", '{"y":[1]}']
    assert [r["file_name"] for r in lf.rejected_files(files).collect()] == ["c.json"]
    lf.publish_landed(spark, landed, topic)
    for day in (days[1], days[1], dt.date(2026, 9, 8)):
        lf.publish_landed(spark, landed, topic, day)
    assert sorted(r["value"] for r in spark.read.text(topic).collect()) == sorted(values)


PAGE = """<html><body><h1>Stop log for 2026-09-06</h1>
<h2>Trip -1 &middot; block 7</h2>
<table><tr><th>route_number</th><th>vehicle_number</th><th>estimated_load</th></tr>
<tr><td>20</td><td>3001</td><td></td></tr></table>
<h2>Trip 10 &middot; block 8</h2>
<table><tr><th>vehicle_number</th><th>route_number</th><th>estimated_load</th></tr>
<tr><td>3001</td><td>21</td><td>12</td></tr><tr><td>3001</td><td>x</td><td>13</td></tr></table>
<h2>Trip 11</h2>
</body></html>"""


def test_pages_pair_tables_with_headings_and_match_cells_by_header(spark):
    # Invented pages: a good page, one with an extra table, one without a date, a failed fetch.
    note = "<table><tr><th>note</th></tr><tr><td>x</td></tr></table>"
    extra = PAGE.replace("</body>", note + note + "</body>")
    pages = spark.createDataFrame([
        (1, 3001, T0, 200, PAGE), (2, 3001, T0, 200, extra),
        (3, 3001, T0, 200, PAGE.replace("for 2026-09-06", "")), (4, 3001, T0, 404, "no data")],
        "page_id bigint, vehicle_id bigint, fetched_at timestamp_ntz, http_status int, html string")
    rows = sp.extract_stop_events(pages).orderBy("table_index", "row_index").collect()
    assert [(r["trip_id"], r["route_number"], r["estimated_load"]) for r in rows] == [
        (1, 20, None), (10, 21, 12), (10, None, 13)]
    assert [(r["table_index"], r["row_index"]) for r in rows] == [(0, 0), (1, 1), (1, 2)]
    assert {r["timestamp"] for r in rows} == {"06SEP2026:00:00:00"}
    assert {r["page_id"] for r in rows} == {1}
    assert {(r["page_id"], r["reason"]) for r in sp.rejected_pages(pages).collect()} == {
        (2, "more_tables_than_headings"), (3, "no_date")}


def test_published_stop_records_keep_every_field(spark):
    # The invented page above; all records become messages with nulls written out.
    pages = spark.createDataFrame([(1, 3001, T0, 200, PAGE)], "page_id bigint, vehicle_id bigint, fetched_at timestamp_ntz, http_status int, html string")
    messages = sp.publish_stop_records(sp.extract_stop_events(pages)).orderBy("row_index").collect()
    records = [json.loads(r["value"]) for r in messages]
    assert [(r["trip_id"], r["route_number"], r["vehicle_number"], r["estimated_load"]) for r in records] == [
        (1, 20, 3001, None), (10, 21, 3001, 12), (10, None, 3001, 13)]
    assert all(set(r) == set(sp.RECORD_COLUMNS) and r["timestamp"] == "06SEP2026:00:00:00" for r in records)


def test_dump_lines_parse_by_content(spark):
    # Invented dump: header, a tab line, a literal backslash-t line, a blank speed, a footer.
    lines = ["longitude\tlatitude\tspeed\tvehicle_id\ttrip_id\troute_id\ttstamp\testimated_load\ttrain_mileage",
             " -122.6 \t 45.5 \t 7.5 \t 3001 \t 10 \t 20 \t 2026-09-06 08:00:05 \t \t ",
             " -122.7 \\t 45.6 \\t 3 \\t 3001 \\t 10 \\t 20 \\t 2026-09-06 08:00:10 \\t 5 \\t 1.5",
             " -122.8 \t 45.7 \t  \t 3001 \t 10 \t 20 \t 2026-09-06 08:00:15 \t \t ",
             "(3 rows)"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    rows = parse_track_lines(df).orderBy("tstamp").collect()
    assert [(r["speed"], r["estimated_load"], r["train_mileage"]) for r in rows] == [(7.5, None, None), (3.0, 5, 1.5)]
    assert rows[0]["tstamp"] == dt.datetime(2026, 9, 6, 8, 0, 5)
