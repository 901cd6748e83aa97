"""GeoJSON features, collections and the colour ramp."""

from __future__ import annotations

import datetime as dt
import json

from transitflow.functions.colors import speed_band, speed_color
from transitflow.operators import geo
from transitflow.sinks.geojson import read_feature_collections, write_feature_collections

TRACK = "record_type string, seq bigint, longitude double, latitude double, speed double, vehicle_id bigint, " \
        "trip_id bigint, route_id bigint, tstamp timestamp_ntz, estimated_load int, train_mileage double"


def _track(spark):
    # Invented track rows; the last two cannot be drawn.
    t = dt.datetime(2026, 9, 6, 8, 0, 5)
    return spark.createDataFrame([
        ("Breadcrumb", 2, -122.6, 45.5, 7.5, 3001, 10, 20, t, None, None),
        ("Stop", 1, -122.6, 45.5, 7.996, 3001, 10, 20, t + dt.timedelta(seconds=1), 12, 1.5),
        ("Breadcrumb", 3, -122.6, 45.5, None, 3001, 10, 20, t, None, None),
        ("Breadcrumb", 4, -122.6, 45.5, float("inf"), 3001, 10, 20, t, None, None),
    ], TRACK)


def test_speed_features_truncate(spark):
    got = {r["seq"]: r for r in geo.speed_features(_track(spark)).collect()}
    assert set(got) == {1, 2} and got[1]["speed"] == 7 and got[2]["speed"] == 7
    assert json.loads(got[2]["feature"])["geometry"]["coordinates"] == [-122.6, 45.5]


def test_track_features_round_then_truncate_and_keep_nulls(spark):
    got = {r["seq"]: json.loads(r["feature"]) for r in geo.track_features(_track(spark)).collect()}
    assert got[1]["properties"]["speed"] == 8 and got[2]["properties"]["speed"] == 7
    assert got[2]["properties"]["estimated_load"] is None and "trip_id" not in got[2]["properties"]
    assert got[2]["properties"]["timestamp"] == "2026-09-06 08:00:05"


def test_collections_are_written_one_file_each_in_track_order(spark, tmp_path):
    feats = geo.track_features(_track(spark)).withColumn("service_date", __import__("pyspark.sql.functions",
                                                                                    fromlist=["to_date"]).to_date("tstamp"))
    cols = geo.feature_collections(feats, ["vehicle_id", "service_date"], ["tstamp", "trip_id", "seq"])
    path = str(tmp_path / "collections")
    write_feature_collections(cols, path)
    back = read_feature_collections(spark, path).collect()
    assert len(back) == 1 and back[0]["features"] == 2
    doc = json.loads(back[0]["collection"])
    assert doc["type"] == "FeatureCollection"
    assert [f["properties"]["speed"] for f in doc["features"]] == [7, 8]
    files = [p for p in (tmp_path / "collections").rglob("*") if p.is_file() and not p.name.startswith(("_", "."))]
    assert len(files) == 1


def test_colour_ramp_and_bands(spark):
    df = spark.createDataFrame([(2.0,), (5.0,), (12.0,), (25.0,), (-1.0,), (None,)], "s double")
    out = df.select(speed_color(df["s"]).alias("c"), speed_band(df["s"]).alias("b")).collect()
    assert [tuple(r["c"]) if r["c"] else None for r in out] == [
        (244, 32, 4), (232, 49, 4), (247, 209, 101), (4, 244, 32), (244, 32, 4), None]
    assert [r["b"] for r in out] == ["0-4", "4-7", "10-15", "20+", None, "null"]
