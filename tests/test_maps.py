"""Network maps: cells, places of stop locations, and the written GeoJSON."""

from __future__ import annotations

import json
import random
from statistics import median

from builders import readings, stop_events

from transitflow.operators import geo, maps
from transitflow.operators import stops as st
from transitflow.operators.speeds import build_breadcrumbs, with_event_time
from transitflow.sinks.geojson import write_feature_collections


def test_cells_follow_printed_coordinates_and_skip_unusable_rows(spark):
    # Invented readings; 1000 times the double 39.561 is below 39561, and the first reading of a trip takes the next speed.
    raw = readings(spark, [
        dict(act=0, meters=0, lat=39.561, lon=-105.1234), dict(act=10, meters=50, lat=39.5619, lon=-105.1239),
        dict(act=20, meters=150, lat=None), dict(act=30, meters=200, lat=91.0), dict(act=40, meters=200, lat=float("nan")),
        dict(act=50, meters=220, lat=-90.0, lon=180.0), dict(trip=None, lat=39.561, lon=-105.1234)])
    rows = {(r["lat_cell"], r["lon_cell"]): (r["readings"], r["avg_speed"])
            for r in maps.cell_speeds(build_breadcrumbs(raw, missing_position=None)).collect()}
    assert rows == {(39561, -105124): (2, 5.0), (-90000, 180000): (1, 2.0)}


def test_stop_places_equal_a_search_through_each_trip(spark):
    # Invented trips over five hours with gaps, equal times, unknown vehicles and unusable coordinates.
    rng = random.Random(5)
    raw = [dict(seq=i, trip=rng.choice([10, 11, None]), act=rng.randrange(0, 18000, 300), vehicle=rng.choice([None, 1, 2]),
                lat=rng.choice([None, 95.0, 45 + i / 1000, 45 + i / 1000]), lon=-122 - i / 1000) for i in range(60)]
    calls = [dict(seq=1000 + i, trip=rng.choice([10, 11, 12, None]), stop_time=rng.choice([None, *range(0, 20000, 300)]),
                  location_id=i % 7 or None, load=rng.choice([None, i])) for i in range(80)]

    def place(call):
        fixes = [r for r in raw if r["trip"] is not None and r["trip"] == call["trip"] and r["lat"] not in (None, 95.0)
                 and call["stop_time"] is not None and r["act"] <= call["stop_time"]]
        last = max(fixes, key=lambda r: (r["act"], r["vehicle"] is None, r["vehicle"] or 0, r["seq"]), default=None)
        return (last["lat"], last["lon"]) if last else None

    expected = {}
    for location in range(1, 7):
        here = [c for c in calls if c["location_id"] == location]
        places = [p for p in map(place, here) if p]
        loads = [c["load"] for c in here if c["load"] is not None]
        if places:
            expected[location] = (median(p[0] for p in places), median(p[1] for p in places), len(here), sum(loads) / len(loads))
    stops = st.build_stops(stop_events(spark, calls)).select("trip_id", "stop_time", "location_id", "estimated_load")
    found = maps.stop_crowding(maps.located_stops(stops, with_event_time(readings(spark, raw)))).collect()
    assert {r["location_id"]: tuple(round(x, 9) for x in r[1:]) for r in found} == {
        k: tuple(round(x, 9) for x in v) for k, v in expected.items()}


def test_tiles_hold_each_point_once_and_parse(spark, tmp_path):
    # Invented places in two tiles, one without a load.
    places = spark.createDataFrame([(1, 45.51, -122.61, 3.5), (2, 45.52, -122.62, None), (3, 45.61, -122.61, 1.0)],
                                   "location_id bigint, latitude double, longitude double, avg_load double")
    path = str(tmp_path / "collections")
    write_feature_collections(geo.tiled_collections(geo.point_features(places, ["location_id", "avg_load"])), path, ("tile_lat", "tile_lon"))
    documents = [json.loads(r["value"]) for r in spark.read.text(path).collect()]
    assert sorted(len(d["features"]) for d in documents) == [1, 2]
    points = {f["properties"]["location_id"]: (f["geometry"]["coordinates"], f["properties"]["avg_load"])
              for d in documents for f in d["features"]}
    assert points == {1: ([-122.61, 45.51], 3.5), 2: ([-122.62, 45.52], None), 3: ([-122.61, 45.61], 1.0)}
