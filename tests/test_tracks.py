"""Simplified tracks against a plain recursive version, whole and cut into pieces, and as written lines."""

from __future__ import annotations

import json
import math
import random

import pytest
from builders import readings

from transitflow.operators.geo import line_features
from transitflow.operators.speeds import with_event_time
from transitflow.operators.tracks import simplified_tracks


def _off(p, a, b):
    length = (b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2
    t = max(0, min(1, ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / length)) if length else 0
    return math.dist(p, (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))


def _between(points, first, last):
    """Numbers of the points kept between two kept ones."""
    off, farthest = max(((_off(points[i], points[first], points[last]), -i) for i in range(first + 1, last)), default=(0, 0))
    return [*_between(points, first, -farthest), -farthest, *_between(points, -farthest, last)] if off > 10 else []


@pytest.mark.parametrize("piece_rows", [10_000, 25, 3])
def test_tracks_equal_a_recursive_search(spark, piece_rows):
    # Invented trips that wander about; some readings come twice or at one time, some lack a place, a vehicle or a trip.
    rng = random.Random(piece_rows)
    rows = []
    for trip, n in ((10, 120), (11, 40), (12, 2), (13, 1), (None, 5)):
        lat, lon = 45.5, -122.6
        for i in range(n):
            lat, lon = lat + rng.choice([0, 1e-4, 2e-4]) * rng.random(), lon + rng.uniform(-2e-4, 2e-4)
            rows.append(dict(trip=trip, act=10 * (i // 2), vehicle=rng.choice([1, 2, None]), lat=rng.choice([lat, lat, lat, None]) if n > 2 else lat, lon=lon))
    rows += [dict(trip=14, act=i, lat=45.5, lon=-122.6) for i in range(30)]  # a bus that never moved
    rows += [dict(r) for r in rows[:20]]
    for seq, row in enumerate(rows):
        row["seq"] = seq
    expected = []
    for trip in (10, 11, 12, 13, 14):
        track = sorted((r for r in rows if r["trip"] == trip and r["lat"] is not None),
                       key=lambda r: (r["act"], r.get("vehicle", 3001) is None, r.get("vehicle", 3001) or 0, r["seq"]))
        shrink = math.cos(math.radians(track[0]["lat"]))
        points = [(r["lon"] * 111_320 * shrink, r["lat"] * 111_320) for r in track]
        kept = [0, *_between(points, 0, len(points) - 1), len(points) - 1] if len(points) > 1 else [0]
        expected += [(trip, number, track[i]["seq"]) for number, i in enumerate(kept, 1)]
    found = simplified_tracks(with_event_time(readings(spark, rows)), piece_rows=piece_rows)
    assert sorted((r["trip_id"], r["point_no"], r["seq"]) for r in found.collect()) == expected
    assert 20 < len(expected) < len(rows) / 2


def test_lines_are_geojson(spark):
    points = spark.createDataFrame([(1, 2, 5.5, 6.0), (1, 1, 5.0, 6.5), (2, 1, 7.0, 8.0)],
                                   "trip_id bigint, point_no bigint, longitude double, latitude double")
    features = {r["trip_id"]: json.loads(r["feature"]) for r in line_features(points, "trip_id", "point_no").collect()}
    assert features[1] == {"type": "Feature", "properties": {"trip_id": 1},
                           "geometry": {"type": "LineString", "coordinates": [[5.0, 6.5], [5.5, 6.0]]}}
    assert features[2]["geometry"] == {"type": "Point", "coordinates": [7.0, 8.0]}
