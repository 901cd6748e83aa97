"""Encounters of vehicles against a comparison of all pairs of readings."""

from __future__ import annotations

import math
import random

from builders import readings

from transitflow.operators.encounters import vehicle_encounters
from transitflow.operators.speeds import with_event_time


def _metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(x) for x in (r["lat"], r["lon"])] for r in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_encounters_equal_a_comparison_of_all_pairs(spark):
    # Invented readings around an ordinary place, longitude 180 and a pole, over midnight, some without a place or vehicle.
    rng = random.Random(4)
    rows = []
    for _ in range(400):
        lat, lon = rng.choice([(45.5, -122.6), (0.0, 180.0), (90.0, 0.0)])
        lat = min(90.0, lat + rng.uniform(-8e-4, 8e-4))
        lon = rng.uniform(-180, 180) if lat > 89 else lon + rng.uniform(-8e-4, 8e-4)
        rows.append(dict(vehicle=rng.choice([1, 2, 3, 4, None]), trip=rng.choice([10, None]), act=86_400 + rng.randint(-300, 300),
                         lat=rng.choice([lat, lat, lat, None]), lon=lon - 360 if lon > 180 else lon))
    rows += rows[:50]
    expected = {}
    usable = [r for r in rows if r["vehicle"] and r["lat"] is not None]
    for a in usable:
        for b in usable:
            if a["vehicle"] < b["vehicle"] and abs(a["act"] - b["act"]) <= 30 and _metres(a, b) <= 50:
                times = sorted((a["act"], b["act"]))
                first, last, closest = expected.get((times[0] >= 86_400, a["vehicle"], b["vehicle"]), (math.inf, 0, math.inf))
                expected[times[0] >= 86_400, a["vehicle"], b["vehicle"]] = (min(first, times[0]), max(last, times[1]), min(closest, _metres(a, b)))
    found = vehicle_encounters(with_event_time(readings(spark, rows))).collect()
    assert len(expected) > 6 and len(found) == len(expected)
    for r in found:
        first, last, closest = expected[r["meeting_date"].day == 7, r["vehicle_a"], r["vehicle_b"]]
        seconds = [(t.day - 6) * 86_400 + t.hour * 3600 + t.minute * 60 + t.second for t in (r["first_time"], r["last_time"])]
        assert seconds == [first, last] and abs(r["closest_m"] - closest) <= 0.051
