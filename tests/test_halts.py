"""Places where buses halt, against a search from cell to cell."""

from __future__ import annotations

import math
import random

from builders import readings

from transitflow.operators.halts import halting_cells, halting_places, halts_by_trip
from transitflow.session import ensure_checkpoint_dir


def _places(halts):
    """Place of every cell in which two trips halted, by walking over touching cells."""
    trips = {}
    for cell, trip, *_ in halts:
        trips.setdefault(cell, set()).add(trip)
    left = {cell for cell, seen in trips.items() if len(seen) > 1}
    while left:
        found, ahead = set(), [min(left)]
        while ahead:
            y, x = ahead.pop()
            if (y, x) in left:
                left.remove((y, x))
                found.add((y, x))
                ahead += [(y + i, x + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        yield found


def test_places_equal_a_walk_over_touching_cells(spark):
    # Invented halts around three spots, one of them at the edge of the map, and rows that are no halts.
    ensure_checkpoint_dir(spark)
    rng = random.Random(2)
    halts = []
    for _ in range(260):
        y, x = rng.choice([(91_000, -245_200), (-180_000, -360_000), (10, 359_980)])
        cell = (y + rng.randrange(12), x + rng.randrange(12))
        halts.append((cell, rng.randrange(10, 20), (cell[0] + 0.5) / 2000, (cell[1] + 0.5) / 2000))
    raw = readings(spark, [dict(trip=trip, lat=lat, lon=lon) for _, trip, lat, lon in halts]).selectExpr("*", "0D AS raw_speed")
    others = readings(spark, [dict(trip=trip, lat=lat) for trip in (1, 2) for lat in (45.5, None, 95.0)]).selectExpr(
        "*", "CASE WHEN GPS_LATITUDE = 45.5 THEN 0.1D ELSE 0D END AS raw_speed")
    by_trip = halts_by_trip(raw.unionByName(others))
    expected = {}
    for place in _places(halts):
        here = [h for h in halts if h[0] in place]
        expected[min(place)] = (len(place), len(here), len({h[1] for h in here}), math.fsum(h[2] for h in here) / len(here),
                                math.fsum(h[3] for h in here) / len(here))
    found = {(r["lat_cell"], r["lon_cell"]): tuple(r)[2:] for r in halting_places(by_trip, halting_cells(by_trip)).collect()}
    assert len(expected) > 5 and max(cells for cells, *_ in expected.values()) > 5
    assert found.keys() == expected.keys()
    for first, (*counts, latitude, longitude) in expected.items():
        assert list(found[first][:3]) == counts
        assert math.isclose(found[first][3], latitude, abs_tol=1e-9) and math.isclose(found[first][4], longitude, abs_tol=1e-9)
    assert halting_places(by_trip.where("false"), halting_cells(by_trip.where("false"))).count() == 0
