"""The usual path of each route, learned from its trips, and readings matched to it.

A path is a set of *places*: small map cells that several trips of a route and
direction passed, each at the mean position of their readings.  A reading is not
simply moved to the nearest place, which would jump between parallel streets.  The
readings of a vehicle's hour on a trip are matched together: of all sequences of
nearby places, the one is taken whose places lie near the readings and as far from
each other as the readings do.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitflow.operators.maps import map_cell, on_earth
from transitflow.operators.speeds import event_hour

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no copy of this package

# A place of a path was passed by at least so many trips.
MIN_TRIPS = 2

# Usual error of a position, and of the distance between two of them.
METRES_OFF = 20.0

METRES_PER_DEGREE = 111_320.0

_MATCHED = "seq bigint, path_latitude double, path_longitude double, metres_off double"


def _on_routes(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Readings with a time and a place, with the known route and direction of their trip and their map cell."""
    usable = readings.where(F.col("tstamp").isNotNull() & on_earth("GPS_LATITUDE", "GPS_LONGITUDE")).select(
        "seq", "tstamp", F.col("EVENT_NO_TRIP").alias("trip_id"), F.col("VEHICLE_ID").alias("vehicle_id"),
        F.col("GPS_LATITUDE").alias("latitude"), F.col("GPS_LONGITUDE").alias("longitude"),
        map_cell("GPS_LATITUDE").alias("lat_cell"), map_cell("GPS_LONGITUDE").alias("lon_cell"))
    known = trips.where("route_id > 0 and direction is not null").select("trip_id", "route_id", "direction")
    return usable.join(known, "trip_id")


def usual_paths(readings: DataFrame, trips: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Places of each route's path: ``route_id, direction, lat_cell, lon_cell, trips, latitude, longitude``."""
    cell = ["route_id", "direction", "lat_cell", "lon_cell"]
    by_trip = _on_routes(readings, trips).groupBy(*cell, "trip_id").agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    return by_trip.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")
    ).where(F.col("trips") >= min_trips)


def likeliest_in_runs(readings: np.ndarray, firsts: np.ndarray, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each of ``readings`` the row of ``places`` that it belongs to, all readings of a run taken together.

    Readings and places are rows of latitude and longitude.  Runs lie one after the
    other and begin at ``firsts``; ``counts`` says how many of the places, in order, are near each reading.

    The cost of a sequence is half the square of every reading's distance from its
    place, plus how much each step between places differs in length from the step between
    the readings, both in units of ``METRES_OFF``.  The cheapest one is found by
    dynamic programming, one step of all runs at a time; the first place wins a tie.
    """
    lengths = np.diff(np.append(firsts, len(readings)))
    shrink = np.repeat(np.cos(np.radians(readings[firsts, 0])), lengths)
    scale = np.column_stack([np.full(len(readings), METRES_PER_DEGREE), METRES_PER_DEGREE * shrink]) / METRES_OFF
    begins = np.cumsum(counts) - counts
    listed = np.arange(counts.max()) < counts[:, None]
    near = np.zeros((*listed.shape, 2))
    near[listed] = places * np.repeat(scale, counts, axis=0)
    here = readings * scale
    cost = np.where(listed, ((near - here[:, None]) ** 2).sum(axis=2) / 2, np.inf)
    came_from = np.zeros(listed.shape, dtype=np.int64)
    # Long runs come first, so that those that go on are always the first ones.
    longest = np.argsort(-lengths, kind="stable")
    starts, going_on = firsts[longest], np.searchsorted(-lengths[longest], -np.arange(lengths.max()), side="left")
    for i in range(1, lengths.max()):
        at = starts[:going_on[i]] + i
        step = np.linalg.norm(here[at] - here[at - 1], axis=1)
        between = np.linalg.norm(near[at][:, None] - near[at - 1][:, :, None], axis=3)
        total = cost[at - 1][:, :, None] + np.abs(between - step[:, None, None])
        came_from[at] = total.argmin(axis=1)
        cost[at] += total.min(axis=1)
    chosen = cost.argmin(axis=1)  # right for the last reading of each run; the others follow from it
    for i in range(lengths.max() - 1, 0, -1):
        at = starts[:going_on[i]] + i
        chosen[at - 1] = came_from[at, chosen[at]]
    return begins + chosen


def likeliest_places(latitude: np.ndarray, longitude: np.ndarray, nearby: list[np.ndarray]) -> list[int]:
    """For each reading of one run which of its ``nearby`` places (latitude, longitude) it belongs to; see :func:`likeliest_in_runs`."""
    counts = np.array([len(near) for near in nearby])
    rows = likeliest_in_runs(np.column_stack([latitude, longitude]), np.array([0]), np.concatenate(nearby), counts)
    return (rows - np.cumsum(counts) + counts).tolist()


def _matched(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """The places of whole runs."""
    rows = pa.Table.from_batches(batches)
    readings = np.column_stack([rows["latitude"].to_numpy(), rows["longitude"].to_numpy()])
    places = np.column_stack([pc.list_flatten(rows[name]).to_numpy() for name in ("near_latitude", "near_longitude")])
    counts = pc.list_value_length(rows["near_latitude"]).to_numpy().astype(np.int64)
    found = places[likeliest_in_runs(readings, np.flatnonzero(rows["number"].to_numpy() == 1), places, counts)]
    north, east = (found - readings).T
    metres_off = np.hypot(north, east * np.cos(np.radians(readings[:, 0]))) * METRES_PER_DEGREE
    return pa.RecordBatch.from_arrays([rows["seq"].combine_chunks(), pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(metres_off)],
                                      names=["seq", "path_latitude", "path_longitude", "metres_off"])


def _match_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match runs whose readings come one after the other, in order, over any number of batches."""
    begun = []  # the run that the next batch may continue
    for batch in batches:
        firsts = np.flatnonzero(batch["number"].to_numpy() == 1)
        if len(firsts):
            done = [part for part in (*begun, batch.slice(0, firsts[-1])) if part.num_rows]
            if done:
                yield _matched(done)
            begun, batch = [], batch.slice(firsts[-1])
        begun.append(batch)
    if any(part.num_rows for part in begun):
        yield _matched(begun)


def match_to_paths(readings: DataFrame, trips: DataFrame, paths: DataFrame) -> DataFrame:
    """Each reading of a known route with its place on the route's usual path.

    ``paths`` are the places of :func:`usual_paths`; they should be stored, so that
    Spark can split a cell with very many readings.  Columns: ``seq, trip_id, route_id,
    direction, latitude, longitude, path_latitude, path_longitude, metres_off``.  The last
    three are null where no place lies in the reading's map cell or in one beside it:
    there the vehicle left its route's path.  Readings are told apart by ``seq``.
    """
    # Every place is listed for the nine cells around it, so a reading looks in its own cell only.
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    listed = (paths.withColumn("north", F.explode(around)).withColumn("east", F.explode(around))
              .groupBy("route_id", "direction", (F.col("lat_cell") + F.col("north")).alias("lat_cell"),
                       (F.col("lon_cell") + F.col("east")).alias("lon_cell"))
              .agg(F.sort_array(F.collect_list(F.struct("latitude", "longitude"))).alias("nearby")))
    rows = _on_routes(readings, trips).join(listed, ["route_id", "direction", "lat_cell", "lon_cell"], "left")
    run = ["trip_id", "vehicle_id", "hour"]
    hours = rows.where(F.col("nearby").isNotNull()).withColumn("hour", event_hour("tstamp")).repartition(*run)
    numbered = hours.withColumn("number", F.row_number().over(Window.partitionBy(*run).orderBy("tstamp", "seq"))).sortWithinPartitions(*run, "number")
    # Many runs are matched in one call: most are short.
    matched = numbered.select("seq", "number", "latitude", "longitude", F.col("nearby.latitude").alias("near_latitude"),
                              F.col("nearby.longitude").alias("near_longitude")).mapInArrow(_match_runs, _MATCHED)
    return (rows.select("seq", "trip_id", "route_id", "direction", "latitude", "longitude").join(matched, "seq", "left"))
