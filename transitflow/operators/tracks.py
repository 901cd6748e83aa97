"""Simplified tracks: every trip as a line with far fewer points, never far from where the bus went.

A track keeps its first and last point.  Of the points between two kept ones, the
farthest from the straight line that joins them is kept too if it is more than the
allowed distance away, and so on until none is.

What is kept on one side of a kept point doesn't depend on the other side.  So a
trip with very many readings (a sentinel trip id, for example) is cut at kept points
first, all its pieces at once, until each piece fits a task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.operators.maps import on_earth
from transitflow.operators.speeds import HOT_TRIP_ROWS, TRIP, hot_trips
from transitflow.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no copy of this package

METRES_OFF = 10.0
METRES_PER_DEGREE = 111_320.0

_KEPT = "trip_id bigint, piece string, number bigint, seq bigint, longitude double, latitude double"


def distances(x: np.ndarray, y: np.ndarray, first: int, last: int) -> np.ndarray:
    """Distance of the points between ``first`` and ``last`` from the straight segment that joins these two."""
    east, north = x[last] - x[first], y[last] - y[first]
    from_x, from_y = x[first + 1:last] - x[first], y[first + 1:last] - y[first]
    length = east * east + north * north
    along = np.clip((from_x * east + from_y * north) / length, 0, 1) if length else 0.0
    return np.hypot(from_x - along * east, from_y - along * north)


def kept_points(x: np.ndarray, y: np.ndarray, metres: float) -> np.ndarray:
    """True for each point of a track, in metres, that its simplified line keeps."""
    keep = np.zeros(len(x), dtype=bool)
    keep[[0, -1]] = True
    pieces = [(0, len(x) - 1)]
    while pieces:
        first, last = pieces.pop()
        if last - first > 1:
            off = distances(x, y, first, last)
            farthest = int(off.argmax())  # the earliest of equals
            if off[farthest] > metres:
                middle = first + 1 + farthest
                keep[middle] = True
                pieces += [(first, middle), (middle, last)]
    return keep


def _simplify(metres: float):
    """The function that simplifies pieces whose points come one after the other, in order, over any number of batches.

    A piece goes up to the point after its last one if it has an ``end``.
    """
    def kept(rows: pd.DataFrame) -> pd.DataFrame:
        latitude, longitude = rows["latitude"].to_numpy(), rows["longitude"].to_numpy()
        start, end_latitude, end_longitude = (rows[c].to_numpy() for c in ("start_latitude", "end_latitude", "end_longitude"))
        keep = np.zeros(len(rows), dtype=bool)
        firsts = np.flatnonzero(rows["number"].to_numpy() == 1)
        for first, after in zip(firsts, np.append(firsts[1:], len(rows)), strict=True):
            shrink = np.cos(np.radians(latitude[first] if np.isnan(start[first]) else start[first]))
            x, y = longitude[first:after], latitude[first:after]
            if not np.isnan(end_latitude[first]):
                x, y = np.append(x, end_longitude[first]), np.append(y, end_latitude[first])
            keep[first:after] = kept_points(x * METRES_PER_DEGREE * shrink, y * METRES_PER_DEGREE, metres)[:after - first]
        return rows.loc[keep, ["trip_id", "piece", "number", "seq", "longitude", "latitude"]]

    def simplify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        begun = []  # the piece that the next batch may continue
        for batch in batches:
            firsts = np.flatnonzero(batch["number"].to_numpy() == 1)
            if len(firsts):
                yield kept(pd.concat([*begun, batch[:firsts[-1]]], ignore_index=True))
                begun, batch = [], batch[firsts[-1]:]
            begun.append(batch)
        if begun:
            yield kept(pd.concat(begun, ignore_index=True))
    return simplify


def _off(begin: str, end: str, point: str) -> Column:
    """As :func:`distances`, for places in the structs ``begin``, ``end`` and ``point``."""
    def metres(a: str, b: str) -> tuple[Column, Column]:
        scale = METRES_PER_DEGREE * F.cos(F.radians("start_latitude"))
        return ((F.col(f"{b}.longitude") - F.col(f"{a}.longitude")) * scale,
                (F.col(f"{b}.latitude") - F.col(f"{a}.latitude")) * METRES_PER_DEGREE)

    (east, north), (x, y) = metres(begin, end), metres(begin, point)
    along = F.coalesce(F.try_divide(x * east + y * north, east * east + north * north), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(x - along * east, y - along * north)


def _pieces(points: DataFrame, metres: float, piece_rows: int) -> tuple[DataFrame, DataFrame]:
    """``points`` of large trips cut at kept points into pieces of up to ``piece_rows``, and the last point of each trip.

    A larger piece that has no point to keep shrinks to its first point.  The names
    of a trip's pieces sort in its order: the halves of a piece add 0 and 1 to its name.
    """
    ends = points.groupBy("trip_id").agg(F.min("at").alias("begin"), F.max("at").alias("end"))
    # One row per large trip; below, one per piece of more than piece_rows points.
    waiting = points.join(F.broadcast(ends), "trip_id").withColumns(
        {"piece": F.lit("0"), "start_latitude": F.col("begin.latitude")})
    last = waiting.where(F.col("at") == F.col("end")).select(
        "trip_id", F.lit("1").alias("piece"), F.lit(1).cast("bigint").alias("number"), "at.seq", "at.longitude", "at.latitude")
    waiting = waiting.where(F.col("at") < F.col("end")).checkpoint()
    ready = waiting.where("false")
    while not waiting.isEmpty():
        farthest = F.min(F.struct((-_off("begin", "end", "at")).alias("nearness"), "at")).alias("far")  # the earliest of equals
        large = (waiting.groupBy("trip_id", "piece").agg(F.count(F.lit(1)).alias("n"), farthest).where(F.col("n") > piece_rows)
                 .select("trip_id", "piece", "far"))
        judged = waiting.join(F.broadcast(large), ["trip_id", "piece"], "left").checkpoint()
        apart = F.col("far.nearness") < -metres
        done = judged.where(F.col("far").isNull() | (~apart & (F.col("at") == F.col("begin"))))
        ready = ready.unionByName(done.select(*waiting.columns))
        later, cut = F.col("at") >= F.col("far.at"), F.col("far.at")
        waiting = judged.where(apart).withColumns({
            "begin": F.when(later, cut).otherwise(F.col("begin")), "end": F.when(later, F.col("end")).otherwise(cut),
            "piece": F.concat("piece", F.when(later, "1").otherwise("0"))}).select(*waiting.columns)
    return ready, last


def simplified_tracks(readings: DataFrame, metres: float = METRES_OFF, piece_rows: int = HOT_TRIP_ROWS) -> DataFrame:
    """Kept points of every trip: ``trip_id, point_no, seq, longitude, latitude``, numbered from 1 in trip order.

    ``readings`` have an event time (``tstamp``) and different values of ``seq``;
    those without a trip or a place on earth take no part.  Distances are planar, with
    degrees of longitude as long as at the trip's first point.
    """
    ensure_checkpoint_dir(readings.sparkSession)
    # The order of a trip: time, then vehicle, unknown ones last, then arrival.
    at = F.struct(F.col("tstamp").isNull().alias("untimed"), "tstamp", F.col("VEHICLE_ID").isNull().alias("no_vehicle"), "VEHICLE_ID", "seq",
                  F.col("GPS_LATITUDE").alias("latitude"), F.col("GPS_LONGITUDE").alias("longitude"))
    usable = readings.where(F.col(TRIP).isNotNull() & on_earth("GPS_LATITUDE", "GPS_LONGITUDE"))
    points = usable.select(F.col(TRIP).alias("trip_id"), at.alias("at"))
    large = hot_trips(usable, hot_trip_rows=piece_rows)

    nowhere = F.lit(None).cast("double")
    pieces = points.where(~F.col("trip_id").isin(large)).select(
        "*", F.lit("0").alias("piece"), nowhere.alias("start_latitude"), nowhere.alias("end_latitude"), nowhere.alias("end_longitude"))
    if large:
        cut, last = _pieces(points.where(F.col("trip_id").isin(large)), metres, piece_rows)
        pieces = pieces.unionByName(cut.select("trip_id", "at", "piece", "start_latitude", F.col("end.latitude").alias("end_latitude"),
                                               F.col("end.longitude").alias("end_longitude")))
    numbered = pieces.select("*", F.row_number().over(Window.partitionBy("trip_id", "piece").orderBy("at")).alias("number"))
    kept = (numbered.select("trip_id", "piece", "number", "at.seq", "at.latitude", "at.longitude", "start_latitude", "end_latitude", "end_longitude")
            .repartition("trip_id", "piece").sortWithinPartitions("trip_id", "piece", "number").mapInPandas(_simplify(metres), _KEPT))
    if large:
        kept = kept.unionByName(last)
    order = F.row_number().over(Window.partitionBy("trip_id").orderBy("piece", "number"))
    return kept.select("trip_id", order.cast("bigint").alias("point_no"), "seq", "longitude", "latitude")
