"""Vehicles that came near each other, to find bunching and readings filed under a wrong vehicle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.operators.maps import on_earth

EARTH_METRES = 6_371_000.0

# Width of a cell of space and time in which readings are compared.
CELL_METRES = 500
CELL_SECONDS = 120


def metres_between(a: str, b: str) -> Column:
    """Distance along the earth's surface between the places in the structs ``a`` and ``b``."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    half_lat, half_lon = (lat_b - lat_a) / 2, (F.radians(f"{b}.longitude") - F.radians(f"{a}.longitude")) / 2
    haversine = F.pow(F.sin(half_lat), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def _cells(axes: dict[str, Column], width: int, below: float, above: float) -> dict[str, Column]:
    """For each axis the cells that a stretch around its value touches."""
    return {name: F.sequence(F.floor((value - below) / width), F.floor((value + above) / width)) for name, value in axes.items()}


def vehicle_encounters(readings: DataFrame, metres: float = 50.0, seconds: int = 30) -> DataFrame:
    """Pairs of vehicles with readings at most ``metres`` and ``seconds`` apart, per date of the earlier reading.

    ``readings`` have an event time (``tstamp``); those without a vehicle, a time
    or a place on earth take no part.  Columns: ``meeting_date, vehicle_a,
    vehicle_b, first_time, last_time, closest_m``, where ``vehicle_a`` has the lower id.

    Space is cut into cubes, not into degrees, so places beside a pole or on both
    sides of longitude 180 need no special case.  The later reading of a pair
    lies in one cell, and the earlier one is copied to every cell that it can
    meet a reading in; each pair is found once.
    """
    usable = readings.where(F.col("VEHICLE_ID").isNotNull() & F.col("tstamp").isNotNull() & on_earth("GPS_LATITUDE", "GPS_LONGITUDE"))
    # A reading that was delivered again would be compared again with all its neighbours.
    places = usable.select(F.col("VEHICLE_ID").alias("vehicle"), "tstamp", F.col("GPS_LATITUDE").alias("latitude"),
                           F.col("GPS_LONGITUDE").alias("longitude")).distinct()
    lat, lon = F.radians("latitude"), F.radians("longitude")
    space = {"x": EARTH_METRES * F.cos(lat) * F.cos(lon), "y": EARTH_METRES * F.cos(lat) * F.sin(lon), "z": EARTH_METRES * F.sin(lat)}
    time = {"t": F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("tstamp"))}

    later = places.select(F.struct(*places.columns).alias("b"), *[F.floor(v / CELL_METRES).alias(k) for k, v in space.items()],
                          F.floor(time["t"] / CELL_SECONDS).alias("t"))
    earlier = places.select(F.struct(*places.columns).alias("a"), *[
        cells.alias(name) for name, cells in (_cells(space, CELL_METRES, metres + 1, metres + 1)
                                              | _cells(time, CELL_SECONDS, 0, seconds)).items()])
    for axis in ("t", "x", "y", "z"):
        earlier = earlier.withColumn(axis, F.explode(axis))

    in_order = (F.col("a.tstamp") < F.col("b.tstamp")) | ((F.col("a.tstamp") == F.col("b.tstamp")) & (F.col("a.vehicle") < F.col("b.vehicle")))
    near = (earlier.join(later, ["t", "x", "y", "z"])
            .where((F.col("a.vehicle") != F.col("b.vehicle")) & in_order)
            .where(F.timestamp_diff("MICROSECOND", F.col("a.tstamp"), F.col("b.tstamp")) <= seconds * 1_000_000)
            .withColumn("metres", metres_between("a", "b")).where(F.col("metres") <= metres))
    return near.groupBy(F.to_date("a.tstamp").alias("meeting_date"), F.least("a.vehicle", "b.vehicle").alias("vehicle_a"),
                        F.greatest("a.vehicle", "b.vehicle").alias("vehicle_b")).agg(
        F.min("a.tstamp").alias("first_time"), F.max("b.tstamp").alias("last_time"), F.round(F.min("metres"), 1).alias("closest_m"))
