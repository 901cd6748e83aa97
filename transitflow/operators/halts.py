"""Places where buses halt, found from their readings alone: unlisted stops, depots and bottlenecks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.operators.components import connected_components
from transitflow.operators.maps import map_cell, on_earth

# Halts are gathered in cells this small: about 50 metres from south to north.
HALT_CELLS_PER_DEGREE = 2000

# Halts of fewer trips than this make no place.
MIN_TRIPS = 2

# Cells in a row around the earth, with room for the neighbours of the outermost ones.
_ROW = 1_000_000


def _cell_number(lat_cell: Column, lon_cell: Column) -> Column:
    """One number per cell that orders cells by latitude, then longitude."""
    return (lat_cell + 90 * HALT_CELLS_PER_DEGREE) * _ROW + lon_cell + 180 * HALT_CELLS_PER_DEGREE + 1


def halts_by_trip(readings: DataFrame) -> DataFrame:
    """How often and where each trip halted in each cell: ``cell, lat_cell, lon_cell, trip_id, halts, north, east``.

    ``readings`` have a ``raw_speed``; a halt is one of exactly zero at a place on
    earth.  ``north`` and ``east`` sum the coordinates.
    """
    halts = readings.where((F.col("raw_speed") == 0) & on_earth("GPS_LATITUDE", "GPS_LONGITUDE"))
    lat_cell, lon_cell = (map_cell(c, HALT_CELLS_PER_DEGREE) for c in ("GPS_LATITUDE", "GPS_LONGITUDE"))
    return halts.groupBy(lat_cell.alias("lat_cell"), lon_cell.alias("lon_cell"), F.col("EVENT_NO_TRIP").alias("trip_id")).agg(
        F.count(F.lit(1)).alias("halts"), F.sum("GPS_LATITUDE").alias("north"), F.sum("GPS_LONGITUDE").alias("east")
    ).withColumn("cell", _cell_number(F.col("lat_cell"), F.col("lon_cell")))


def halting_cells(by_trip: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Cells in which at least ``min_trips`` trips halted, with the ``place`` they belong to.

    Cells that touch, corners included, belong to one place, and so on along any
    chain.  A place is named by the number of its first cell.
    """
    cells = by_trip.groupBy("cell").agg(F.count(F.lit(1)).alias("trips")).where(F.col("trips") >= min_trips).select("cell").checkpoint()
    # Half of the neighbours will do, as each link joins both of its cells.
    beside = cells.select("cell", F.explode(F.array(*[F.col("cell") + step for step in (1, _ROW - 1, _ROW, _ROW + 1)])).alias("other"))
    links = beside.join(cells.select(F.col("cell").alias("other")), "other", "left_semi").select(
        F.col("cell").alias("a"), F.col("other").alias("b"))
    linked = connected_components(links)
    return cells.join(linked.withColumnRenamed("node", "cell"), "cell", "left").select("cell", F.coalesce("component", "cell").alias("place"))


def halting_places(by_trip: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per place: its first cell, its numbers of cells, halts and trips, and the mean position of its halts.

    Both tables should be stored, so that Spark can split a cell where very many trips halted.
    """
    # One row per trip and place first, so that trips are counted without listing them.
    visits = by_trip.join(cells, "cell").groupBy("place", "trip_id").agg(
        F.sum("halts").alias("halts"), F.sum("north").alias("north"), F.sum("east").alias("east"))
    sizes = cells.groupBy("place").agg(F.count(F.lit(1)).alias("cells"))
    places = visits.groupBy("place").agg(
        F.sum("halts").alias("halts"), F.count(F.lit(1)).alias("trips"), F.sum("north").alias("north"), F.sum("east").alias("east"))
    row = F.floor(F.col("place") / _ROW)
    return places.join(sizes, "place").select(
        (row - 90 * HALT_CELLS_PER_DEGREE).cast("bigint").alias("lat_cell"),
        (F.col("place") - row * _ROW - 180 * HALT_CELLS_PER_DEGREE - 1).cast("bigint").alias("lon_cell"),
        "cells", "halts", "trips", (F.col("north") / F.col("halts")).alias("latitude"), (F.col("east") / F.col("halts")).alias("longitude"))
