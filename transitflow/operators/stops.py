"""Stop events: sentinel removal, code decoding and stored stop rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions.calendar import operating_date, seconds_after
from transitflow.functions.codes import SENTINEL_TRIP_ID, decode_direction, decode_service_key

STOP_COLUMNS = [
    "seq", "vehicle_number", "trip_id", "stop_time", "leave_time", "arrive_time", "route_id",
    "direction", "service_key", "maximum_speed", "train_mileage", "dwell", "location_id", "door",
    "lift", "ons", "offs", "estimated_load", "service_date",
]


def drop_sentinel_trips(stop_events: DataFrame, sentinel: int = SENTINEL_TRIP_ID) -> DataFrame:
    """Remove stop events of the placeholder trip heading (``Trip -1``, stored as 1).

    Rows with a null trip id are kept.
    """
    return stop_events.where(~F.col("trip_id").eqNullSafe(F.lit(sentinel)))


def decode_stop_codes(stop_events: DataFrame) -> DataFrame:
    """Replace the direction and service-key codes by their stored names."""
    return stop_events.withColumns({
        "direction": decode_direction(F.col("direction")),
        "service_key": decode_service_key(F.col("service_key")),
    })


def build_stops(stop_events: DataFrame) -> DataFrame:
    """Stored stop rows: sentinel trips removed, times built, codes decoded.

    Each time is midnight of the page date plus the given seconds (zone-less,
    rolling past midnight); ``route_number`` becomes ``route_id``.  Trip
    existence is not checked here (see :mod:`transitflow.operators.constraints`).
    """
    day = operating_date("timestamp")
    rows = decode_stop_codes(drop_sentinel_trips(stop_events))
    return rows.select(
        "seq", "vehicle_number", "trip_id",
        seconds_after(day, "stop_time").alias("stop_time"),
        seconds_after(day, "leave_time").alias("leave_time"),
        seconds_after(day, "arrive_time").alias("arrive_time"),
        F.col("route_number").alias("route_id"),
        "direction", "service_key", "maximum_speed", "train_mileage", "dwell", "location_id",
        "door", "lift", "ons", "offs", "estimated_load",
        day.alias("service_date"),
    )
