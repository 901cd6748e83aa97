"""Field lists and schemas of the feeds and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a breadcrumb record, named as the vehicle feed names them.
FEED_FIELDS = [
    "EVENT_NO_TRIP", "EVENT_NO_STOP", "OPD_DATE", "VEHICLE_ID", "METERS",
    "ACT_TIME", "GPS_LONGITUDE", "GPS_LATITUDE", "GPS_HDOP", "GPS_SATELLITES",
]

FEED_SCHEMA = T.StructType([
    T.StructField("EVENT_NO_TRIP", T.LongType()),
    T.StructField("EVENT_NO_STOP", T.LongType()),
    T.StructField("OPD_DATE", T.StringType()),
    T.StructField("VEHICLE_ID", T.LongType()),
    T.StructField("METERS", T.LongType()),
    T.StructField("ACT_TIME", T.LongType()),
    T.StructField("GPS_LONGITUDE", T.DoubleType()),
    T.StructField("GPS_LATITUDE", T.DoubleType()),
    T.StructField("GPS_HDOP", T.DoubleType()),
    T.StructField("GPS_SATELLITES", T.DoubleType()),
])

# The sixteen fields of a stop event as the stop feed reports them, with types.
STOP_FIELD_TYPES = {
    "vehicle_number": "bigint",
    "route_number": "bigint",
    "direction": "int",
    "service_key": "string",
    "stop_time": "bigint",
    "leave_time": "bigint",
    "arrive_time": "bigint",
    "maximum_speed": "double",
    "train_mileage": "double",
    "dwell": "int",
    "location_id": "bigint",
    "door": "int",
    "lift": "int",
    "ons": "int",
    "offs": "int",
    "estimated_load": "int",
}
STOP_FIELDS = list(STOP_FIELD_TYPES)

READINGS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("ingest_ts", T.TimestampNTZType())]
    + list(FEED_SCHEMA.fields))

MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_ts", T.TimestampNTZType()),
    T.StructField("data", T.StringType()),
])

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "string": T.StringType()}

STOP_EVENTS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("ingest_ts", T.TimestampNTZType()),
     T.StructField("trip_id", T.LongType()), T.StructField("timestamp", T.StringType())]
    + [T.StructField(name, _TYPES[kind]) for name, kind in STOP_FIELD_TYPES.items()])

# Column order of a report track (the busiest-vehicle and crowded-trip reports).
TRACK_COLUMNS = ["longitude", "latitude", "speed", "vehicle_id", "trip_id", "route_id",
                 "tstamp", "estimated_load", "train_mileage"]
