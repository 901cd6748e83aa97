"""Small hand-built feed tables for tests.

Every value here is invented for the tests; none comes from a real feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from transitflow.schemas import READINGS_SCHEMA, STOP_EVENTS_SCHEMA

BASE_TS = dt.datetime(2026, 9, 2, 3, 0, 0)


def readings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Readings from partial dicts; missing fields get harmless defaults."""
    out = []
    for i, r in enumerate(rows):
        seq = r.get("seq", i)
        out.append((
            seq, r.get("ingest_ts", BASE_TS + dt.timedelta(seconds=seq)),
            r.get("trip", 10), r.get("stop", 1), r.get("opd", "06SEP2026:00:00:00"),
            r.get("vehicle", 3001), r.get("meters", 0), r.get("act", 0),
            r.get("lon", -122.6), r.get("lat", 45.5), r.get("hdop", 1.0), r.get("sats", 9.0),
        ))
    return spark.createDataFrame(out, READINGS_SCHEMA)


def stop_events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Stop events from partial dicts."""
    out = []
    for i, r in enumerate(rows):
        seq = r.get("seq", 1000 + i)
        out.append((
            seq, BASE_TS, r.get("trip", 10), r.get("timestamp", "06SEP2026:00:00:00"),
            r.get("vehicle", 3001), r.get("route", 20), r.get("direction", 1), r.get("service_key", "W"),
            r.get("stop_time", 28800), r.get("leave_time", 28810), r.get("arrive_time", 28795),
            r.get("maximum_speed", 30.0), r.get("train_mileage", 12.5), r.get("dwell", 15),
            r.get("location_id", 501), r.get("door", 1), r.get("lift", 0), r.get("ons", 2), r.get("offs", 1),
            r.get("load", 24),
        ))
    return spark.createDataFrame(out, STOP_EVENTS_SCHEMA)
