"""The derived tables every job starts from, built from the raw feed tables.

``root`` is the folder holding the raw tables (see
:func:`transitflow.sources.tables.read_table`).  Each function returns a lazy
DataFrame; nothing is computed until a job writes or collects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.operators.speeds import build_breadcrumbs
from transitflow.operators.stops import build_stops
from transitflow.operators.trips import enrich_trips, trips_from_readings
from transitflow.sources.tables import read_table


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw breadcrumb readings."""
    return read_table(spark, root, "breadcrumb_readings")


def stop_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw stop events."""
    return read_table(spark, root, "stop_events")


def trips(spark: SparkSession, root: str) -> DataFrame:
    """Trip table from breadcrumbs alone (placeholder route and direction)."""
    return trips_from_readings(readings(spark, root).select("seq", "EVENT_NO_TRIP", "VEHICLE_ID", "OPD_DATE"))


def stops(spark: SparkSession, root: str) -> DataFrame:
    """Stored stop rows (sentinel trips removed; trip existence not checked)."""
    return build_stops(stop_events(spark, root))


def enriched_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trip table with route and direction from the last-arrived stop."""
    return enrich_trips(trips(spark, root), stops(spark, root))


def breadcrumbs(spark: SparkSession, root: str) -> DataFrame:
    """Stored breadcrumb rows for every reading."""
    return build_breadcrumbs(readings(spark, root))
