"""The vehicle roster: which polled vehicles reported, and how much."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def records_per_vehicle(records: DataFrame, vehicle: str = "VEHICLE_ID") -> DataFrame:
    """Records per vehicle id, pre-aggregated on the map side."""
    return records.groupBy(F.col(vehicle).alias("vehicle_id")).agg(F.count(F.lit(1)).alias("_n"))


def roster_coverage(roster: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per roster vehicle: ``vehicle_id, found, record_count``.

    ``counts`` is :func:`records_per_vehicle` output (or any ``vehicle_id, _n``
    table); vehicles that report but are not on the roster are not listed.
    """
    joined = roster.select("vehicle_id").join(counts, "vehicle_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select("vehicle_id", (n > 0).alias("found"), n.alias("record_count"))
