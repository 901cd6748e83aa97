"""Table rules: which candidate rows the stored tables accept.

A trip needs a trip id.  A breadcrumb or stop that names a trip needs that
trip to exist; a child without a trip id passes, as a null foreign key does in
SQL.  Every row is judged on its own, so one bad row never rejects others.
Codes are decoded to null when unknown, so they are always in their domains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REJECT_COLUMNS = ["table_name", "seq", "reason"]


def reject_null_trip_keys(first_records: DataFrame) -> DataFrame:
    """Trip candidates without a trip id."""
    return first_records.where(F.col("trip_id").isNull()).select(
        F.lit("trip").alias("table_name"), "seq", F.lit("null_key").alias("reason"))


def split_by_trip(children: DataFrame, trips: DataFrame) -> DataFrame:
    """Children with ``known_trip``: false only for a trip id no trip has.

    One left join against the trip ids, so accepted and rejected rows come from
    a single pass.
    """
    ids = trips.select("trip_id", F.lit(True).alias("_known"))
    joined = children.join(ids, "trip_id", "left")
    return joined.withColumn(
        "known_trip", F.col("trip_id").isNull() | F.col("_known").isNotNull()).drop("_known")


def reject_unknown_trips(children: DataFrame, trips: DataFrame, table_name: str) -> DataFrame:
    """Children naming a trip that does not exist."""
    unknown = children.where(F.col("trip_id").isNotNull()).join(
        trips.select("trip_id"), "trip_id", "left_anti")
    return unknown.select(F.lit(table_name).alias("table_name"), "seq",
                          F.lit("unknown_trip").alias("reason"))


def enforce_constraints(first_records: DataFrame, breadcrumbs: DataFrame, stops: DataFrame,
                        trips: DataFrame) -> DataFrame:
    """All rejected candidates: ``table_name, seq, reason``."""
    return (reject_null_trip_keys(first_records)
            .unionByName(reject_unknown_trips(breadcrumbs, trips, "breadcrumb"))
            .unionByName(reject_unknown_trips(stops, trips, "stop")))


def rejected_rows_by_reason(rejects: DataFrame) -> DataFrame:
    """Count rejected rows per table and reason."""
    return rejects.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))
