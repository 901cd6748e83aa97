"""Data checks on stop events, reported like those on breadcrumb readings; nothing is removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.functions.calendar import operating_date, service_key
from transitflow.session import ensure_checkpoint_dir

# Trip id that stands for a heading without a trip.
SENTINEL_TRIP = 1

# Service codes of the stop feed and the day type that each belongs to.
SERVICE_DAYS = {"W": "Weekday", "S": "Saturday", "U": "Sunday"}


def feed_columns(stops: DataFrame) -> list[str]:
    """Columns that the feed delivers, as opposed to those that record its arrival."""
    return [name for name in stops.columns if name not in ("seq", "ingest_ts")]


def stop_violations(stops: DataFrame) -> dict[str, Column]:
    """For each check of single rows, a condition that is true where a row fails it."""
    fits = [(F.col("service_key") == code) & (service_key(operating_date("timestamp")) == day) for code, day in SERVICE_DAYS.items()]
    coded = F.coalesce(F.col("service_key").isin(*SERVICE_DAYS), F.lit(False))
    times = F.filter(F.array("arrive_time", "stop_time", "leave_time"), lambda time: time.isNotNull())
    return {
        "missing_values": F.array_contains(F.array(*[F.col(name).isNull() for name in feed_columns(stops)]), True),
        "sentinel_trip": F.col("trip_id") == SENTINEL_TRIP,
        "direction": ~F.coalesce(F.col("direction").isin(0, 1), F.lit(False)),
        "service_key": ~coded,
        "service_day": coded & ~F.coalesce(fits[0] | fits[1] | fits[2], F.lit(False)),
        "time_order": times != F.array_sort(times),
    }


def stop_quality_report(stops: DataFrame, readings: DataFrame) -> DataFrame:
    """All checks of the stop feed, one row each: ``check, rows_checked, violations, passed``.

    The events are read once for a summary per trip, from which all checks but one
    follow, and once for repeats.  ``readings`` tell which trips are known.
    """
    ensure_checkpoint_dir(stops.sparkSession)
    rules = stop_violations(stops)
    known = readings.select(F.col("EVENT_NO_TRIP").alias("trip_id")).distinct().withColumn("known", F.lit(True))
    trips = stops.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("route_number").alias("low"), F.max("route_number").alias("high"),
        *[F.count_if(rule).alias(name) for name, rule in rules.items()]).join(known, "trip_id", "left").checkpoint()

    regular = ~F.col("trip_id").eqNullSafe(SENTINEL_TRIP)
    sums = {name: F.sum(name) for name in rules}
    sums["unknown_trip"] = F.sum(F.when(regular & F.col("known").isNull(), F.col("rows")))
    lines = [F.struct(F.lit(name).alias("check"), F.sum("rows").alias("rows_checked"), total.alias("violations")) for name, total in sums.items()]
    several = regular & (F.col("low") != F.col("high"))
    lines.append(F.struct(F.lit("trip_route").alias("check"), F.count_if(regular & F.col("trip_id").isNotNull()).alias("rows_checked"),
                          F.count_if(several & F.col("trip_id").isNotNull()).alias("violations")))
    tuples = stops.groupBy(*feed_columns(stops)).agg(F.count(F.lit(1)).alias("n"))
    repeats = tuples.agg(F.sum("n").alias("rows_checked"), (F.sum("n") - F.count(F.lit(1))).alias("violations")).select(
        F.lit("duplicate_rows").alias("check"), "rows_checked", "violations")
    found = trips.agg(F.array(*lines).alias("lines")).select(F.inline("lines")).unionByName(repeats)
    counts = [F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in ("rows_checked", "violations")]
    return found.select("check", *counts).withColumn("passed", F.col("violations") == 0)
