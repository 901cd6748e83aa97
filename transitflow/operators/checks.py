"""Data checks on breadcrumb readings.

Checks only report: they never drop a row or stop a load.  Each returns
``check, rows_checked, violations, passed`` (plus its grouping columns).

Row-level checks are ``count_if`` expressions evaluated together in one
aggregation, so a report over many checks scans the data once.  Group checks
(duplicates, ids per vehicle, operating days per vehicle and day) are grouped
aggregations with map-side pre-aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.functions.calendar import operating_date
from transitflow.schemas import FEED_FIELDS
from transitflow.session import ensure_checkpoint_dir

# Readings whose dilution of precision is above this fail the HDOP check.
HDOP_LIMIT = 10.0


def _outside(c: str, lo: float, hi: float) -> Column:
    return ~F.coalesce(F.col(c).between(lo, hi), F.lit(False))


def row_violations(hdop_limit: float = HDOP_LIMIT) -> dict[str, Column]:
    """Violation predicate of every row-level check, by check name."""
    return {
        "meters": F.col("METERS").isNull() | (F.col("METERS") < 0),
        "longitude_range": _outside("GPS_LONGITUDE", -180.0, 180.0),
        "latitude_range": _outside("GPS_LATITUDE", -90.0, 90.0),
        "gps_present": F.col("GPS_LONGITUDE").isNull() | F.col("GPS_LATITUDE").isNull(),
        "hdop": F.coalesce(F.col("GPS_HDOP") > hdop_limit, F.lit(False)),
        "missing_values": reduce(lambda a, b: a | b, [F.col(c).isNull() for c in FEED_FIELDS]),
    }


def _with_passed(df: DataFrame) -> DataFrame:
    return df.withColumn("passed", F.col("violations") == 0)


def row_checks(readings: DataFrame, names: list[str], group_by: list[Column] | None = None,
               hdop_limit: float = HDOP_LIMIT) -> DataFrame:
    """Run the named row-level checks in one pass; one output row per check (and group)."""
    predicates = row_violations(hdop_limit)
    keys = group_by or []
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(predicates[n]).alias(f"_v_{n}") for n in names]
    totals = readings.groupBy(*keys).agg(*aggs) if keys else readings.agg(*aggs)
    key_names = [k for k in totals.columns if k != "_rows" and not k.startswith("_v_")]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(f"_v_{n}").alias("violations")) for n in names]))
    rows = totals.select(*key_names, "_rows", stacked.alias("_c"))
    return _with_passed(rows.select(
        *key_names, F.col("_c.check").alias("check"), F.col("_rows").alias("rows_checked"),
        F.col("_c.violations").alias("violations")))


def check_meters(readings: DataFrame) -> DataFrame:
    """Odometer value missing or negative."""
    return row_checks(readings, ["meters"])


def check_longitude_range(readings: DataFrame) -> DataFrame:
    """Longitude missing or outside [-180, 180]."""
    return row_checks(readings, ["longitude_range"])


def check_latitude_range(readings: DataFrame) -> DataFrame:
    """Latitude missing or outside [-90, 90]."""
    return row_checks(readings, ["latitude_range"])


def check_gps_present(readings: DataFrame) -> DataFrame:
    """Either coordinate missing."""
    return row_checks(readings, ["gps_present"])


def check_hdop(readings: DataFrame, limit: float = HDOP_LIMIT) -> DataFrame:
    """Horizontal dilution of precision above ``limit`` (the limit itself and null pass)."""
    return row_checks(readings, ["hdop"], hdop_limit=limit)


def check_missing_values(readings: DataFrame) -> DataFrame:
    """Missing values per feed field: ``column_name, rows_checked, violations, passed``."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(c) for c in FEED_FIELDS]
    totals = readings.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in FEED_FIELDS]))
    rows = totals.select("_rows", stacked.alias("_c"))
    return _with_passed(rows.select(F.col("_c.column_name").alias("column_name"),
                                    F.col("_rows").alias("rows_checked"),
                                    F.col("_c.violations").alias("violations")))


def check_duplicate_rows(readings: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Readings that repeat an earlier one in all ten feed fields (null equals null).

    ``violations`` is rows minus distinct tuples, so a tuple seen three times
    adds two.  Grouping by the ten fields pre-aggregates on the map side, so
    even one tuple repeated millions of times shuffles one row per task.
    """
    key_names = list(group_by or [])
    tuples = readings.groupBy(*key_names, *FEED_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    agg = [F.sum("_n").alias("rows_checked"), F.count(F.lit(1)).alias("_distinct")]
    totals = tuples.groupBy(*key_names).agg(*agg) if key_names else tuples.agg(*agg)
    return _with_passed(totals.select(
        *key_names, F.lit("duplicate_rows").alias("check"),
        F.coalesce(F.col("rows_checked"), F.lit(0)).cast("bigint").alias("rows_checked"),
        (F.coalesce(F.col("rows_checked"), F.lit(0)) - F.col("_distinct")).cast("bigint").alias("violations")))


def failing_readings(readings: DataFrame, hdop_limit: float = HDOP_LIMIT) -> DataFrame:
    """The readings behind the violations: ``check``, ``seq`` and the ten feed fields.

    A reading is listed once for each row-level check that it fails.  Of equal
    readings, all but the one with the lowest ``seq`` fail ``duplicate_rows``.
    """
    columns = ["seq", *FEED_FIELDS]
    failed = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in row_violations(hdop_limit).items()]))
    single = readings.select(F.explode(failed).alias("check"), *columns)
    repeated = readings.groupBy(*FEED_FIELDS).agg(F.min("seq").alias("_first"), F.count(F.lit(1)).alias("_n")).where(
        "_n > 1").select(F.struct(*FEED_FIELDS).alias("_fields"), "_first")  # structs are equal where both hold null
    later = readings.select(*columns, F.struct(*FEED_FIELDS).alias("_fields")).join(repeated, "_fields").where("seq > _first")
    return single.unionByName(later.select(F.lit("duplicate_rows").alias("check"), *columns))


def check_vehicle_event_ids(readings: DataFrame) -> DataFrame:
    """Per vehicle: readings, readings with a trip id and with a stop id."""
    counts = readings.groupBy(F.col("VEHICLE_ID").alias("vehicle_id")).agg(
        F.count(F.lit(1)).alias("readings"), F.count("EVENT_NO_TRIP").alias("trip_ids"),
        F.count("EVENT_NO_STOP").alias("stop_ids"))
    return counts.withColumn("passed", (F.col("trip_ids") > 0) & (F.col("stop_ids") > 0))


def check_single_service_date(readings: DataFrame) -> DataFrame:
    """Per vehicle and arrival day: distinct operating days (more than one fails)."""
    counts = readings.groupBy(
        F.col("VEHICLE_ID").alias("vehicle_id"),
        F.to_date(F.col("ingest_ts")).alias("ingest_date"),
    ).agg(F.count_distinct("OPD_DATE").alias("service_dates"))
    return counts.withColumn("passed", F.col("service_dates") <= 1)


def _group_summary(groups: DataFrame, name: str) -> DataFrame:
    totals = groups.agg(F.count(F.lit(1)).alias("rows_checked"),
                        F.count_if(~F.col("passed")).alias("violations"))
    return _with_passed(totals.select(F.lit(name).alias("check"), "rows_checked", "violations"))


ROW_CHECKS = ["meters", "longitude_range", "latitude_range", "gps_present", "hdop", "missing_values"]


def check_cube(readings: DataFrame, hdop_limit: float = HDOP_LIMIT) -> DataFrame:
    """Row counts and row-check violations per vehicle, arrival day and operating day.

    One pass over the readings, reduced on the map side to a few rows per
    vehicle and day; the per-vehicle, per-day and whole-table checks are all
    sums over it.
    """
    predicates = row_violations(hdop_limit)
    return readings.groupBy(
        F.col("VEHICLE_ID").alias("vehicle_id"), F.to_date(F.col("ingest_ts")).alias("ingest_date"), "OPD_DATE",
    ).agg(F.count(F.lit(1)).alias("_rows"), F.count("EVENT_NO_TRIP").alias("_trip_ids"),
          F.count("EVENT_NO_STOP").alias("_stop_ids"),
          *[F.count_if(predicates[n]).alias(f"_v_{n}") for n in ROW_CHECKS])


def quality_report(readings: DataFrame, hdop_limit: float = HDOP_LIMIT) -> DataFrame:
    """All nine breadcrumb checks, one row each.

    Two passes over the readings: one for the check cube (row checks, ids per
    vehicle, operating days per vehicle and arrival day) and one for repeats.
    The cube is small and is stored, because three parts of the report read it.
    """
    ensure_checkpoint_dir(readings.sparkSession)
    cube = check_cube(readings, hdop_limit).checkpoint()
    totals = cube.agg(F.sum("_rows").alias("_rows"), *[F.sum(f"_v_{n}").alias(f"_v_{n}") for n in ROW_CHECKS])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(f"_v_{n}").alias("violations")) for n in ROW_CHECKS]))
    rows = totals.select(F.coalesce(F.col("_rows"), F.lit(0)).alias("_rows"), stacked.alias("_c")).select(
        F.col("_c.check").alias("check"), F.col("_rows").cast("bigint").alias("rows_checked"),
        F.coalesce(F.col("_c.violations"), F.lit(0)).cast("bigint").alias("violations"))
    vehicles = cube.groupBy("vehicle_id").agg(
        ((F.sum("_trip_ids") > 0) & (F.sum("_stop_ids") > 0)).alias("passed"))
    days = cube.groupBy("vehicle_id", "ingest_date").agg((F.count("OPD_DATE") <= 1).alias("passed"))
    return (_with_passed(rows)
            .unionByName(check_duplicate_rows(readings))
            .unionByName(_group_summary(vehicles, "vehicle_event_ids"))
            .unionByName(_group_summary(days, "single_service_date")))


def quality_report_by_service_date(readings: DataFrame, hdop_limit: float = HDOP_LIMIT) -> DataFrame:
    """Row-level checks and duplicates per operating day."""
    dated = readings.withColumn("service_date", operating_date("OPD_DATE"))
    rows = row_checks(dated, ROW_CHECKS, group_by=[F.col("service_date")], hdop_limit=hdop_limit)
    dups = check_duplicate_rows(dated, group_by=["service_date"])
    return rows.unionByName(dups).select("service_date", "check", "rows_checked", "violations", "passed")
