"""Data-check jobs over the breadcrumb readings and stop events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.operators import checks as ck
from transitflow.operators.stop_checks import stop_quality_report
from transitflow.plans import inputs


def run_check_meters(spark: SparkSession, root: str) -> DataFrame:
    """Odometer missing or negative."""
    return ck.check_meters(inputs.readings(spark, root))


def run_check_longitude_range(spark: SparkSession, root: str) -> DataFrame:
    """Longitude missing or out of range."""
    return ck.check_longitude_range(inputs.readings(spark, root))


def run_check_latitude_range(spark: SparkSession, root: str) -> DataFrame:
    """Latitude missing or out of range."""
    return ck.check_latitude_range(inputs.readings(spark, root))


def run_check_gps_present(spark: SparkSession, root: str) -> DataFrame:
    """Position missing."""
    return ck.check_gps_present(inputs.readings(spark, root))


def run_check_hdop(spark: SparkSession, root: str) -> DataFrame:
    """Dilution of precision above the limit."""
    return ck.check_hdop(inputs.readings(spark, root))


def run_check_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Repeated readings."""
    return ck.check_duplicate_rows(inputs.readings(spark, root))


def run_check_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per feed field."""
    return ck.check_missing_values(inputs.readings(spark, root))


def run_check_vehicle_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Trip and stop ids per vehicle."""
    return ck.check_vehicle_event_ids(inputs.readings(spark, root))


def run_check_single_service_date(spark: SparkSession, root: str) -> DataFrame:
    """Operating days per vehicle and arrival day."""
    return ck.check_single_service_date(inputs.readings(spark, root))


def run_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All nine checks, one line each."""
    return ck.quality_report(inputs.readings(spark, root))


def run_quality_report_by_service_date(spark: SparkSession, root: str) -> DataFrame:
    """Row-level checks per operating day."""
    return ck.quality_report_by_service_date(inputs.readings(spark, root))


def run_readings_failing_checks(spark: SparkSession, root: str) -> DataFrame:
    """The readings that fail a check, once for each check."""
    return ck.failing_readings(inputs.readings(spark, root))


def run_stop_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All checks of the stop feed, one line each."""
    return stop_quality_report(inputs.stop_events(spark, root), inputs.readings(spark, root))
