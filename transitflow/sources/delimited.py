"""Delimited dumps of a report track, read back into typed rows.

A dump has a header line, one data line per row and a footer such as
``(12 rows)``; fields are separated by a tab or by the two characters
backslash and ``t``, and may be padded with spaces.  Lines are judged by
content, not position: a line becomes a row when its longitude, latitude and
speed parse as numbers, so the header, the footer and any damaged line drop
out on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.schemas import TRACK_COLUMNS

# Types of the dump's columns, in the order they appear on a line.
TRACK_TYPES = {
    "longitude": "double", "latitude": "double", "speed": "double", "vehicle_id": "bigint",
    "trip_id": "bigint", "route_id": "bigint", "tstamp": "timestamp_ntz", "estimated_load": "int",
    "train_mileage": "double",
}

# Field separators accepted on a line: a tab, or a literal backslash followed by 't'.
SEPARATOR_PATTERN = r"\t|\\t"


def parse_track_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Typed track rows from dump lines; lines without a numeric position and speed drop."""
    parts = F.split(F.col(column), SEPARATOR_PATTERN)
    fields = []
    for i, name in enumerate(TRACK_COLUMNS):
        text = F.nullif(F.trim(F.get(parts, i)), F.lit(""))
        fields.append(text.try_cast(TRACK_TYPES[name]).alias(name))
    rows = lines.select(*fields)
    return rows.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
                      & F.col("speed").isNotNull())


def scan_delimited_track(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump (a file or a folder of files) into typed track rows."""
    return parse_track_lines(spark.read.text(path))
