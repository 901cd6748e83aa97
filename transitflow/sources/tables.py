"""Readers for the raw feed tables kept as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from transitflow import schemas

# Schema of each raw table, used when a table is read as a stream.
TABLE_SCHEMAS: dict[str, StructType] = {
    "breadcrumb_readings": schemas.READINGS_SCHEMA,
    "breadcrumb_messages": schemas.MESSAGES_SCHEMA,
    "stop_events": schemas.STOP_EVENTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` as a file stream.

    A file stream lists a folder.  When the table is a single file, the path is
    turned into a glob that matches exactly that file, so the stream still sees
    it as a listing of one.
    """
    path = table_path(root, name)
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        head, tail = os.path.split(path)
        path = f"{head}/{tail[:-1]}[{tail[-1]}]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
