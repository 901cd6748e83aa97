"""Landed breadcrumb payloads: one JSON array file per vehicle and fetch day.

``land_payloads`` stores each payload byte for byte under its fetch date and
served file name.  Spark's file writers choose their own file names, so the
files are written from inside tasks through Arrow's filesystem layer (local,
HDFS or object stores alike), each task writing the rows of its partition.
What was written is listed in a small table beside the files, so that nobody has
to search the folders for them.
A file is first written under a temporary name and then moved into place, so
a retried task replaces it instead of leaving a half-written copy.

``scan_breadcrumb_json`` turns each payload that parses as a JSON array into
one typed record per element; files that do not parse are reported, not
silently dropped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from transitflow.schemas import FEED_FIELDS
from transitflow.sinks.tables import has_data
from transitflow.sources.messages import decode_records, is_json_array
from transitflow.storage import open_location, qualified

_PAYLOAD_COLUMNS = "ingest_date date, file_name string, bytes bigint, content string"
_PAYLOADS = pa.schema([("ingest_date", pa.date32()), ("file_name", pa.string()), ("bytes", pa.int64()), ("content", pa.string())])


def scan_breadcrumb_json(files: DataFrame) -> DataFrame:
    """One record per array element of every payload that is a JSON array.

    Columns: ``ingest_date, file_name, position`` and the ten feed fields.
    """
    valid = files.where(is_json_array(F.col("content")))
    elements = valid.select("ingest_date", "file_name",
                            F.posexplode(F.from_json("content", "array<string>")).alias("position", "_e"))
    rows = elements.select("ingest_date", "file_name", F.col("position").cast("int").alias("position"), "_e")
    return decode_records(rows, "_e", ["ingest_date", "file_name", "position"])


def published_elements(files: DataFrame) -> DataFrame:
    """Every element of every payload that is a JSON array, as the JSON text it had.

    Columns: ``ingest_date, file_name, position, value``.  Nothing is decoded, so
    unknown keys and values of unexpected types stay as they are.
    """
    valid = files.where(is_json_array(F.col("content")))
    # Text elements lose their quotes in a string array; variants tell which ones they are.  A payload that can't be read as variants has none.
    parsed = valid.select("ingest_date", "file_name", F.from_json("content", "array<string>").alias("text"),
                          F.coalesce(F.from_json("content", "array<variant>"), F.from_json(F.lit("[]"), "array<variant>")).alias("typed"))
    # Both are taken apart together, so that no element carries the other elements of its payload.
    elements = parsed.select("ingest_date", "file_name", F.posexplode(F.arrays_zip("text", "typed")).alias("position", "_e"))
    text, typed = F.col("_e.text"), F.col("_e.typed")
    value = F.when(F.schema_of_variant(typed) == "STRING", F.to_json(typed)).otherwise(F.coalesce(text, F.lit("null")))
    return elements.select("ingest_date", "file_name", F.col("position").cast("int").alias("position"), value.alias("value"))


def rejected_files(files: DataFrame) -> DataFrame:
    """Payloads that are not a JSON array, with a reason."""
    return files.where(~is_json_array(F.col("content"))).select(
        "ingest_date", "file_name", F.lit("not_a_json_array").alias("reason")).dropDuplicates(
        ["ingest_date", "file_name"])


def readings_from_files(files: DataFrame) -> DataFrame:
    """Scanned records shaped like readings; arrival order is (ingest date, file, position)."""
    records = scan_breadcrumb_json(files.dropDuplicates(["ingest_date", "file_name"]))
    return records.select(
        F.struct("ingest_date", "file_name", "position").alias("seq"),
        F.col("ingest_date").cast("timestamp_ntz").alias("ingest_ts"), *FEED_FIELDS)


#: Folder beside the days' folders that lists the landed files, by fetch date.
MANIFEST = "_landed"


def land_payloads(files: DataFrame, root: str) -> int:
    """Store each payload under ``root/ingest_date=<day>/<file_name>``; returns files written.

    Copies of one (day, name) pair are reduced to one first, so no two tasks
    ever write the same file.  Storing again replaces files, never duplicates.
    ``root`` may be local, on HDFS or in an object store; a store that single files
    can't be written to is named in the error.
    """
    target = qualified(files.sparkSession, root)
    open_location(target)  # fails here if tasks could not write there

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_location(target)
        for batch in batches:
            for row in batch.to_pylist():
                folder = f"{base}/ingest_date={row['ingest_date'].isoformat()}"
                filesystem.create_dir(folder, recursive=True)
                staging = f"{folder}/.{row['file_name']}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(staging, compression=None) as out:
                    out.write(row["content"].encode("utf-8"))
                filesystem.move(staging, f"{folder}/{row['file_name']}")
            yield batch.select(["ingest_date", "file_name"])

    unique = files.dropDuplicates(["ingest_date", "file_name"]).select("ingest_date", "file_name", "content")
    written = Observation()
    (unique.mapInArrow(write, "ingest_date date, file_name string").observe(written, F.count(F.lit(1)).alias("files"))
     .write.mode("append").partitionBy("ingest_date").parquet(f"{root}/{MANIFEST}"))
    return written.get["files"]


def read_landed_payloads(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Stored payloads read back: ``ingest_date, file_name, bytes, content``.

    With ``day``, only that fetch day's files are read; a day on which nothing landed has no rows.
    Spark's file sources skip zero-length files, so the files are found in the
    list that landing them left, and read inside tasks with the same file system
    layer that wrote them; empty payloads come back as empty text.
    """
    source = qualified(spark, root)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_location(source)
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{base}/ingest_date={row['ingest_date'].isoformat()}/{row['file_name']}"
                with filesystem.open_input_stream(path, compression=None) as stream:
                    data = stream.read()
                yield pa.RecordBatch.from_pylist([row | {"bytes": len(data), "content": data.decode("utf-8")}], schema=_PAYLOADS)

    if not has_data(spark, f"{root}/{MANIFEST}"):
        return spark.createDataFrame([], _PAYLOAD_COLUMNS)
    landed = spark.read.schema("file_name string, ingest_date date").parquet(f"{root}/{MANIFEST}")
    if day:
        landed = landed.where(F.col("ingest_date") == F.lit(day))
    # The list is short next to the files it names, so its rows are dealt out over all tasks.
    files = landed.select("ingest_date", "file_name").distinct().repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return files.mapInArrow(read, _PAYLOAD_COLUMNS)


def publish_landed(spark: SparkSession, root: str, topic: str, day: dt.date | None = None) -> None:
    """Write the landed records of ``day`` (by default, of every day) to ``topic``, one message per line.

    Each day has a folder of its own in the topic, which publishing the day again
    replaces.  A day on which nothing landed publishes nothing.
    """
    messages = published_elements(read_landed_payloads(spark, root, day))
    if day:
        messages.select("value").write.mode("overwrite").text(f"{topic}/ingest_date={day.isoformat()}")
    else:
        messages.select("ingest_date", "value").write.mode("overwrite").partitionBy("ingest_date").text(topic)
