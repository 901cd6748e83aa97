"""Compacted tables hold the same rows in few files, and near places lie together."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from transitflow.sinks.compaction import _with_file, compact_store, compact_table, curve_cell, file_summary
from transitflow.sinks.tables import read_stored

CRUMBS = "seq bigint, tstamp timestamp_ntz, latitude double, longitude double, speed double, trip_id bigint, service_date date"


def _crumbs(spark, n):
    # Invented breadcrumbs: a third at one depot, some without a date, place or trip, and some rows twice.
    rng = random.Random(1)
    rows = []
    for seq in range(n):
        lat, lon = (45.5, -122.6) if seq % 3 == 0 else (rng.uniform(45, 46), rng.uniform(-123, -122))
        rows.append((seq, dt.datetime(2026, 9, 6, 8) + dt.timedelta(seconds=seq), rng.choice([lat, lat, lat, None]), lon, rng.choice([None, 3.5]),
                     rng.choice([None, 10, 11, 12]), rng.choice([None, dt.date(2026, 9, 6), dt.date(2026, 9, 6), dt.date(2026, 9, 7)])))
    return spark.createDataFrame(rows + rows[:20], CRUMBS)


def test_large_dates_are_cut_into_files_of_near_places(spark, tmp_path):
    rows = _crumbs(spark, 4000).repartition(8).cache()
    path = f"{tmp_path}/new/breadcrumb"
    compact_table(rows, curve_cell("latitude", "longitude"), ["tstamp"], path, file_rows=300, most_rows=400)
    back = read_stored(spark, path)
    assert back.exceptAll(rows).count() == rows.exceptAll(back).count() == 0
    counts = {r["service_date"]: r["count"] for r in rows.groupBy("service_date").count().collect()}
    summary = {r["service_date"]: r for r in file_summary(spark, f"{tmp_path}/new").collect()}
    assert {date: r["rows"] for date, r in summary.items()} == counts
    assert all(1 < r["files"] <= 1 + r["rows"] // 200 and r["trips"] == 3 for r in summary.values())
    files = back.where("latitude is not null").groupBy(F.col("_metadata.file_path")).agg(
        F.expr("(max(latitude) - min(latitude)) * (max(longitude) - min(longitude))").alias("area"))
    per_file = spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).count()
    assert per_file.agg(F.max("count")).first()[0] <= 400
    assert files.agg(F.avg("area")).first()[0] < 0.6  # a file of rows from all over the map covers nearly 1
    rows.unpersist()


def test_compacting_again_changes_no_row(spark, tmp_path):
    first, second, third = (f"{tmp_path}/{n}" for n in (1, 2, 3))
    rows = _crumbs(spark, 300)
    rows.repartition(8).write.partitionBy("service_date").parquet(f"{first}/breadcrumb")
    compact_store(spark, first, second)
    compact_store(spark, second, third)
    for store in (first, second, third):
        back = read_stored(spark, f"{store}/breadcrumb").select(*rows.columns)
        assert back.exceptAll(rows).count() == rows.exceptAll(back).count() == 0
    assert {r["files"] for r in file_summary(spark, third).collect()} == {1}


def test_curve_takes_turns_between_both_axes(spark):
    places = spark.createDataFrame([(-90.0, -180.0), (-90.0, 0.0), (0.0, -180.0), (90.0, 180.0), (None, 0.0), (math.nan, 0.0)], "latitude double, longitude double")
    assert [r[0] for r in places.select(curve_cell("latitude", "longitude", bits=1)).collect()] == [0, 1, 2, 3, -1, -1]


def test_curve_number_takes_bits_of_both_cells_in_turn(spark):
    rng = random.Random(2)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)] + [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0)]
    found = spark.createDataFrame(places, "latitude double, longitude double").select("*", curve_cell("latitude", "longitude")).collect()
    side = 1 << 17
    for latitude, longitude, number in found:
        y, x = (min(math.floor((v / span + 0.5) * side), side - 1) for v, span in ((latitude, 180), (longitude, 360)))
        assert number == sum((y >> i & 1) << 2 * i + 1 | (x >> i & 1) << 2 * i for i in range(17))


def test_curve_number_is_small_enough_for_the_jvm_to_compile(spark, capsys):
    # The JVM interprets methods of more than 8,000 bytes, however often they run.
    places = spark.range(10).select((F.col("id") * 1.5).alias("latitude"), (F.col("id") * 2.5).alias("longitude"))
    places.select(curve_cell("latitude", "longitude")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_rows_of_large_dates_fill_files_evenly(spark, tmp_path):
    # Invented rows: 1,000 with a date and 1,000 without, of which a quarter lie off the map, a quarter at one depot, and half along a line.
    large, small = dt.date(2026, 9, 6), dt.date(2026, 9, 7)
    rows = [(n, [-1, 7, 8 + n, 8 + n][n % 4], date) for date in (large, None) for n in range(1000)] + [(n, n, small) for n in range(50)]
    table = spark.createDataFrame(rows, "trip_id bigint, place bigint, service_date date")
    numbered = _with_file(table, str(tmp_path), 200)
    assert sorted(map(str, numbered.drop("file").collect())) == sorted(map(str, table.collect()))
    files = numbered.groupBy("service_date", "file").agg(F.count("*").alias("n"), F.min("place").alias("low"), F.max("place").alias("high")).collect()
    for date in (large, None):
        parts = sorted((f for f in files if f["service_date"] == date), key=lambda f: f["file"])
        assert [f["file"] for f in parts] == [0, 1, 2, 3, 4] and all(150 < f["n"] < 250 for f in parts)
        assert all(a["high"] <= b["low"] for a, b in zip(parts, parts[1:]))
    assert [(f["file"], f["n"]) for f in files if f["service_date"] == small] == [(0, 50)]
