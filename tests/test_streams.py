"""Streams give the batch result whatever the split, order or restarts."""

from __future__ import annotations

import datetime as dt
import json
import random

from builders import readings

from transitflow.plans import loads
from transitflow.schemas import MESSAGES_SCHEMA
from transitflow.sinks.tables import read_stored, table_location
from transitflow.streaming import silences as sl


def _write_split(spark, rows, folder, parts):
    for i, chunk in enumerate(parts(rows)):
        spark.createDataFrame(chunk, MESSAGES_SCHEMA).coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def _stream(spark, folder):
    return (spark.readStream.schema(MESSAGES_SCHEMA).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def _tables(spark, store):
    return [sorted(tuple(r) for r in read_stored(spark, table_location(store, t)).collect())
            for t in ("trip", "breadcrumb")]


def test_silences_are_the_same_for_any_split_order_and_restart(spark, tmp_path):
    # Invented queue traffic of three vehicles over a day, with redeliveries, a tie, an exact half hour and a corrupt last message.
    rng = random.Random(3)
    t0 = dt.datetime(2026, 9, 6)
    seconds = {1: sorted(rng.sample(range(60_000), 60)), 2: [0, 1800, 3601, 3601, 50_000], 3: [100, 70_000]}
    sent = [(t, vehicle, 10 * vehicle + n % 3) for vehicle, times in seconds.items() for n, t in enumerate(times)]
    rows = [(i, t0 + dt.timedelta(seconds=t), json.dumps({"VEHICLE_ID": vehicle, "EVENT_NO_TRIP": trip})) for i, (t, vehicle, trip) in enumerate(sent)]
    rows.append((900, t0 + dt.timedelta(seconds=71_801), "{cut off"))
    expected = set()
    for vehicle in seconds:
        own = sorted((t, i, trip) for i, (t, v, trip) in enumerate(sent) if v == vehicle)
        for (t, _, trip), after in zip(own, [*own[1:], None]):
            if (after[0] if after else 71_801) - t > 1800:
                expected.add((vehicle, t, trip, after[0] if after else None))
    for name, size in (("whole", 100), ("shuffled", 12)):
        order = rows if name == "whole" else rng.sample(rows, len(rows)) + rows[:5]
        src, store = str(tmp_path / f"src-{name}"), str(tmp_path / name)
        parts = [order[i:i + size] for i in range(0, len(order), size)]
        _write_split(spark, order[:size], src, lambda r: [r])
        sl.watch_silences(spark, _stream(spark, src), store, f"{store}/checkpoint")
        for i, part in enumerate(parts[1:]):
            spark.createDataFrame(part, MESSAGES_SCHEMA).coalesce(1).write.parquet(f"{src}/part={i + 1:03d}")
        for _ in range(2):  # restarts from the checkpoint
            sl.watch_silences(spark, _stream(spark, src), store, f"{store}/checkpoint")

        def plain(row):
            return (row["vehicle_id"], (row["last_heard"] - t0).total_seconds(), row["trip_id"],
                    row["heard_again"] and (row["heard_again"] - t0).total_seconds())

        found = [plain(r) for r in sl.read_silences(spark, store).collect()]
        assert len(found) == len(expected) and set(found) == expected
        alerts = [plain(r) for r in spark.read.parquet(f"{store}/alerts").collect()]
        assert set(alerts) >= expected and len(alerts) >= len(expected)
