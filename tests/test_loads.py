"""Load jobs: re-runs replace, incremental replays end equal to the one-shot load."""

from __future__ import annotations

import datetime as dt

from builders import readings, stop_events
from pyspark.sql import functions as F

from transitflow.functions.calendar import operating_date
from transitflow.plans import loads
from transitflow.sinks.tables import read_stored, table_location
from transitflow.sources.landed_files import scan_breadcrumb_json
from transitflow.sources.stop_pages import stop_records_from_pages


def _table(spark, store, name):
    return sorted(tuple(r) for r in read_stored(spark, table_location(store, name)).collect())


def _sample(spark):
    # Invented readings of three trips over two operating days; trip 12 carries a
    # reading with the previous operating day, and readings arrive over three days.
    day1 = dt.datetime(2026, 9, 6, 23, 0)
    rows = []
    for i in range(6):
        rows.append(dict(seq=i, trip=10, act=28800 + 10 * i, meters=40 * i, ingest_ts=day1))
    for i in range(4):
        rows.append(dict(seq=10 + i, trip=12, opd="07SEP2026:00:00:00", act=30000 + 10 * i, meters=30 * i,
                         ingest_ts=day1 + dt.timedelta(days=1)))
    rows.append(dict(seq=20, trip=12, opd="06SEP2026:00:00:00", act=86000, meters=5,
                     ingest_ts=day1 + dt.timedelta(days=2)))
    rows.append(dict(seq=21, trip=10, act=28805, meters=20, ingest_ts=day1 + dt.timedelta(days=2)))
    rows.append(dict(seq=22, trip=None, act=5, ingest_ts=day1))
    return readings(spark, rows)


def test_rerun_leaves_the_same_tables(spark, tmp_path):
    store = str(tmp_path / "store")
    raw = _sample(spark)
    first = sorted(loads.load_breadcrumbs(spark, raw, store).collect())
    tables = [_table(spark, store, t) for t in ("trip", "breadcrumb", "trip_rejected")]
    second = sorted(loads.load_breadcrumbs(spark, raw, store).collect())
    assert first == second
    assert tables == [_table(spark, store, t) for t in ("trip", "breadcrumb", "trip_rejected")]


def test_day_by_day_replay_equals_one_shot_load(spark, tmp_path):
    raw = _sample(spark)
    batch, replay = str(tmp_path / "batch"), str(tmp_path / "replay")
    loads.load_breadcrumbs(spark, raw, batch)
    days = loads.replay_late_readings(spark, raw, replay)
    assert len(days) == 3
    for t in ("trip", "breadcrumb", "trip_rejected"):
        assert _table(spark, batch, t) == _table(spark, replay, t)


def test_each_day_of_a_replay_reads_its_own_arrivals(spark, tmp_path, monkeypatch):
    _sample(spark).coalesce(1).write.parquet(str(tmp_path / "readings"))
    files, append = [], loads.append_arrivals

    def noting_files(records, *args):
        files.append({r[0] for r in records.select(F.input_file_name()).collect()})
        append(records, *args)

    monkeypatch.setattr(loads, "append_arrivals", noting_files)
    loads.replay_late_readings(spark, spark.read.parquet(str(tmp_path / "readings")), str(tmp_path / "replay"))
    assert len(files) == 3 and all(files)
    assert sum(map(len, files)) == len(set.union(*files))


def test_stop_load_rejects_unknown_trips_and_enriches(spark, tmp_path):
    store = str(tmp_path / "store")
    loads.load_breadcrumbs(spark, _sample(spark), store)
    events = stop_events(spark, [dict(seq=1, trip=10, route=30, direction=0), dict(seq=2, trip=99),
                                 dict(seq=3, trip=1)])
    summary = {(r["table_name"]): r["rows"] for r in loads.load_stops(spark, events, store).collect()}
    assert summary == {"stop": 1, "stop_rejected": 1, "trip_enriched": 1}
    trips = {r["trip_id"]: (r["route_id"], r["direction"]) for r in
             read_stored(spark, table_location(store, "trip")).collect()}
    assert trips[10] == (30, "Back") and trips[12] == (0, "NotDefined")


def _stored(spark, store, name):
    return sorted((tuple(r) for r in read_stored(spark, table_location(store, name)).collect()), key=repr)


def test_stops_loaded_before_their_trip_are_accepted_with_it(spark, tmp_path):
    # Invented feeds: trip 99 gets its readings after its stop; one stop has a page date that can't be read.
    early = readings(spark, [dict(seq=i, trip=10, act=100 + i) for i in range(3)])
    late = readings(spark, [dict(seq=i, trip=10 if i < 3 else 99, act=100 + i) for i in range(6)])
    events = stop_events(spark, [dict(seq=1, trip=10, route=30, direction=0), dict(seq=2, trip=99, route=40),
                                 dict(seq=3, trip=10, route=30, direction=0, timestamp="unreadable")])
    store, whole = str(tmp_path / "store"), str(tmp_path / "whole")
    loads.load_breadcrumbs(spark, early, store)
    loads.load_stops(spark, events, store)
    assert [r[0] for r in read_stored(spark, table_location(store, "stop_rejected")).select("trip_id").collect()] == [99]
    loads.load_breadcrumbs(spark, late, store)

    loads.load_breadcrumbs(spark, late, whole)
    loads.load_stops(spark, events, whole)
    assert _stored(spark, store, "stop") == _stored(spark, whole, "stop")
    assert len(_stored(spark, store, "stop")) == 3
    assert read_stored(spark, table_location(store, "stop_rejected")).count() == 0
    assert _stored(spark, store, "trip") == _stored(spark, whole, "trip")
    assert {r["trip_id"]: r["route_id"] for r in read_stored(spark, table_location(store, "trip")).collect()} == {10: 30, 99: 40}


def test_a_trip_that_moves_to_another_date_leaves_its_old_one(spark, tmp_path):
    # Invented readings: the first one of the trip, with the day before, arrives in the second batch.
    rows = readings(spark, [dict(seq=1, opd="05SEP2026:00:00:00", act=10), dict(seq=2, act=20), dict(seq=3, act=30)])
    raw, store = str(tmp_path / "raw"), str(tmp_path / "store")
    dated = rows.withColumn("service_date", operating_date("OPD_DATE"))
    for batch, part in enumerate([dated.where("seq > 1"), dated.where("seq = 1")]):
        loads.append_arrivals(part, raw, batch)
        loads.recompute_breadcrumb_dates(spark, raw, store, batch)
    loads.load_breadcrumbs(spark, rows, str(tmp_path / "whole"))
    for name in ("trip", "breadcrumb"):
        assert _stored(spark, store, name) == _stored(spark, str(tmp_path / "whole"), name)
    assert read_stored(spark, table_location(store, "trip")).count() == 1


def test_a_late_reading_rewrites_only_the_dates_of_its_trip(spark, tmp_path):
    # Invented readings: trips 10, 11 and 12 each cross into the next day, so that all four days are linked.
    rows = [dict(seq=2 * i + j, trip=10 + i, opd=f"0{5 + i + j}SEP2026:00:00:00", act=100 + 50 * j, meters=70 * j)
            for i in range(3) for j in range(2)]
    rows += [dict(seq=20, trip=10, act=300, meters=90, opd="05SEP2026:00:00:00"), dict(seq=21, trip=None, opd="unreadable")]
    dated = readings(spark, rows).withColumn("service_date", operating_date("OPD_DATE"))
    raw, store, whole = (str(tmp_path / name) for name in ("raw", "store", "whole"))
    rewritten = []
    for batch, part in enumerate([dated.where("seq < 20"), dated.where("seq = 20"), dated.where("seq = 21")]):
        loads.append_arrivals(part, raw, batch)
        rewritten.append(set(loads.recompute_breadcrumb_dates(spark, raw, store, batch)))
    assert rewritten == [{dt.date(2026, 9, day) for day in (5, 6, 7, 8)}, {dt.date(2026, 9, 5), dt.date(2026, 9, 6)}, {None}]
    loads.load_breadcrumbs(spark, readings(spark, rows), whole)
    for name in ("trip", "breadcrumb", "trip_rejected"):
        assert _stored(spark, store, name) == _stored(spark, whole, name)


def test_stops_from_pages_load_like_stop_events(spark, tmp_path):
    # An invented page with one stop of a known trip and one of an unknown trip.
    table = "<table><tr><th>route_number</th><th>vehicle_number</th></tr><tr><td>30</td><td>3001</td></tr></table>"
    html = f"<h1>Stops of 2026-09-06</h1><h2>Trip 10</h2>{table}<h2>Trip 99</h2>{table}"
    pages = spark.createDataFrame([(1, dt.datetime(2026, 9, 7), 200, html)], "page_id bigint, fetched_at timestamp_ntz, http_status int, html string")
    store = str(tmp_path / "store")
    loads.load_breadcrumbs(spark, _sample(spark), store)
    rows = {r["table_name"]: r["rows"] for r in loads.load_stops(spark, stop_records_from_pages(pages), store).collect()}
    assert rows == {"stop": 1, "stop_rejected": 1, "trip_enriched": 1}
    trips = {r["trip_id"]: r["route_id"] for r in read_stored(spark, table_location(store, "trip")).collect()}
    assert trips == {10: 30, 12: 0}
