"""Passenger flows between stop locations, estimated from boarding and alighting counts."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no copy of this package

# A trip with more stops than this is cut where its bus is empty.
PART_STOPS = 1_000

# Flows below this are rounding errors.
LEAST_PASSENGERS = 1e-6

_COLUMNS = ["trip_id", "from_place", "to_place", "passengers"]


def _parts(stops: DataFrame, part_stops: int) -> DataFrame:
    """``stops`` numbered within ``trip_id`` and ``part``; no passenger rides from one part into another.

    Where a new part begins, everybody had left.  That stop is in both parts: in the
    first one for those who leave, in the second one for those who board.
    """
    trip = Window.partitionBy("trip_id").orderBy("stop_time", "seq")
    so_far = trip.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Had the counts always been right, `change` would add up to the passengers who stay aboard at a
    # stop.  Where that sum falls to a new low below zero, more left than were aboard, and the bus is empty.
    change = F.coalesce(F.lag("ons").over(trip), F.lit(0)) - F.col("offs")
    counted = stops.withColumns({"number": F.row_number().over(trip), "change": change}).withColumn("aboard", F.sum("change").over(so_far))
    empty = F.col("aboard") <= F.least(F.lit(0), F.min("aboard").over(so_far))
    part = F.floor(F.last(F.when(F.col("empty"), F.col("number")), ignorenulls=True).over(so_far) / part_stops)
    parted = counted.withColumn("empty", empty).withColumn("part", F.coalesce(part, F.lit(0))).withColumn("before", F.lag("part").over(trip))
    here, leaving = F.struct("part", "ons"), F.struct(F.col("before").alias("part"), F.lit(0).cast("bigint").alias("ons"))
    both = F.when(F.col("before") != F.col("part"), F.array(leaving, here)).otherwise(F.array(here))
    return parted.select("trip_id", "number", "place", "offs", F.explode(both).alias("in")).select(
        "trip_id", "in.part", "number", "place", "in.ons", "offs")


def _ride(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Flows of each part, whose stops come one after the other, in order, over any number of batches."""
    current, riders, aboard, flows = None, {}, 0, Counter()
    for batch in batches:
        done = []
        for trip, part, place, on, off in zip(*[batch[name].tolist() for name in ("trip_id", "part", "place", "ons", "offs")], strict=True):
            if (trip, part) != current:
                done += [(current[0], *ends, n) for ends, n in flows.items()]
                current, riders, aboard, flows = (trip, part), {}, 0, Counter()
            leaving = min(off, aboard)
            if leaving:
                # They come from all places where somebody boarded, in proportion to how many from there are still aboard.
                for start, n in riders.items():
                    flows[start, place] += n * leaving / aboard
                riders = {start: n - n * leaving / aboard for start, n in riders.items()} if leaving < aboard else {}
            if on:
                riders[place] = riders.get(place, 0) + on
            aboard += on - leaving
        yield pd.DataFrame(done, columns=_COLUMNS)
    yield pd.DataFrame([(current[0], *ends, n) for ends, n in flows.items()], columns=_COLUMNS)


def passenger_flows(stops: DataFrame, trips: DataFrame, part_stops: int = PART_STOPS) -> DataFrame:
    """Passengers per route, direction, boarding and alighting location: ``route_id, direction, from_location, to_location, passengers``.

    ``stops`` are those of known ``trips``, each once.  Stops without a trip or a time are left out,
    missing and negative counts are 0, and no more passengers leave than are aboard.
    Those who are still aboard after a trip's last stop count nowhere.  Stops without a
    location count as one more place.
    """
    counts = {name: F.greatest(F.coalesce(name, F.lit(0)), F.lit(0)).cast("bigint").alias(name) for name in ("ons", "offs")}
    timed = stops.where("trip_id is not null and stop_time is not null").select(
        "trip_id", "stop_time", "seq", F.coalesce(F.col("location_id").cast("string"), F.lit("")).alias("place"), *counts.values())
    in_order = _parts(timed, part_stops).repartition("trip_id", "part").sortWithinPartitions("trip_id", "part", "number")
    flows = in_order.mapInPandas(_ride, "trip_id bigint, from_place string, to_place string, passengers double")
    location = {f"{end}_location": F.nullif(f"{end}_place", F.lit("")).cast("bigint") for end in ("from", "to")}
    return (flows.withColumns(location).join(trips.select("trip_id", "route_id", "direction"), "trip_id")
            .groupBy("route_id", "direction", "from_location", "to_location").agg(F.sum("passengers").alias("passengers"))
            .where(F.col("passengers") >= LEAST_PASSENGERS))
