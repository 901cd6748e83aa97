"""transitflow: bus-telemetry analytics on Apache Spark.

The package turns two vehicle feeds -- GPS breadcrumbs and stop events -- into
checked, typed trip, breadcrumb and stop tables, merges them into per-trip
timelines, and answers fleet questions over them (busiest vehicle, crowded
trips, speeds by day and hour), exporting tracks as GeoJSON for a speed map.

Layout:

* ``functions``  -- Column -> Column building blocks (calendar, codes, colours).
* ``sources``    -- readers and decoders for the raw feeds.
* ``sinks``      -- partitioned, re-runnable table and file writers.
* ``operators``  -- DataFrame -> DataFrame transformations, checks and reports.
* ``plans``      -- whole jobs that read tables, run operators and write results.
* ``streaming``  -- Structured Streaming versions of the ingest jobs.

Every operator is a pure function of DataFrames, so batch jobs and streaming
micro-batches share the same code.
"""

__version__ = "0.1.0"
