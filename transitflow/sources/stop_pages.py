"""Stop-event web pages -> stop-event records.

A page lists one vehicle's stop events of one day: an ``h1`` with the date,
then for each trip an ``h2`` heading (``Trip <id> ...``) followed by a table
whose header cells name the stop fields.  The i-th table belongs to the i-th
heading; cells are matched to fields by header text, in any order.

Extraction is written with regular-expression and array functions, so pages
are parsed inside the JVM, one page per row, and scale with the number of
pages.  A page without a date in its ``h1`` or with more tables than headings
is rejected whole, with a reason; the other pages still load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.functions.calendar import operating_day_text
from transitflow.schemas import STOP_FIELD_TYPES

_H1 = r"(?is)<h1[^>]*>(.*?)</h1>"
_H2 = r"(?is)<h2[^>]*>(.*?)</h2>"
_TABLE = r"(?is)<table[^>]*>(.*?)</table>"
_ROW = r"(?is)<tr[^>]*>(.*?)</tr>"
_HEADER_CELL = r"(?is)<th[^>]*>(.*?)</th>"
_DATA_CELL = r"(?is)<td[^>]*>(.*?)</td>"
_TAG = r"<[^>]*>"

RECORD_COLUMNS = ["trip_id", "timestamp"] + list(STOP_FIELD_TYPES)


def _text(c: Column) -> Column:
    """Cell or heading text without tags and surrounding white space."""
    return F.trim(F.regexp_replace(c, _TAG, ""))


def _parsed_pages(pages: DataFrame) -> DataFrame:
    ok = pages.where(F.col("http_status") == 200)
    h1 = F.regexp_extract(F.col("html"), _H1, 1)
    parsed = ok.select(
        "page_id", "fetched_at",
        F.regexp_extract(h1, r"(\d{4}-\d{2}-\d{2})", 1).alias("_date_text"),
        F.regexp_extract_all(F.col("html"), F.lit(_H2), 1).alias("_headings"),
        F.regexp_extract_all(F.col("html"), F.lit(_TABLE), 1).alias("_tables"))
    reason = (F.when(F.try_to_date(F.nullif(F.col("_date_text"), F.lit("")), "yyyy-MM-dd").isNull(),
                     F.lit("no_date"))
              .when(F.size("_tables") > F.size("_headings"), F.lit("more_tables_than_headings")))
    return parsed.withColumn("reason", reason)


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Fetched pages that cannot be read: ``page_id, fetched_at, reason``."""
    return _parsed_pages(pages).where(F.col("reason").isNotNull()).select("page_id", "fetched_at", "reason")


# A table row that holds at least one data cell.
_DATA_ROW = r"(?is)<tr[^>]*>(?:(?!</tr>).)*?<td[\s>]"


def extract_stop_events(pages: DataFrame) -> DataFrame:
    """One record per data row of every readable page.

    Columns: ``page_id, table_index, row_index, trip_id, timestamp`` and the
    sixteen stop fields, typed; an empty or unparseable cell is null.  Both
    indexes count from 0 within the page: ``row_index`` runs on across the
    page's tables, as when the tables are stacked into one.  Each table's
    data rows are counted first, so a table's first row index is the sum of
    the counts before it.
    """
    good = _parsed_pages(pages).where(F.col("reason").isNull())
    day = F.to_date(F.col("_date_text"), "yyyy-MM-dd")
    counts = F.transform("_tables", lambda t: F.regexp_count(t, F.lit(_DATA_ROW)))
    paired = good.select(
        "page_id", operating_day_text(day).alias("timestamp"), counts.alias("_counts"),
        F.posexplode(F.arrays_zip(F.slice("_headings", 1, F.size("_tables")).alias("h"),
                                  F.col("_tables").alias("t"))).alias("table_index", "_pair"))
    tables = paired.select(
        "page_id", "timestamp", F.col("table_index").cast("int").alias("table_index"),
        F.aggregate(F.slice("_counts", 1, F.col("table_index")), F.lit(0),
                    lambda acc, n: acc + n).alias("_offset"),
        F.regexp_extract(_text(F.col("_pair.h")), r"(\d+)", 1).try_cast("bigint").alias("trip_id"),
        F.regexp_extract_all(F.col("_pair.t"), F.lit(_ROW), 1).alias("_rows"))
    # The header row is the first row with header cells; data rows have data cells.
    header = F.transform(
        F.regexp_extract_all(
            F.element_at(F.filter("_rows", lambda r: r.rlike(r"(?is)<th[\s>]")), 1), F.lit(_HEADER_CELL), 1),
        lambda c: _text(c))
    with_header = tables.select("page_id", "timestamp", "table_index", "_offset", "trip_id",
                                F.coalesce(header, F.array().cast("array<string>")).alias("_header"),
                                F.filter("_rows", lambda r: r.rlike(r"(?is)<td[\s>]")).alias("_data"))
    rows = with_header.select("page_id", "timestamp", "table_index", "_offset", "trip_id", "_header",
                              F.posexplode("_data").alias("_pos", "_row"))
    rows = rows.withColumns({
        "row_index": (F.col("_offset") + F.col("_pos")).cast("int"),
        "_cells": F.transform(F.regexp_extract_all(F.col("_row"), F.lit(_DATA_CELL), 1), lambda c: _text(c)),
    })

    def field(name: str, kind: str) -> Column:
        pos = F.array_position(F.col("_header"), name)
        cell = F.when(pos > 0, F.try_element_at(F.col("_cells"), pos.cast("int")))
        cell = F.nullif(cell, F.lit(""))
        return (cell if kind == "string" else cell.try_cast(kind)).alias(name)

    return rows.select("page_id", "table_index", "row_index", "trip_id", "timestamp",
                       *[field(name, kind) for name, kind in STOP_FIELD_TYPES.items()])


def stop_records_from_pages(pages: DataFrame) -> DataFrame:
    """Extracted records shaped like stop events; arrival order is (page, table, row)."""
    records = extract_stop_events(pages)
    return records.select(F.struct("page_id", "table_index", "row_index").alias("seq"),
                          *RECORD_COLUMNS)


def publish_stop_records(records: DataFrame) -> DataFrame:
    """``page_id, table_index, row_index, value``: each record as one JSON message."""
    return records.select("page_id", "table_index", "row_index",
                          F.to_json(F.struct(*RECORD_COLUMNS), {"ignoreNullFields": "false"}).alias("value"))
