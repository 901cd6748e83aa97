"""Compare a query's Spark result with its reference SQL run in DuckDB.

Rows are compared as multisets after normalising values: floats to nine
significant digits (infinities kept), dates and times as ISO text.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "transitflow" / "plans"
TABLES = ["vehicle_roster", "breadcrumb_readings", "breadcrumb_messages", "breadcrumb_files",
          "stop_events", "stop_pages"]


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if hasattr(v, "as_integer_ratio"):
        return _norm(float(v))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(spark_df, sql: str, root: str) -> str | None:
    """None when equal, else a short description of the first difference."""
    cols, expected = duckdb_rows(sql, root)
    got = [tuple(r[c] for c in spark_df.columns) for r in spark_df.collect()]
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a, b = canonical(got), canonical(expected)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"first differing row: spark {x} vs sql {y}"
    return None
