"""Compare a Spark result with a DuckDB statement of it, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["option_quotes", "candle_bars", "bar_payloads", "chain_payloads", "minute_aggs", "file_catalog",
          "remote_objects", "fetch_runs", "ticker_status", "index_intervals", "constituents", "universe"]

# The tables hold constituents without a status row, which the job refuses unless told to keep them.
JOB_OPTIONS = {"build_ticker_dimension": {"missing_status": "keep"}}


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.9g}")
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]


def compare(df, sql: str, tables_dir: str, columns: list[str] | None = None) -> tuple[int, int, list]:
    """Return (spark row count, duckdb row count, sample differences)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    columns = columns or s_cols
    s_idx = [s_cols.index(c) for c in columns]
    d_idx = [d_cols.index(c) for c in columns]
    s = Counter(tuple(_norm(r[i]) for i in s_idx) for r in s_rows)
    d = Counter(tuple(_norm(r[i]) for i in d_idx) for r in d_rows)
    only_s = list((s - d).items())[:5]
    only_d = list((d - s).items())[:5]
    diffs = [("spark", x) for x in only_s] + [("duckdb", x) for x in only_d]
    return sum(s.values()), sum(d.values()), diffs
