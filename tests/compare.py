"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from ledgerloom.sources import RAW_TABLES, SHARED_SCHEMAS


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw and shared table registered as a view."""
    con = duckdb.connect()
    for name in list(RAW_TABLES) + list(SHARED_SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalized(rows, columns, order):
    idx = [columns.index(c) for c in order]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=_key)


def diff_results(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str | None:
    """None when both results hold the same rows; else a short description of the difference."""
    cols = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    missing = [c for c in cols if c not in duck_cols]
    if missing:
        return f"oracle lacks columns {missing}"
    a = normalized(spark_rows, cols, cols)
    b = normalized(duck_rows, duck_cols, cols)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (f"spark {len(a)} rows, oracle {len(b)} rows\n  only in spark: {only_a}\n"
            f"  only in oracle: {only_b}")
