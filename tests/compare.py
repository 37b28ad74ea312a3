"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

from pathlib import Path

import duckdb


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(base).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, round(v, digits))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, dt.datetime):
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x, digits) for x in v))
    return (5, str(v))


def normalize(rows, digits: int = 6):
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, con, sql: str, digits: int = 6):
    """Return (ok, message) comparing the two results as multisets of rows."""
    duck = con.execute(sql)
    duck_cols = [d[0] for d in duck.description]
    duck_rows = duck.fetchall()
    spark_rows = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != duck_cols:
        return False, f"columns differ: {spark_df.columns} vs {duck_cols}"
    a, b = normalize(spark_rows, digits), normalize(duck_rows, digits)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only duckdb: {only_b}"
