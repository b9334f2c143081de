"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ("client_profiles", "holdings", "recommendations", "requests", "forecasts",
          "sentiment", "price_history", "forecast_series", "quotes", "quote_ticks")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables under ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e12 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_df: DataFrame, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, expected = duck_rows(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    got = rows_of(spark_df)
    if len(got) != len(expected):
        return f"row counts differ: spark {len(got)} duckdb {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, expected)
           if len(g) != len(e) or not all(_close(a, b) for a, b in zip(g, e))]
    if bad:
        return f"{len(bad)} rows differ, e.g. " + "; ".join(f"spark {g} duckdb {e}" for g, e in bad[:limit])
    return None
