"""Run a DuckDB check statement over the same Parquet tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["eod_prices", "bar_feed", "instruments", "universe_members", "fetch_failures", "markets"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return ("~",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("f", float(f"{v:.10g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def canonical_rows(rows) -> list[tuple]:
    return sorted(tuple(_canon(v) for v in r) for r in rows)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (as multisets) under the same column names."""
    cols, drows = duck_rows(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return False, f"columns differ: spark {spark_df.columns} vs sql {cols}"
    srows = [tuple(r) for r in spark_df.collect()]
    a, b = canonical_rows(srows), canonical_rows(drows)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:3]
    only_d = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} rows vs sql {len(b)}; spark-only {only_s}; sql-only {only_d}"
