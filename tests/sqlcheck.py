"""Run reference SQL with DuckDB over the Parquet tables and compare with Spark."""

import datetime
import os

import duckdb

TABLES = ["social_log", "trip_log", "control_log", "edge_feed"]


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def bag(rows):
    from collections import Counter
    return Counter(tuple(norm(x) for x in r) for r in rows)
