"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    return v


def normalize(rows) -> list:
    return sorted((tuple(_norm(x) for x in tuple(r)) for r in rows), key=repr)


def spark_rows(df) -> list:
    return normalize(df.collect())


def duck_rows(tables_dir: str, sql: str) -> list:
    return normalize(duck(tables_dir).execute(sql).fetchall())


def diff(left: list, right: list, limit: int = 5) -> str:
    a, b = set(left), set(right)
    only_l = sorted(a - b, key=repr)[:limit]
    only_r = sorted(b - a, key=repr)[:limit]
    return f"{len(left)} vs {len(right)} rows; only left: {only_l}; only right: {only_r}"
