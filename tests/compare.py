"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("ratings", "movies", "tree_lines", "text_lines", "clock_readings")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    ka = sorted(a, key=repr)
    kb = sorted(b, key=repr)
    if ka == kb:
        return True, ""
    sa, sb = set(ka), set(kb)
    only_a = [r for r in ka if r not in sb][:5]
    only_b = [r for r in kb if r not in sa][:5]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
