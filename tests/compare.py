"""Order-insensitive comparison of a Spark result with a DuckDB result (floats within a tolerance)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from farelake.sources.tables import table_path

TABLES = ["fare_responses", "fetch_attempts", "service_responses", "ticket_quotes", "airports", "watched_routes", "holiday_rules"]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _exact_part(row) -> tuple:
    return tuple(("~float",) if isinstance(v, float) else v for v in row)


def _sort_key(row) -> tuple:
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 3)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, rel: float = 1e-9, abs_: float = 1e-9, show: int = 5) -> str:
    """Empty when both results hold the same rows (as multisets); else a short description."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(a) != len(b):
        return f"spark {len(a)} rows, duckdb {len(b)} rows; spark {a[:show]}; duckdb {b[:show]}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_)]
    if not bad:
        return ""
    return f"{len(bad)} of {len(a)} rows differ, e.g. {bad[:show]}"
