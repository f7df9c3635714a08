"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "collector_runs",
    "track_positions",
    "position_payloads",
    "fix_lines",
    "crew_payloads",
    "landmarks",
]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int | None):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0.0:
            return 0.0
        return round(v, digits) if digits is not None else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int | None = None) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 3) if isinstance(v, float) else str(v)) for v in row)


def diff(spark_result, duck_result, digits: int | None = None, show: int = 5, rel: float | None = None) -> str:
    """Empty string when both results hold the same rows; else a short report.

    ``digits`` rounds doubles before comparing; ``rel`` instead matches rows
    in sorted order and compares doubles with that relative tolerance.
    """
    (scols, srows), (dcols, drows) = spark_result, duck_result
    if scols != dcols:
        return f"columns differ: {scols} vs {dcols}"
    if rel is not None:
        a = sorted((tuple(_norm(v, None) for v in r) for r in srows), key=_sort_key)
        b = sorted((tuple(_norm(v, None) for v in r) for r in drows), key=_sort_key)
        if len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)):
            return ""
        bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)][:show]
        return f"{len(a)} vs {len(b)} rows; first differences: {bad}"
    a, b = normalise(srows, digits), normalise(drows, digits)
    if a == b:
        return ""
    only_s, only_d = a - b, b - a
    lines = [f"{sum(only_s.values())} rows only in Spark, {sum(only_d.values())} only in DuckDB"]
    lines += ["  spark " + repr(r) for r in list(only_s)[:show]]
    lines += ["  duck  " + repr(r) for r in list(only_d)[:show]]
    return "\n".join(lines)
