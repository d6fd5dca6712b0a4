"""Comparing query results with each other and with DuckDB over the stored tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

CRASH_AND_STATUS_TABLES = (
    "crash_units", "crash_persons", "crash_charges", "crash_damages", "crash_endorsements",
    "crash_restrictions", "run_steps", "run_log", "run_events",
)


def duck(base_dir: str, sql: str):
    """Run ``sql`` in DuckDB over views of the stored tables under ``base_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CRASH_AND_STATUS_TABLES:
        path = Path(base_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm_value(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows):
    return [tuple(norm_value(v) for v in row) for row in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = norm_rows(actual), norm_rows(expected)
    if not ordered:
        a, e = sorted(a, key=sort_key), sorted(e, key=sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}: {a[:5]} vs {e[:5]}"
    assert a == e
