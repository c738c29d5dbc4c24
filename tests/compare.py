"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLE_NAMES = (
    "locations", "vehicles", "customers", "equipment_inventory", "rentals",
    "rental_equipment", "maintenance_events", "vehicle_telemetry", "tracker_readings",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((2, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        elif isinstance(v, Decimal):
            out.append((1, f"{float(v):.12g}"))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, Decimal) and isinstance(b, Decimal):
        return a == b
    return a == b


def diff_rows(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when they match)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n   sql {b}")
            if len(problems) >= limit:
                break
    return problems
