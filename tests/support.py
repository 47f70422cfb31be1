"""Helpers shared by the tests: table folders, DuckDB reference runs, row comparison."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

TABLES = ("trip_points", "start_centers", "point_lines", "stream_lines", "hash_params", "probe_items")


def data_dir(scale: str) -> str:
    """The folder of one scale (``sf0.01``, ``odd`` ...) under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL with DuckDB over the folder's tables, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two row sets, ignoring order; floats within a relative tolerance."""
    g = [tuple(_norm(v) for v in r) for r in got]
    w = [tuple(_norm(v) for v in r) for r in want]
    if len(g) != len(w):
        return False, f"{len(g)} rows, expected {len(w)}"

    def sort_key(r):
        return tuple((0, 0) if v is None else ((1, round(v, 6)) if isinstance(v, float) else (1, v)) for v in r if not isinstance(v, tuple))

    g.sort(key=sort_key)
    w.sort(key=sort_key)
    for a, b in zip(g, w):
        if not _close(a, b, rel):
            return False, f"row {a} differs from {b}"
    return True, ""
