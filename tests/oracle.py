"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os
from collections.abc import Iterable

import duckdb

TABLES = ["claim_records", "claim_reversals", "pharmacy_directory", "metric_reports", "batch_totals", "claim_batches", "reversal_batches", "pharmacy_files"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_plain(v) for v in row) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_plain(v) for v in row) for row in df.collect()]


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if hasattr(v, "is_integer") and not isinstance(v, float):
        return float(v)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, f"{v:.6e}" if v else "0")
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, int):
        return (1, f"{float(v):.6e}" if v else "0")
    if isinstance(v, tuple):
        return (3, tuple(_sort_key(x) for x in v))
    if isinstance(v, (datetime.datetime, datetime.date)):
        return (4, v.isoformat())
    return (5, str(v))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return fa == fb or abs(fa - fb) <= rel * max(abs(fa), abs(fb))
    return a == b


def mismatches(expected: Iterable[tuple], actual: Iterable[tuple], rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows, floats compared with ``rel`` tolerance."""
    e = sorted(expected, key=_sort_key)
    a = sorted(actual, key=_sort_key)
    out = []
    if len(e) != len(a):
        out.append(f"row count: expected {len(e)}, got {len(a)}")
    for x, y in zip(e, a):
        if not _close(x, y, rel):
            out.append(f"expected {x} got {y}")
            if len(out) >= limit:
                break
    return out
