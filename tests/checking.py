"""Comparison helpers shared by the tests: DuckDB over the same tables, row bags."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "listings",
    "listing_lines",
    "landed_files",
    "category_extracts",
    "report_store",
    "report_publications",
    "report_versions",
    "category_requests",
]


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection holding every table of ``data_dir``.

    The tables are loaded rather than viewed: DuckDB's Parquet statistics
    leave NaN out, so a pushed-down filter can skip rows holding NaN.
    """
    if data_dir not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(data_dir, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{path}')")
        _DUCK[data_dir] = con
    return _DUCK[data_dir]


class Rows:
    """Result rows as plain Python values, with their column names."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)

    def column(self, name: str) -> list:
        i = self.columns.index(name)
        return [r[i] for r in self.rows]


def sql_rows(data_dir: str, sql: str) -> Rows:
    cur = duck(data_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, [tuple(r) for r in cur.fetchall()])


def spark_rows(df) -> Rows:
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def _norm(v):
    if v is None:
        return ("<null>",)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return ("<nan>",)
        return round(v, 9)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def row_bag(rows: Rows, cols: list[str]) -> Counter:
    idx = [rows.columns.index(c) for c in cols]
    bag: Counter = Counter()
    for rec in rows.rows:
        bag[tuple(_norm(rec[i]) for i in idx)] += 1
    return bag


def assert_same_rows(actual: Rows, expected: Rows, cols: list[str] | None = None) -> None:
    """Order-insensitive multiset comparison on ``cols`` (default: all)."""
    cols = cols or list(expected.columns)
    a, e = row_bag(actual, cols), row_bag(expected, cols)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
