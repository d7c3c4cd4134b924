"""Comparison helpers: Spark results against DuckDB statements."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("trade_flows", "country_codes", "product_codes", "release_archives", "landed_lines")


def duckdb_rows(sql: str, folder: str, **files: str) -> tuple[list[str], list[tuple]]:
    """Columns and rows of `sql` over the tables in `folder`, or in `files` for
    those that it names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # Parquet statistics leave NaN out of a column's range; with them DuckDB
    # would decide that no value of the column is NaN.
    con.execute("SET disabled_optimizers = 'statistics_propagation'")
    for name in TABLES:
        path = files.get(name, f"{folder}/{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rounded(rows, digits):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(df, sql: str, folder: str, digits: int = 4, rel_tol: float = 1e-9, **files: str):
    """Multiset equality of rows, columns in order, floats compared closely."""
    cols, expected = duckdb_rows(sql, folder, **files)
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    mismatches = [(x, y) for x, y in zip(a, e) if not _row_close(x, y, rel_tol)]
    assert not mismatches, mismatches[:5]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "NaN" if math.isnan(v) else f"{round(v, 2):+030.2f}"))
        else:
            out.append((2, str(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v)))
    return out


def _row_close(x, y, rel_tol):
    for a, b in zip(x, y):
        if isinstance(a, float) or isinstance(b, float):
            if a is None or b is None:
                if a is not b:
                    return False
                continue
            if math.isnan(a) and math.isnan(b):
                continue
            if not math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6):
                return False
        else:
            if hasattr(b, "tzinfo") and b is not None and b.tzinfo is not None:
                b = b.replace(tzinfo=None)
            if a != b:
                return False
    return True
