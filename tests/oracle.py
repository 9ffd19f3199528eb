"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import duckdb

TABLES = ("restaurants", "receipts", "weather", "profile_feed", "receipt_arrivals")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _coarse(x):
    if isinstance(x, float):
        return f"{x:.4g}"
    if isinstance(x, tuple):
        return "(" + ",".join(_coarse(y) for y in x) + ")"
    return repr(x)


def _key(row):
    return tuple((x is None, _coarse(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple], columns: list[str]) -> None:
    """Order-insensitive comparison; doubles agree to 1e-9 relative."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if not _close(ra, re_):
            diffs = [(c, x, y) for c, x, y in zip(columns, ra, re_) if not _close(x, y)]
            raise AssertionError(f"row {i} differs: {diffs}\nactual={ra}\nexpected={re_}")


def assert_matches_sql(df, tables: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables, sql)
    actual_cols, actual = spark_rows(df)
    assert actual_cols == cols, f"columns {actual_cols} != {cols}"
    assert_same_rows(actual, expected, cols)
