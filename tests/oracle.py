"""Compare Spark results with DuckDB statements over the same Parquet feeds."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in sorted(os.listdir(source_dir)):
        if name.endswith(".parquet"):
            path = os.path.join(source_dir, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, float)):
        return float(value)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 4) if isinstance(v, float) else v))
                 for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and (isinstance(a, float) or isinstance(b, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b and type(a) is type(b)


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]],
                     rel: float = 1e-9, abs_: float = 1e-9, ordered: bool = False,
                     last_digit: dict[str, float] | None = None) -> None:
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, (a_cols, e_cols)
    assert len(a_rows) == len(e_rows), (len(a_rows), len(e_rows))
    if not ordered:
        a_rows, e_rows = sorted(a_rows, key=_key), sorted(e_rows, key=_key)
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        for col, va, ve in zip(a_cols, ra, re_):
            allowed = (last_digit or {}).get(col, 0.0) * 1.01 + abs_
            assert _close(va, ve, rel, allowed), f"row {i} column {col}: {va!r} != {ve!r}\n{ra}\n{re_}"
