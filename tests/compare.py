"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("order_lines", "employee_records", "order_feed_text", "product_catalog")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalise(got), normalise(expected)
        if g != e and not _close(got, expected):
            only_g = list((g - e).items())[:5]
            only_e = list((e - g).items())[:5]
            raise AssertionError(f"rows differ: spark-only {only_g} duckdb-only {only_e}")


def _key(row) -> tuple:
    return tuple("" if isinstance(v, float) else repr(_norm(v)) for v in row)


def _close(got, expected) -> bool:
    """Row multisets equal up to float rounding: pair rows by their non-float
    values and compare floats with a relative tolerance."""
    if len(got) != len(expected):
        return False
    for a, b in zip(sorted(got, key=_key), sorted(expected, key=_key)):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif _norm(x) != _norm(y):
                return False
    return True
