"""Compare a Spark result with a DuckDB reference query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from lifecart.sources.schemas import TABLE_NAMES


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:020.6f}")
                 for v in row)


def assert_same_rows(spark_rows, duck_rows, columns, tol: float = 0.00005):
    """Multiset equality; floats may differ by half a unit of the fourth decimal."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if x is None or y is None:
                assert x is None and y is None, f"{c}: {x!r} vs {y!r} in {ra} / {rb}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), abs_tol=tol, rel_tol=1e-9), \
                    f"{c}: {x!r} vs {y!r} in {ra} / {rb}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r} in {ra} / {rb}"
