"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return (2, int(v))
    return (2, v)


def _rows(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if a[0] != b[0]:
        return False
    x, y = a[1], b[1]
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return False


def assert_same(spark_df, folder: str, sql: str, rel: float = 1e-9) -> int:
    got = spark_df.collect()
    names, want = duck(folder, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    g, w = _rows(got), _rows(want)
    for a, b in zip(g, w):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
    return len(got)
