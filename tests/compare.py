"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def canonical(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, data_dir: str, sql: str, tables: list[str]):
    cols, expected = duckdb_rows(data_dir, sql, tables)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, b = canonical(got), canonical(expected)
    if a != b:
        missing = [r for r in b if r not in set(a)][:5]
        extra = [r for r in a if r not in set(b)][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; missing {missing}; extra {extra}")
