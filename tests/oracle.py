"""Comparison of a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["ontime", "ontime_csv_lines", "ontime_feed", "carriers", "airports", "planes"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    names, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    want = normalized(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:3]
