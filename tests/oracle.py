"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value.asDict().values())
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows(df, digits: int = 9) -> list[tuple]:
    return sorted((_norm(tuple(r), digits) for r in df.collect()), key=repr)


def assert_same(df, folder: str, sql: str, digits: int = 9) -> None:
    names, expected = duck(folder, sql)
    assert df.columns == names, (df.columns, names)
    got = rows(df, digits)
    want = sorted((_norm(tuple(r), digits) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
