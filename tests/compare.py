"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

from screenmart.schemas import TABLES

DIGITS = 9


def _norm(value):
    if isinstance(value, Decimal):
        return round(float(value), DIGITS)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, DIGITS)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def duckdb_rows(folder: str, sql: str, extra_tables=()) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in tuple(TABLES) + ("dump_lines",) + tuple(extra_tables):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, extra_tables=()) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql, extra_tables)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_norm, d_norm = normalise(s_rows), normalise(d_rows)
    assert len(s_norm) == len(d_norm), (len(s_norm), len(d_norm))
    for a, b in zip(s_norm, d_norm):
        assert a == b, (a, b)
