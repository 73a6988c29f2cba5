"""Comparing Spark results with DuckDB and with plain Python."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb


def normalize(value):
    """A hashable, comparable form of a result value (lists and rows become tuples)."""
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def rows_of(df) -> list[tuple]:
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(data_dir, name)}'")
    return sorted((normalize(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)
