"""Rows of Spark and DuckDB results in a form that compares."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = (
    "class_schedule", "exam_schedule", "dept_enrolment", "schedule_lines", "enrolment_updates",
    "rooms", "section_caps", "registrations",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """A hashable, engine-neutral form of one value."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows(df) -> list[tuple]:
    """Rows of a Spark DataFrame, normalised, in their order."""
    return [tuple(norm(v) for v in r) for r in df.collect()]


def sql_rows(con, query: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in con.execute(query).fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(map(repr, a)) == sorted(map(repr, b))
