"""Helpers to compare a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "wardflow" / "plans" / "sql"
TABLES = ("observations", "unlabelled_observations", "outcomes", "model_scores", "export_lines",
          "customer", "orders", "lineitem")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 9 - int(math.floor(math.log10(abs(v)))) if v != 0 else 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return _norm(float(v))
    return v


def _sortable(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sortable)


def assert_same(df, sql: str, data_dir: str) -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows, column by column name."""
    cols, expected = duck_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols] or sorted(c.lower() for c in df.columns) == sorted(
        c.lower() for c in cols
    ), (df.columns, cols)
    lower = {c.lower(): c for c in df.columns}
    got = df.select(*[lower[c.lower()] for c in cols]).collect()
    got_n, exp_n = normalized(got), normalized(expected)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    bad = [(a, b) for a, b in zip(got_n, exp_n) if a != b]
    assert not bad, bad[:3]


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
