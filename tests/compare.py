"""Comparison of a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ("reviews", "products", "product_feed", "product_text", "rating_examples", "embeddings", "documents")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is not None and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6))) if isinstance(x, float) else (1, repr(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, tol: float = 1e-9):
    """Rows match one to one after sorting, floats within a relative tolerance."""
    a = sorted((_norm(tuple(r)) for r in spark_rows), key=_key)
    b = sorted((_norm(tuple(r)) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, tol), f"rows differ:\n spark     {x}\n reference {y}"
