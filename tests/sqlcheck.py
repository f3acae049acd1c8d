"""Compare a DataFrame with DuckDB SQL over the same node tables."""

from __future__ import annotations

import os

import duckdb

NODE_TABLES = ["node_registry", "chapters", "beneficiaries", "projects", "services", "funds",
               "staff", "deliveries", "service_arrivals"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per node table of ``root``."""
    con = duckdb.connect()
    for t in NODE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(v):
    return (0, "") if v is None else (1, v)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(_key(v) for v in r))


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False) -> None:
    """The DataFrame holds the same rows (and names) as ``sql`` over ``root`` in DuckDB."""
    con = duck(root)
    rel = con.sql(sql)
    assert df.columns == list(rel.columns), (df.columns, rel.columns)
    expected = rel.fetchall()
    got = rows_of(df)
    if not ordered:
        expected, got = sorted_rows(expected), sorted_rows(got)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert tuple(g) == tuple(e), (g, e)
