"""Comparison of Spark results with reference SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

TABLES = ["merchants", "txns", "merchant_batches", "txn_batches", "merchant_deletions"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("n", str(Decimal(repr(v)).normalize()))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(Decimal(v)))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("~", "")
    return ("s", str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _from_spark(v):
    """PySpark collects timestamps as naive local times; express them as naive UTC."""
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return [_from_spark(x) for x in v]
    return v


def assert_same_rows(spark_df, con, sql, ordered: bool = False):
    got = [tuple(_from_spark(v) for v in r) for r in spark_df.collect()]
    expected = con.execute(sql).fetchall()
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalized(got), normalized(expected)
        for a, b in zip(g, e):
            assert a == b, f"got {a}\nexpected {b}"
