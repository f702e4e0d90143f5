"""Bag comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duck_bag(sql: str, root) -> tuple[list[str], Counter]:
    """Run ``sql`` in DuckDB over the Parquet tables under ``root``."""
    import duckdb

    con = duckdb.connect()
    for path in sorted(root.glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, bag(cur.fetchall())


def diff_summary(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in Spark: {only_left}\nonly in reference: {only_right}"
