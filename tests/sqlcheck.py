"""Compare a DataFrame with the rows of a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb


def duck_rows(folder: str, sql: str, **views) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    for name, df in views.items():
        con.register(name, df.toArrow())
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(df, folder: str, sql: str, **views) -> int:
    """Same column names in the same order and the same multiset of rows.

    ``views`` are DataFrames that the statement reads by name beside the stored tables.
    """
    cols, expected = duck_rows(folder, sql, **views)
    assert list(df.columns) == list(cols)
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}"
    )
    return sum(want.values())
