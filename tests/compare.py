"""Compare a Spark DataFrame with rows from DuckDB as multisets, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from costlake.sources.tables import BILLING_TABLES


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in BILLING_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def _key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    cols, duck = duck_rows(folder, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    mine = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    theirs = sorted((tuple(_norm(v) for v in r) for r in duck), key=_key)
    assert len(mine) == len(theirs), (len(mine), len(theirs))
    for a, b in zip(mine, theirs):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
