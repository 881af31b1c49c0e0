"""Compare a Spark report with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

STAR = ("factsalesorder", "dimproduct", "dimcustomer", "dimdate")


def duckdb_rows(folder: str, sql: str, tables=STAR):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(df, folder: str, sql: str, ordered: bool = False, tables=STAR):
    names, expected = duckdb_rows(folder, sql, tables)
    assert df.columns == names, (df.columns, names)
    got = normalise([tuple(r) for r in df.collect()])
    expected = normalise(expected)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
