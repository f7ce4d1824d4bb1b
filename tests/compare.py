"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _num(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_num(_norm(x)) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_num(_norm(x)) for x in r) for r in cur.fetchall())


def assert_same(df, con, sql: str, ordered: bool = False):
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
    if ordered:
        got_list = [tuple(_num(_norm(x)) for x in r) for r in df.collect()]
        exp_list = [tuple(_num(_norm(x)) for x in r) for r in con.execute(sql).fetchall()]
        assert got_list == exp_list
