"""Compare a Spark result with a DuckDB reference query as unordered bags."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", f"{v:.9g}")
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    return ("str", str(v))


def spark_rows(df):
    import os as _os

    _os.environ.setdefault("TZ", "UTC")
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df, root: str, sql: str, allow_empty: bool = False):
    """The Spark DataFrame equals the DuckDB query result as a bag of rows."""
    cols, expected = duck(root, sql)
    got = spark_rows(df)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    if not allow_empty:
        assert expected, "reference result is empty"
    e = bag(expected)
    g = Counter(got)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
