"""Comparing a Spark result with the same question asked of DuckDB."""

import datetime
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        if v == 0:
            return (2, 0.0)
        return (2, float(f"{v:.9g}"))
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2**53 else (2, v)
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return (4, v.isoformat())
    return (5, str(v))


def normalise(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, con, sql, columns=None):
    """The Spark frame and the DuckDB query give the same multiset of rows."""
    got = spark_rows(df)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = res.fetchall()
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    assert df.columns == want_cols, (df.columns, want_cols)
    g, w = normalise(got), normalise(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"\nspark:  {a}\nduckdb: {b}"
