"""Row-multiset comparison of a Spark result with an independent statement of it."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(x) if not isinstance(x, (int, float)) else
                  (round(x, 6) if isinstance(x, float) else x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if a == b:
            return True
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300) or abs(a - b) <= 1e-9
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in cur.fetchall()]


def assert_same_rows(got, want, rel=1e-9, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel)]
    assert not bad, f"{label}: {len(bad)} differing rows, first: {bad[0]}"
