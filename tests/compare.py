"""Helpers that turn Spark rows and brute-force tuples into comparable multisets."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import Row


def plain(v):
    if isinstance(v, Row):
        return {k: plain(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        return {k: plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [plain(x) for x in v]
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def freeze(v):
    if isinstance(v, dict):
        return tuple(sorted((k, freeze(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(freeze(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def spark_rows(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        t = []
        for c in cols:
            v = plain(r[c])
            if c in json_cols and v is not None:
                v = json.loads(v)
            t.append(v)
        out.append(t)
    return out


def brute_rows(rows, cols, json_cols=()):
    out = []
    for r in rows:
        t = list(r)
        for i, c in enumerate(cols):
            if c in json_cols and t[i] is not None:
                t[i] = json.loads(t[i])
        out.append(t)
    return out


def multiset(rows):
    return Counter(freeze(list(r)) for r in rows)


def diff(got, want, limit=5):
    """Return a short description of the difference between two multisets, or ''."""
    g, w = multiset(got), multiset(want)
    if g == w:
        return ""
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"got {sum(g.values())} rows, want {sum(w.values())}; extra {extra}; missing {missing}"


def keyed_diff(got, want, nkey=2, limit=3):
    """Pairs of differing rows that share their first ``nkey`` values."""
    g = {tuple(freeze(list(r))[:nkey]): freeze(list(r)) for r in got}
    w = {tuple(freeze(list(r))[:nkey]): freeze(list(r)) for r in want}
    out = []
    for k in g:
        if k in w and g[k] != w[k]:
            a, b = g[k], w[k]
            out.append([(i, x, y) for i, (x, y) in enumerate(zip(a, b)) if x != y])
            if len(out) >= limit:
                break
    return out
