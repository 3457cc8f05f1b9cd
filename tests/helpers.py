"""Comparison helpers: rows as hashable tuples with JSON compared as parsed JSON."""

from __future__ import annotations

import datetime as dt
import json
import math


def _norm_json(text):
    if text is None:
        return None
    return json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows, columns, json_columns=()):
    """Sorted tuples of `columns` from dict-like rows."""
    out = []
    for r in rows:
        d = r if isinstance(r, dict) else r.asDict()
        out.append(tuple(_norm_json(d[c]) if c in json_columns else _norm(d[c]) for c in columns))
    return sorted(out, key=repr)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _maybe_json(v):
    if isinstance(v, str):
        try:
            return "J:" + json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return v
    return _norm(v)


def normalize_any(rows, columns):
    """Like `normalize`, comparing every string that is valid JSON as parsed JSON."""
    out = []
    for r in rows:
        d = r if isinstance(r, dict) else r.asDict()
        out.append(tuple(_maybe_json(d[c]) for c in columns))
    return sorted(out, key=repr)
