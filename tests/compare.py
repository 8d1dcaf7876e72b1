"""Row-set comparison of a Spark result with rows from reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, ref_rows, digits: int = 6, ordered: bool = False):
    a = [tuple(_norm(v, digits) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, digits) for v in r) for r in ref_rows]
    if ordered:
        assert a == b
        return
    ca, cb = Counter(a), Counter(b)
    missing = list((cb - ca).elements())[:5]
    extra = list((ca - cb).elements())[:5]
    assert ca == cb, f"{len(a)} vs {len(b)} rows; missing {missing}; extra {extra}"
