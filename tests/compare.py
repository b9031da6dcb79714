"""Order-insensitive comparison of Spark results with DuckDB results.

Floating-point aggregates depend on summation order, so doubles compare with
a relative tolerance; everything else compares exactly.
"""

from __future__ import annotations

import datetime as dt
import math

REL_TOL = 1e-7


def _norm(value):
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, float) and value == 0.0:
        return 0.0
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_repr(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else f"{value:.5g}"
    if isinstance(value, tuple):
        return tuple(_sort_repr(v) for v in value)
    return repr(value)


def _key(row):
    return tuple((v is None, type(v).__name__, _sort_repr(v)) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        b = float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return _same(b, a)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, duck_rows, ordered: bool = False):
    got = [tuple(_norm(v) for v in r) for r in spark_rows(spark_df)]
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w), f"{g} != {w}"
