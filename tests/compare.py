"""Order-insensitive comparison of result rows, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (2, f"{value + 0.0:.9g}")
    if isinstance(value, (int, Decimal)):
        return (3, f"{float(value) + 0.0:.15g}")
    if isinstance(value, (dt.date, dt.datetime)):
        return (4, value.isoformat())
    return (5, str(value))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=lambda r: tuple(_key(v) for v in r))
    e_sorted = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    for i, (a, e) in enumerate(zip(a_sorted, e_sorted)):
        assert len(a) == len(e), f"{label}: row width {len(a)} vs {len(e)}"
        for va, ve in zip(a, e):
            assert _same(va, ve), f"{label}: row {i} differs:\n  got      {a}\n  expected {e}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
