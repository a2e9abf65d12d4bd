"""Order-insensitive comparison of result rows, NaN-aware, with a float tolerance."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    return v


def bag(rows, digits: int = 6):
    return Counter(tuple(_norm(v, digits) for v in (tuple(r) if not isinstance(r, tuple) else r)) for r in rows)


def assert_same_bag(actual, expected, digits: int = 6):
    a, e = bag(actual, digits), bag(expected, digits)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"bags differ: {sum((e - a).values())} missing e.g. {missing}; "
                             f"{sum((a - e).values())} extra e.g. {extra}")
