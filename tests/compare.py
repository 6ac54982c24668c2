"""Order-insensitive comparison of result rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    # Floats last and coarsely, so rows that differ only in rounding sort together.
    exact = tuple((0, repr(v)) for v in row if not isinstance(v, float))
    approx = tuple(round(v, 2) for v in row if isinstance(v, float))
    return exact, approx


def same_rows(expected, got, rel=1e-9, abs_tol=1e-6):
    """Return (ok, message): equal multisets of rows, doubles compared approximately."""
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_sort_key)
    if len(e) != len(g):
        return False, f"row count {len(g)} != expected {len(e)}"
    for a, b in zip(e, g):
        if len(a) != len(b):
            return False, f"width differs: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""
