"""Order-insensitive comparison of query results with a tolerance on doubles."""

from __future__ import annotations

import math


def plain(v):
    """Python lists, tuples and scalars from Spark rows or DuckDB values."""
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(plain(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(plain(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if hasattr(v, "tolist"):
        return plain(v.tolist())
    return v


def sort_key(v, places: int = 4):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan" if math.isnan(v) else f"{round(v, places) + 0.0:.{places}f}")
    if isinstance(v, tuple):
        return (2, tuple(sort_key(x, places) for x in v))
    return (3, repr(v))


def close(a, b, tol: float = 1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def same_rows(got: list, want: list, tol: float = 1e-6):
    """``(ok, first mismatching pair)`` comparing two row lists as multisets."""
    a = sorted((plain(tuple(r)) for r in got), key=sort_key)
    b = sorted((plain(tuple(r)) for r in want), key=sort_key)
    if len(a) != len(b):
        return False, (len(a), len(b))
    for x, y in zip(a, b):
        if not close(x, y, tol):
            return False, (x, y)
    return True, None
