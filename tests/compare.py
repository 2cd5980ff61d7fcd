"""Order-insensitive comparison of result sets with float tolerance."""

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except Exception:
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__ if x is not None else ""), round(x, 6) if isinstance(x, float) else x)
                 for x in row)


def rows_equal(a, b, rel=1e-6, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def normalise(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            v = _norm(v)
            if isinstance(v, int) and not isinstance(v, bool):
                v = float(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, round(x, 4) if isinstance(x, float) else (str(x) if x is not None else "")) for x in r))


def diff(spark_rows, oracle_rows, limit=5):
    """Return a list of differences (empty when equal as multisets)."""
    a, b = normalise(spark_rows), normalise(oracle_rows)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs oracle {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(rows_equal(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x}\n oracle {y}")
            if len(problems) >= limit:
                break
    return problems
