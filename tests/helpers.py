import math


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 4)
    return v


def _order(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def as_multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_order)


def assert_same_rows(got, want, tol=1e-6):
    g, w = as_multiset(got), as_multiset(want)
    assert len(g) == len(w), f"{len(g)} rows vs {len(w)}"
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert x == y or abs(x - y) <= tol * max(1.0, abs(x), abs(y)), (a, b)
            else:
                assert x == y, (a, b)


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}
