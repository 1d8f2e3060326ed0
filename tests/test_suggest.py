"""Chart suggestions against plain Python."""

import math
from itertools import combinations

import pytest

from chartframe.jobs.profile_jobs import suggest_charts as suggest_for_datasets
from chartframe.plans.suggest import suggest_charts


def mean(values):
    return math.fsum(values) / len(values)


def squares(values):
    m = mean(values)
    return math.fsum((v - m) ** 2 for v in values)


def strength_of_numbers(rows):
    xs, ys = zip(*rows) if rows else ((), ())
    if len(set(xs)) < 2 or len(set(ys)) < 2:
        return None
    mx, my = mean(xs), mean(ys)
    return math.fsum((x - mx) * (y - my) for x, y in rows) ** 2 / (squares(xs) * squares(ys))


def strength_of_groups(rows):
    groups = {}
    for x, y in rows:
        groups.setdefault(x, []).append(y)
    if len(rows) in (0, 1, len(groups)) or len({y for _, y in rows}) < 2:
        return None
    within = math.fsum(map(squares, groups.values())) / (len(rows) - len(groups))
    return max(0.0, 1 - within / (squares([y for _, y in rows]) / (len(rows) - 1)))


def expected(rows, numbers, groups):
    def pairs(x, y):
        real = [(r[x], float(r[y])) for r in rows if r[x] is not None and r[y] is not None and math.isfinite(r[y])]
        return [p for p in real if not isinstance(p[0], float) or math.isfinite(p[0])]

    made = {(x, y): ("scatter", pairs(x, y), strength_of_numbers) for x, y in combinations(numbers, 2)}
    made |= {(x, y): ("box", pairs(x, y), strength_of_groups) for x in groups for y in numbers}
    return {names: (chart, len(own), score(own)) for names, (chart, own, score) in made.items()}


def check(got, want):
    assert {(r.column_x, r.column_y) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        chart, n, strength = want[r.column_x, r.column_y]
        assert (r.chart, r.n) == (chart, n)
        assert (r.strength is None) == (strength is None), r
        assert strength is None or r.strength == pytest.approx(strength, rel=1e-6, abs=1e-9)
    ranked = sorted(got, key=lambda r: (r.strength is None, -(r.strength or 0), r.column_x, r.column_y))
    assert [r.position for r in ranked] == list(range(1, len(got) + 1))


def test_pairs_with_odd_values(spark):
    long = "a text longer than the longest key " * 3
    rows = [
        (float(i % 7) if i % 5 else math.nan, i * i, 0.1, None, "abc"[i % 3] if i % 4 else None, i % 2 == 0, long + str(i % 2))
        for i in range(40)
    ]
    rows += rows[:9] + [(math.inf, None, 0.1, None, "", None, long)]
    schema = "`a.b` double, big long, same double, none int, c string, flag boolean, long string"
    got = suggest_charts(spark.createDataFrame(rows, schema)).collect()
    names = ["a.b", "big", "same", "none", "c", "flag", "long"]
    check(got, expected([dict(zip(names, r)) for r in rows], names[:4], names[4:]))


def test_empty_table(spark):
    got = suggest_charts(spark.createDataFrame([], "a int, b double, c string")).collect()
    assert {(r.column_x, r.column_y, r.n, r.strength) for r in got} == {("a", "b", 0, None), ("c", "a", 0, None), ("c", "b", 0, None)}


def test_listings(spark, small_dir):
    made = suggest_for_datasets(spark, small_dir).where("dataset = 'car_listings'").drop("dataset").collect()
    rows = [r.asDict() for r in spark.read.parquet(f"{small_dir}/car_listings.parquet").collect()]
    numbers = ["listing_id", "price", "engine_size", "model_year", "mileage_km"]
    groups = [c for c in ("brand", "model", "fuel") if len({r[c] for r in rows}) < len(rows) / 2]
    check(made, expected(rows, numbers, groups))
