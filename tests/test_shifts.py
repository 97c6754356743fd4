"""Level shifts, against trying every cut of a series."""

import random
from itertools import combinations

from claimsbook.operators.shifts import best_cut
from claimsbook.plans import expenses


def every_cut(x: list[float]) -> list[int]:
    found = []
    for shifts in (c for k in range(len(x) // 4) for c in combinations(range(4, len(x) - 3), k)):
        edges = [0, *shifts, len(x)]
        parts = [x[a:b] for a, b in zip(edges, edges[1:])]
        if min(map(len, parts)) >= 4:
            found.append((sum(sum((v - sum(p) / len(p)) ** 2 for v in p) + 0.25 for p in parts), len(parts), list(shifts)))
    least = min(cost for cost, _, _ in found)
    return min(rest for cost, *rest in found if cost < least + 1e-9)[1]


def test_equals_every_cut():
    draw = random.Random(2)
    for size in range(8, 18):
        for _ in range(15):
            level = [draw.choice((0, 1, 3)) for _ in range(5)]
            x = [level[k // 4] + draw.choice((0, 0, draw.random() / 2)) for k in range(size)]
            assert best_cut(x) == every_cut(x)
    assert best_cut([1.0] * 4 + [9.0] * 3) == []
    # Two cuts of equal cost: the earlier shift wins.
    assert best_cut([0, 0, 0, 0, 1, 2, 2, 2, 2]) == [4]


def test_levels_of_the_table(spark, sf001):
    rows = {}
    for r in expenses.expenses(spark, sf001).collect():
        if r.amount > 0:
            rows.setdefault(r.tax_id, []).append((r.year, r.quarter, float(r.amount)))
    got = expenses.expense_level_shifts(spark, sf001).collect()
    from math import log

    series = {t: sorted(s) for t, s in rows.items() if len(s) >= 8}
    want = {(t, *s[k][:2]) for t, s in series.items() for k in best_cut([log(a) for _, _, a in s])}
    assert {(r.tax_id, r.year, r.quarter) for r in got} == want and want
