"""Change rates and the division of visits, on prices made up for the test."""

import math
import random
from datetime import datetime, timedelta

import numpy as np

from vitrine.plans import recapture


def likelihood(rate, intervals):
    return math.log(rate) - 7 * rate + sum(math.log(-math.expm1(-rate * d)) if changed else -rate * d for d, changed in intervals)


def test_rates_are_the_most_likely_and_visits_the_best(spark):
    draw, start, captures = random.Random(7), datetime(2026, 3, 1), []
    for product, rate in enumerate([0.01, 0.1, 0.3, 1, 5, 40]):
        at, amount = 0.0, 1
        for _ in range(60):
            gap = draw.expovariate(1.0)
            at, amount = at + gap, amount + (draw.random() < -math.expm1(-rate * gap))
            captures.append((f"p{product}", start + timedelta(days=at), len(captures), amount))
    captures += [("p0", captures[3][1], 1000, 77), ("p0", captures[3][1], 999, 78), ("once", start, 1001, 5)]
    priced = spark.createDataFrame(captures, "product_id string, captured_at timestamp, snapshot_id long, amount long")
    products = spark.createDataFrame([(f"p{i}",) for i in range(6)] + [("once",), ("never",)], "product_id string")
    plan = {r.product_id: r for r in recapture.recapture_plan(recapture.change_rates(products, recapture.price_intervals(priced))).collect()}
    assert len(plan) == 8 and plan["once"].change_rate == plan["never"].change_rate == 1 / 7
    assert plan["once"].visits_per_day == plan["never"].visits_per_day
    for product in (f"p{i}" for i in range(6)):
        moments = {}
        for p, at, i, amount in sorted(captures, key=lambda c: c[2]):
            if p == product:
                moments[at] = amount
        ordered = sorted(moments.items())
        intervals = [((b - a).total_seconds() / 86_400, x != y) for (a, x), (b, y) in zip(ordered, ordered[1:])]
        own = plan[product]
        assert (own.n_intervals, own.n_changed) == (59, sum(c for _, c in intervals))
        best = likelihood(own.change_rate, intervals)
        assert all(likelihood(own.change_rate * f, intervals) < best for f in (0.999, 1.001))
    rates = np.array([r.change_rate for r in plan.values()])
    given = np.array([r.visits_per_day for r in plan.values()])
    fresh = lambda f: float(np.sum(np.where(f > 0, f / rates * -np.expm1(-rates / np.maximum(f, 1e-300)), 0)))
    assert math.isclose(given.sum(), 8 / 7, rel_tol=1e-9) and math.isclose(fresh(given), sum(r.freshness for r in plan.values()))
    assert fresh(given) > fresh(np.full(8, 1 / 7))
    for i in range(8):  # no visit is worth more elsewhere
        for j in range(8):
            moved = given.copy()
            step = min(1e-4, moved[i])
            moved[i] -= step
            moved[j] += step
            assert fresh(moved) <= fresh(given) + 1e-12


def test_no_products_need_no_visits(spark):
    rates = spark.createDataFrame([], "product_id string, n_intervals long, n_changed long, change_rate double")
    assert recapture.recapture_plan(rates).count() == 0
