"""Prices at a moment and price bands against plain versions, on captures made up for the test."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np

from vitrine.operators.extract import Rule
from vitrine.plans import prices
from vitrine.plans.captures import rule_match_rates


def test_price_when_listed_equals_a_lookup(spark):
    draw, start = random.Random(5), datetime(2026, 3, 1)
    moment = lambda: start + timedelta(hours=6 * draw.randrange(80))
    captures = [(draw.choice("aaab"), moment(), i, Decimal(draw.randrange(1, 9))) for i in range(150)]
    entries = [(f, p, "mobile", draw.choice(["a", "b", "c", None]), written) for f in range(40) for written in [moment()] for p in range(3)]
    entries.append((99, 1, "mobile", "a", start - timedelta(days=1)))
    got = prices.price_when_listed(
        spark.createDataFrame(entries, "file_id long, position long, category string, product_id string, written_at timestamp"),
        spark.createDataFrame(captures, "product_id string, captured_at timestamp, snapshot_id long, amount decimal(14,2)"),
    )
    want = []
    for file, position, category, product, written in entries:
        known = [(at, i, amount) for p, at, i, amount in captures if p == product and at <= written]
        at, i, amount = max(known, default=(None, None, None))
        want.append((file, position, category, product, i, at, amount))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_bands_come_from_stored_days(spark, tmp_path):
    draw, table = random.Random(6), str(tmp_path)
    days = [date(2026, 3, 30) + timedelta(i) for i in range(5)]
    history = [(f"p{i}", day, Decimal(draw.randrange(100, 99999)) / 100) for day in days for i in range(1 + 900 * (day.day % 2))]
    schema = "product_id string, day date, last_amount decimal(14,2)"
    categories = spark.createDataFrame([(f"p{i}", c) for i in range(901) for c in ("all", "even")[: 2 - i % 2]], "product_id string, category string")
    prices.store_daily_prices(spark.createDataFrame([(p, d, a + 7) for p, d, a in history], schema), categories, table)
    for part in (days[:2], days[2:]):  # days are replaced, each on its own
        prices.store_daily_prices(spark.createDataFrame([h for h in history if h[1] in part], schema), categories, table)
    rows = prices.price_bands(spark, table).collect()
    assert len(rows) == 2 * (5 + 1 + 2)
    for r in rows:
        starts = {"day": lambda d: d, "week": lambda d: d - timedelta(d.weekday()), "month": lambda d: d.replace(day=1)}
        own = sorted(a for p, d, a in history if starts[r.period](d) == r.period_start and (r.category == "all" or int(p[1:]) % 2 == 0))
        assert r.n == len(own)
        for q, price in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, a in enumerate(own, 1) if a == price]
            assert min(abs(i - math.ceil(q * r.n)) for i in ranks) <= 0.01 * r.n


def test_the_index_compares_products_with_themselves(spark):
    draw, monday = random.Random(7), date(2026, 3, 2)
    level, trend = {p: draw.uniform(10, 900) for p in range(30)}, [1, 1.1, 0.9, 1.4, 1, 1.2, 1.3]
    seen = {(p, w) for p in range(30) for w in draw.sample(range(4) if p % 2 else range(4, 7), 2)} | {(50, 0), (51, 6), (52, 5), (52, 4)}
    days = [(f"p{p}", monday + timedelta(7 * w + d), Decimal(round(level.get(p, 5) * trend[w] * draw.uniform(0.8, 1.2), 2)).quantize(Decimal("0.01"))) for p, w in sorted(seen) for d in (0, 6)]
    days.append(("p50", monday + timedelta(2), Decimal(0)))
    categories = [(p, "all") for p in {p for p, _, _ in days}] + [("p52", "one"), ("p50", "one"), ("unseen", "one")]

    def index(days):
        history = spark.createDataFrame(days, "product_id string, day date, last_amount decimal(14,2)")
        rows = prices.price_index(history, spark.createDataFrame(categories, "product_id string, category string")).collect()
        assert len(rows) == len({(r.category, r.week) for r in rows})
        return {(r.category, (r.week - monday).days // 7): (r.n_products, (r.base_week - monday).days // 7, r.price_index) for r in rows}

    got = index(days)
    # The same fit with a column for every product and every week but the first of each linked group.
    cells = sorted(seen)
    products = sorted({p for p, _ in cells})
    design, logs = np.zeros((len(cells), len(products) + 7)), np.zeros(len(cells))
    for row, (p, w) in enumerate(cells):
        design[row, products.index(p)] = 1
        design[row, len(products) + w] = w not in (0, 4)
        own = [float(a) for q, d, a in days if q == f"p{p}" and (d - monday).days // 7 == w and a]
        logs[row] = math.log(sum(own) / len(own))
    fitted = np.linalg.lstsq(design, logs)[0][len(products) :]
    for w in range(7):
        n, base, value = got["all", w]
        assert (n, base) == (sum(v == w for _, v in cells), 0 if w < 4 else 4)
        assert math.isclose(value, 100 * math.exp(fitted[w]), rel_tol=1e-9)
    assert {w: got["one", w][:2] for w in (0, 4, 5)} == {0: (1, 0), 4: (1, 4), 5: (1, 4)} and len(got) == 10
    # A product priced in a single week, or one that costs three times as much throughout, moves nothing.
    changed = index([(p, d, a * 3 if p == "p3" else a) for p, d, a in days if p != "p51"])
    assert all(math.isclose(changed[k][2], got[k][2], rel_tol=1e-3) for k in got)
    assert index([]) == {}


def test_a_rule_that_stops_matching_shows(spark):
    row = "<table id=t><tr><td class=k>a<tr><td>b</table>"
    pages = [(1, datetime(2026, 3, 1), 200, row + "<h1></h1>"), (1, datetime(2026, 3, 1), 200, row + "<h1></h1>"), (2, datetime(2026, 3, 1), None, row)]
    pages += [(3, datetime(2026, 3, 2), 200, row.replace("id=t", "id=u") + "<p class=k>"), (4, datetime(2026, 3, 2), 404, row), (5, datetime(2026, 3, 3), 200, None)]
    snapshots = spark.createDataFrame(pages, "snapshot_id long, captured_at timestamp, http_status int, html string")
    rules = [Rule(1, "title", "h1", "attr:id"), Rule(2, "rows.key", ".k", "text", "#t > tbody > tr")]
    got = {(r.rule_id, r.day.day): (r.n_pages, r.n_matched, r.match_rate) for r in rule_match_rates(snapshots, rules).collect()}
    assert got == {(1, 1): (2, 1, 0.5), (1, 2): (1, 0, 0.0), (2, 1): (2, 2, 1.0), (2, 2): (1, 0, 0.0)}
