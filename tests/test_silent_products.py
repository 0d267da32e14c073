"""Silences of products while captures stream in, on captures made up for the test."""

import random
from datetime import datetime, timedelta

from vitrine.streaming.silence import read_silent_products, run_silent_products

START = datetime(2026, 1, 1)
SCHEMA = "url string, captured_at timestamp, http_status int, html string"


def plain_silences(captures):
    now, found = max(at for _, at, _, _ in captures), set()
    for url in {url for url, *_ in captures}:
        seen = sorted({at for u, at, status, html in captures if u == url and status == 200 and html})
        for last, again in zip(seen, seen[1:] + [None]):
            if (again or now) - last > timedelta(days=30):
                found.add((url.split("/dp/")[1], last, again))
    return found


def test_reports_follow_late_captures_and_restarts(spark, tmp_path):
    url = "https://shop.example/x/dp/B00000000{}".format
    day = lambda d: START + timedelta(days=d)
    draw = random.Random(9)
    batches = [
        [(url(1), day(0), 200, "x"), (url(2), day(0), 200, "x"), (url(3), day(0), 404, "x"), (url(4), day(0), 200, "x")],
        [(url(1), day(70), 200, "x"), (url(2), day(30), 200, "x"), (url(3), day(75), None, None), (url(1), day(70), 200, "x")],
        # The silence of the first product was none; that of the fourth is shorter, and one of two.
        [(url(1), day(28), 200, "x"), (url(1), day(50), 200, "x"), (url(4), day(35), 200, "x"), (url(4), day(40), 500, "x")],
        [(url(draw.randrange(5, 9)), day(draw.randrange(200)), draw.choice([200, 200, 404]), "x") for _ in range(40)],
        [(url(draw.randrange(5, 9)), day(draw.randrange(200)), 200, "x") for _ in range(10)],
    ]
    source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    arrived = []
    for rows in batches:
        arrived += rows
        frame = spark.createDataFrame(rows, SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(source)
        run_silent_products(spark, source, frame.schema, out, checkpoint)
        assert {tuple(r) for r in read_silent_products(spark, out).collect()} == plain_silences(arrived)
    feed = spark.read.parquet(f"{out}/reports").where("product_id = 'B000000001'").orderBy("batch_id", "withdrawn").collect()
    assert [(r.last_seen, r.seen_again, r.withdrawn) for r in feed][:2] == [(day(0), day(70), False), (day(0), None, True)]
