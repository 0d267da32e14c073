"""Jobs over extracted product rows, on rows made up for the test."""

from datetime import datetime

from vitrine.plans.products import best_buys, brand_summary, spec_pivot
from vitrine.plans.reviews import review_duplicates

A, B = "https://shop.example/a/dp/B000000001", "https://shop.example/b/dp/B000000002"


def test_best_buys_against_every_other_product(spark):
    offers = [("1.00", 3.0), ("1.00", 3.0), ("1.00", 2.0), ("2.00", 3.0), ("3.00", 4.5), ("4.00", 4.0), ("5.00", 5.0), (None, 5.0), ("0.50", None)]
    rows = [
        ("mobile", f"https://shop.example/x/dp/B00000000{i}", "ok", datetime(2026, 3, 1), i, p and f"₹ {p}", s and f"{s} out of 5 stars", f"t{i}")
        for i, (p, s) in enumerate(offers)
    ]
    schema = "category string, url string, status string, captured_at timestamp, snapshot_id bigint, final_price string, total_rating string, full_name string"
    got = {r.full_name for r in best_buys(spark.createDataFrame(rows, schema)).collect()}
    typed = [(float(p), s, f"t{i}") for i, (p, s) in enumerate(offers) if p and s]
    want = {n for p, s, n in typed if not any(q <= p and t >= s and (q, t) != (p, s) for q, t, _ in typed)}
    assert got == want == {"t0", "t1", "t4", "t6"}


def test_latest_capture_gives_specs_and_brands(spark):
    schema = (
        "snapshot_id bigint, url string, captured_at timestamp, final_price string, total_rating string, "
        "technical_details array<struct<detail:string,value:string>>"
    )
    rows = [
        (1, A, datetime(2026, 3, 1), "₹ 9.00", "4.0 out of 5 stars", [("Brand", "Old")]),
        (2, A + "/ref=x", datetime(2026, 3, 2), "₹ 8.00", "3.0 out of 5 stars", [("Brand", " Acme "), ("Brand", "Other"), ("Colour", "red")]),
        (3, B, datetime(2026, 3, 1), None, "5.0 out of 5 stars", [("Brand", "ACME")]),
        (4, "https://shop.example/help", datetime(2026, 3, 9), None, None, None),
    ]
    parsed = spark.createDataFrame(rows, schema)
    got = sorted((r.product_id, r.snapshot_id, r.brand, r.colour) for r in spec_pivot(parsed).collect())
    assert got == [("B000000001", 2, " Acme ", "red"), ("B000000002", 3, "ACME", None)]
    categories = spark.createDataFrame([("B000000001", "mobile"), ("B000000002", "mobile")], "product_id string, category string")
    (brand,) = brand_summary(parsed, categories).collect()
    assert (brand.brand, brand.n_products, float(brand.min_amount), float(brand.max_amount), brand.avg_stars) == ("acme", 2, 8.0, 8.0, 4.0)


def test_reviews_count_once_per_capture(spark):
    review = ("Ann", "Good", "5.0 out of 5 stars", None, "Works  well")
    again = ("ann", "good", "4.0 out of 5 stars", None, "works well")
    rows = [(1, A, datetime(2026, 3, 1), [review, review]), (2, A, datetime(2026, 3, 2), [again]), (3, B, datetime(2026, 3, 1), None)]
    parsed = spark.createDataFrame(
        rows, "snapshot_id bigint, url string, captured_at timestamp, reviews array<struct<name:string,title:string,rating:string,date:string,description:string>>"
    )
    (r,) = review_duplicates(parsed).collect()
    assert (r.product_id, r.name_norm, r.n_seen, r.stars) == ("B000000001", "ann", 2, 4.0)
    assert (r.first_seen, r.last_seen) == (datetime(2026, 3, 1), datetime(2026, 3, 2))
