"""Whole jobs on a shop of three products, with their results written out by hand.

Pages, people and prices are made up for the test; some pages are missing, cut off or not of a product on purpose."""

from datetime import date, datetime

import pytest

from tests.compare import rows_of_spark
from vitrine.jobs import captures, catalog, discovery, fields, lists, reviews

ORIGIN = "https://shop.example"
A, B, C = "B000000001", "B000000002", "B000000003"
PHONES = f"{ORIGIN}/s?k=smart+phone&page="


def link(product, rank=1):
    return f"{ORIGIN}/item/dp/{product}/ref=sr_1_{rank}"


def page(title, price, listed="", saving="", specs=(), said=(), images=(), rating=""):
    old = f"<i class=priceBlockStrikePriceString>{listed}</i><i class=priceBlockSavingsString>{saving}</i>" if listed else ""
    rows = "".join(f"<tr><th class=prodDetSectionEntry>{k}</th><td class=prodDetAttrValue>{v}</td></tr>" for k, v in specs)
    parts = ("a-profile-name", "review-title", "review-rating", "review-text-content")
    texts = "".join(f"<div class='a-section review'>{''.join(f'<b class={c}>{v}</b>' for c, v in zip(parts, r))}</div>" for r in said)
    shown = "".join(f"<div class=image><img class=a-dynamic-image src={i}></div>" for i in images)
    return (
        f"<html><body><h1>Shop</h1><span id=productTitle> {title} </span><b id=priceblock_ourprice>{price}</b>{old}"
        f"<table id=productDetails_techSpec_section_1><tbody>{rows}</tbody></table><p id=averageCustomerReviews>{rating}</p>{texts}{shown}</body></html>"
    )


ANN, BOB, ALSO_ANN = ("Ann", "Good", "5.0 out of 5 stars", "Works"), ("Bob", "Poor", "1.0 out of 5 stars", "Broke"), ("ann", "Bad", "2.0 out of 5 stars", "No")
WATCH = {"listed": "₹ 12,500.00", "saving": "₹ 2,500.00 (20%)", "specs": [("Brand", "Acme"), ("Brand", "Also"), ("RAM", "4")], "images": ["/a.jpg", "/b.jpg"]}
FIRST = page("Smart-Watch, Café", "₹ 10,000.00", said=[ANN], rating="4.5 out of 5 stars 1,234 ratings", **WATCH)
SECOND = page("Smart-Watch, Café", "₹ 9,000.00", said=[ANN, BOB], rating="4.5 out of 5 stars 1,234 ratings", **WATCH)
OTHER = page("watch SMART", "₹ 500.00", specs=[("Brand", "Acme")], said=[ALSO_ANN], images=["/a.jpg"], rating="1 rating")


def results(*links):
    card = "<div class='sg-col sg-col-4-of-12 sg-col-8-of-16 sg-col-12-of-20'><div><div><h2><a href='{}'>x</a></h2></div></div></div>"
    return "<html><body>" + "".join(map(card.format, links)) + "</body></html>"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    day = lambda d, month=3: datetime(2026, month, d, 12)
    visits = [
        (1, link(A), day(1), 200, FIRST), (1, link(A), day(1), 200, FIRST), (2, link(A), day(2), 200, SECOND),
        (3, link(B), day(1), 200, OTHER), (4, link(B), day(2), None, None),
        (5, link(C), day(2), 404, "<html><body>gone</body></html>"), (6, link(C), day(3), 200, "<html><body><span id=productTitle>Cut"),
        (7, link(C), day(4), 200, "<html><body>Are you a robot?</body></html>"), (8, f"{ORIGIN}/help", day(4), 200, page("Help", "")),
    ]
    tables = {
        "product_snapshots": ([(i, u, t, t, s, h) for i, u, t, s, h in visits], "snapshot_id long, url string, captured_at timestamp, received_at timestamp, http_status int, html string"),
        "search_snapshots": (
            [
                (20, f"{PHONES}1", day(1), 200, results("/old/dp/B000000009/ref=sr_1_1")),
                (21, f"{PHONES}1", datetime(2026, 3, 1, 18), 200, results(f"/item/dp/{A}/ref=sr_1_1?x=1", f"/item/dp/{B}/ref=sr_1_1?x=1")),
                (22, f"{PHONES}2", day(1), 200, results(f"{link(A)}?y=1")),
                (23, f"{ORIGIN}/s?k=fridge&page=1", day(2), 200, results("http://other.example/x?y", "#top", "/plain")),
            ],
            "snapshot_id long, url string, captured_at timestamp, http_status int, html string",
        ),
        "url_list_files": (
            [(1, "lists/run=1/mobile_urls.json", f'["{link(A)}", null, "{link(B)}"]', day(9)), (2, "lists/run=1/fridge_urls.json", f'["{link(A)}", "{link(A, 2)}"]', day(9, 4))],
            "file_id long, path string, body string, written_at timestamp",
        ),
        "shop_profiles": (
            [(c, k, None, n, ORIGIN, f"{c}_urls.json", c, c, True, ["final_price", "full_name"]) for c, k, n in (("mobile", "smart phone", 2), ("fridge", "fridge", 1))],
            "category string, keyword string, extra_params string, n_pages int, origin string, list_name string, out_dir string, file_prefix string, strip_query boolean, required array<string>",
        ),
        "field_rules": (
            [(1, None, "full_name", None, "#productTitle", "text"), (2, "mobile", "full_name", None, "h1", "text"), (3, None, "reviews.name", ".a-section.review", ".a-profile-name", "text")],
            "rule_id long, category string, field string, row_selector string, selector string, mode string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    def check(job, *want, **options):
        got = rows_of_spark(job(spark, folder, **options))
        assert got == sorted(want, key=repr)

    return check


def test_captures(shop):
    reasons = {4: "no_response", 5: "http_error", 6: "truncated", 7: "no_product", 8: "bad_url"}
    urls = {1: link(A), 2: link(A), 3: link(B), 4: link(B), 8: f"{ORIGIN}/help"}
    shop(captures.validate_snapshots, *[(i, urls.get(i, link(C)), i not in reasons, reasons.get(i), 1 + (i == 1)) for i in range(1, 9)])
    shop(
        captures.capture_failure_rates,
        (date(2026, 3, 1), 2, 0, 0, 0, 0, 0.0), (date(2026, 3, 2), 3, 1, 1, 0, 0, round(2 / 3, 9)),
        (date(2026, 3, 3), 1, 0, 0, 1, 0, 1.0), (date(2026, 3, 4), 2, 0, 0, 0, 1, 0.5),
    )


def test_page_sizes(shop):
    sizes = lambda *pages: sorted(len(p.encode()) for p in pages)
    small, large = sizes(FIRST, OTHER)
    less, more = sizes("<html><body>gone</body></html>", SECOND)
    cut, (robot, help_page) = len("<html><body><span id=productTitle>Cut"), sizes("<html><body>Are you a robot?</body></html>", page("Help", ""))
    shop(
        captures.html_size_quantiles,
        (date(2026, 3, 1), 2, small, small, large, large), (date(2026, 3, 2), 2, less, less, more, more),
        (date(2026, 3, 3), 1, cut, cut, cut, cut), (date(2026, 3, 4), 2, robot, robot, help_page, help_page),
    )


def test_prices_and_ratings(shop):
    nothing = [(i, None, None, None) for i in (5, 6, 7, 8)]
    shop(fields.typed_prices, (1, 12500.0, 10000.0, 2500.0), (2, 12500.0, 9000.0, 2500.0), (3, None, 500.0, None), *nothing)
    shop(fields.typed_ratings, (1, 4.5, 1234), (2, 4.5, 1234), (3, None, 1), *[row[:3] for row in nothing])
    shop(fields.discount_consistency, (1, 2500.0, 0.0, True), (2, 3500.0, -1000.0, False))
    days = [(A, 1, 10000.0), (A, 2, 9000.0), (B, 1, 500.0)]
    shop(fields.price_history, *[(p, date(2026, 3, d), a, a, a, 1) for p, d, a in days])
    shop(fields.price_change_events, (A, 2, datetime(2026, 3, 2, 12), 10000.0, 9000.0, -10.0))


def test_changes_between_captures(shop):
    watch = [(link(A), 2, 1, f) for f in ("final_price", "reviews")]
    shop(fields.capture_field_changes, *watch, (link(C), 6, 5, "full_name"), (link(C), 7, 6, "full_name"))


def test_rules_of_a_category_come_first(shop):
    names = [(1, 1, ("Ann", "Bob")), (1, 3, ("ann",)), (2, 1, ("Ann", "Bob"))]
    reviewers = [(f, p, "reviews.name", i, 3, n) for f, p, said in names for i, n in enumerate(said, 1)]
    titles = [(1, 1, "full_name", 0, 2, "Shop"), (1, 3, "full_name", 0, 2, "Shop"), (2, 1, "full_name", 0, 1, " Smart-Watch, Café ")]
    shop(fields.rule_driven_extraction, *reviewers, *titles)


def test_catalog_reports(shop):
    title = "Smart-Watch, Café"
    shop(catalog.cheapest_per_category, ("mobile", 1, B, 500.0, "watch SMART"), ("mobile", 2, A, 9000.0, title), ("fridge", 1, A, 9000.0, title))
    shop(catalog.approx_price_quantiles, ("mobile", 2, 500.0, 500.0, 9000.0), ("fridge", 1, 9000.0, 9000.0, 9000.0))
    shop(catalog.spec_key_frequencies, ("mobile", "Brand", 2, 3), ("mobile", "RAM", 1, 1), ("fridge", "Brand", 1, 2), ("fridge", "RAM", 1, 1))
    shop(lists.approx_distinct_products, ("mobile", date(2026, 3, 1), 2, 2), ("fridge", date(2026, 4, 1), 1, 2))


def test_search_results(shop):
    day, urls = date(2026, 3, 1), [link(A), link(B), link(A)]
    mobile = [("mobile", day, i, page_no, slot, url) for i, (page_no, slot, url) in enumerate(zip((1, 1, 2), (1, 2, 1), urls), 1)]
    shop(lambda *where: discovery.daily_listings(*where).where("category = 'mobile'"), *mobile)
    shop(discovery.offsite_links, (22, 1, f"{link(A)}?y=1", "absolute_shop"), (23, 1, "http://other.example/x?y", "offsite"), (23, 2, "#top", "fragment_only"))
    noon, evening = datetime(2026, 3, 1, 12), datetime(2026, 3, 1, 18)
    shop(
        discovery.search_rank_stats,
        ("mobile", A, 2, 1, 9.0, noon, evening), ("mobile", B, 1, 2, 2.0, evening, evening), ("mobile", "B000000009", 1, 1, 1.0, noon, noon),
    )


def test_reviews(shop):
    rows = [(1, 1, ANN, 5.0), (2, 1, ANN, 5.0), (2, 2, BOB, 1.0), (3, 1, ALSO_ANN, 2.0)]
    shop(reviews.review_rows, *[(i, place, name, title, text, stars) for i, place, (name, title, _, text), stars in rows])
    shop(reviews.reviewer_activity, ("ann", 2, 2, 3.5), ("bob", 1, 1, 1.0))
    shop(reviews.review_stats_per_product, (A, 2, 3.0, 1, 1), (B, 1, 2.0, 0, 0))
    shop(reviews.rating_histogram, *[("mobile", s, 1) for s in (1.0, 2.0, 5.0)], *[("fridge", s, 1) for s in (1.0, 5.0)])
