"""Discovery on search pages built here, up to the catalog of the lists it writes.

Pages, links and profiles are made up for the test."""

from datetime import datetime

from vitrine.jobs.catalog import catalog_from_search

ORIGIN = "https://shop.example"
PRODUCT = (
    "<span id='productTitle'>Widget</span><span id='priceblock_ourprice'>₹ 10.00</span>"
    "<div id='feature-bullets'><ul><li><span>b</span></li></ul></div>"
)


def results(*links):
    card = "<div class='sg-col sg-col-4-of-12 sg-col-8-of-16 sg-col-12-of-20'><div><div><h2>{}</h2></div></div></div>"
    return "<html><body>" + "".join(card.format(f'<a href="{x}">x</a>') for x in links) + "</body></html>"


def item(n):
    return f"/item-{n}/dp/B00000000{n}/ref=sr_1_{n}"


def tables(spark):
    profiles = spark.createDataFrame(
        [
            ("mobile", "smart phone", None, 2, ORIGIN, "mobile_urls.json", "mobile", "mob", True, ["full_name"]),
            ("fridge", "fridge", "s=new", 1, ORIGIN, "fridge_urls.json", "fridge", "fri", False, ["full_name"]),
            ("speaker", "speaker", None, 0, ORIGIN, "speaker_urls.json", "speaker", "spe", True, ["full_name"]),
            ("laptop", None, None, 5, ORIGIN, "laptop_urls.json", "laptop", "lap", False, ["full_name"]),
        ],
        "category string, keyword string, extra_params string, n_pages int, origin string, list_name string, "
        "out_dir string, file_prefix string, strip_query boolean, required array<string>",
    )
    phones, fridges = f"{ORIGIN}/s?k=smart+phone&page=", f"{ORIGIN}/s?k=fridge&page=1&s=new"
    search = spark.createDataFrame(
        [
            (1, f"{phones}1", datetime(2026, 3, 1), 200, results(item(9))),
            (2, f"{phones}1", datetime(2026, 3, 2), 200, results(f"{item(1)}?x=1", f"{ORIGIN}{item(2)}", f"{item(1)}?x=2")),
            (3, f"{phones}1", datetime(2026, 3, 3), None, None),  # newer, but no response
            (4, f"{phones}2", datetime(2026, 3, 1), 200, results()),
            (5, fridges, datetime(2026, 3, 1), 200, results(f"{item(3)}?a=1&copy=2")),
            (5, fridges, datetime(2026, 3, 1), 200, results(f"{item(3)}?a=1&copy=2")),  # delivered twice
        ],
        "snapshot_id bigint, url string, captured_at timestamp, http_status int, html string",
    )
    return profiles, search


MOBILE = [ORIGIN + item(1), ORIGIN + item(2), ORIGIN + item(1)]
FRIDGE = f"{ORIGIN}{item(3)}?a=1&copy=2"


def test_from_search_pages_to_records_through_written_lists(spark, tmp_path):
    profiles, search = tables(spark)
    # Captured under another slug, rank and query than the search results name.
    elsewhere = MOBILE[0].replace("/dp/", "-renamed/dp/").split("/ref=")[0] + "/ref=sr_1_77?x=1"
    captures = [(9, MOBILE[0], datetime(2026, 3, 4), 200, None), (10, elsewhere, datetime(2026, 3, 5), 200, PRODUCT), (11, FRIDGE, datetime(2026, 3, 5), 200, PRODUCT)]
    products = spark.createDataFrame(captures, "snapshot_id bigint, url string, captured_at timestamp, http_status int, html string")
    for name, table in {"shop_profiles": profiles, "search_snapshots": search, "product_snapshots": products}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    out = f"{tmp_path}/out"
    records = catalog_from_search(spark, str(tmp_path), out).collect()
    assert sorted((r.category, r.position, r.status, r.snapshot_id, r.full_name) for r in records) == [
        ("fridge", 1, "ok", 11, "Widget"), ("mobile", 1, "ok", 10, "Widget"), ("mobile", 2, "missing_page", None, None), ("mobile", 3, "ok", 10, "Widget"),
    ]
    assert {r.file_key for r in records if r.category == "fridge"} == {"fridge/fri-1.json"}
    assert spark.read.text(f"{out}/products").count() == 3 and spark.read.parquet(f"{out}/quarantine").count() == 1
    report = {r.category: (r.n_urls, r.n_ok, r.n_missing) for r in spark.read.parquet(f"{out}/report").collect()}
    assert report == {"fridge": (1, 1, 0), "mobile": (3, 2, 1)}
