"""Field extraction on small pages built here, including the odd cases."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.functions.text import clean_text
from vitrine.operators import dom
from vitrine.operators.extract import PAGES_AT_ONCE, Rule, _pass, extract
from vitrine.operators.product import ProductRules, parse_product_pages

# An invented product page with every field.
FULL_PAGE = """<html><body>
<span id="productTitle"> red widget </span>
<span class="priceBlockStrikePriceString">₹ 1000.10</span>
<span id="priceblock_ourprice">₹ 900.10</span>
<span id="priceblock_dealprice">₹ 850.10</span>
<span class="priceBlockSavingsString">₹ 100.00</span>
<div id="feature-bullets"><ul><li><span>Feature 1</span></li></ul></div>
<table id="productDetails_techSpec_section_1">
  <tr><th class="prodDetSectionEntry">Brand</th><td class="prodDetAttrValue">A &amp; B</td></tr>
</table>
<table id="productDetails_detailBullets_sections1"><tbody>
  <tr><th class="prodDetSectionEntry">Maker</th><td class="prodDetAttrValue">A &amp; B</td></tr>
  <tr><th class="prodDetSectionEntry">Rank</th><td>no value class, so skipped</td></tr>
</tbody></table>
<div id="averageCustomerReviews">4 out of 5 stars</div>
<div class="a-section review">
  <span class="a-profile-name">Reviewer 1</span><a class="review-title">Title 1</a>
  <i class="review-rating">5 out of 5 stars</i><span class="review-date">1 May 2021</span>
  <div class="review-text-content">Body 1</div>
</div>
<ul><li class="image"><img class="a-dynamic-image" src="/img/1-1.jpg"></li></ul>
</body></html>"""


def parse_one(spark, html, url="https://shop.example/red-widget/dp/B000000001/ref=sr_1_1", rules=None):
    df = spark.createDataFrame([(1, url, html)], "snapshot_id bigint, url string, html string")
    return parse_product_pages(df, rules).collect()[0]


def first_value(html, selector, mode):
    doc = dom.parse(html)
    el = dom.Selector(selector).first(doc)
    return None if el is None else dom.read(el, mode)


def test_full_page_fields(spark):
    r = parse_one(spark, FULL_PAGE)
    assert r.original_price == "₹ 1000.10"
    assert r.final_price == "₹ 900.10"
    assert r.saving_price == "₹ 100.00"
    assert r.full_name == "red widget"
    assert r.description == ["Feature 1"]
    assert [tuple(x) for x in r.technical_details] == [("Brand", "A &amp; B")]
    assert [tuple(x) for x in r.additional_details] == [("Maker", "A & B")]
    assert r.total_rating == "4 out of 5 stars"
    assert [tuple(x) for x in r.reviews] == [("Reviewer 1", "Title 1", "5 out of 5 stars", "Title 1", "Body 1")]
    assert r.images == ["https://shop.example/img/1-1.jpg"]
    assert r.review_dates == ["1 May 2021"]


def test_review_date_selector_override(spark):
    r = parse_one(spark, FULL_PAGE, rules=ProductRules(review_date_selector=".review-date"))
    assert r.review_dates == ["1 May 2021"]


def test_clean_text_cases(spark):
    df = spark.createDataFrame(
        [("\n a\nb \t",), ("\u00a0a  b\ufeff",), ("\u200ea",), (None,), ("a\r\tb",)], "s string"
    )
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["ab", "a  b", "\u200ea", None, "a\r\tb"]


def test_clean_text_is_idempotent(spark):
    df = spark.createDataFrame([("\u3000 x\n\ny  ",), (" \t",)], "s string")
    once = df.select(clean_text("s").alias("s"))
    twice = once.select(clean_text("s").alias("s"))
    assert once.collect() == twice.collect()


def test_first_match_blank_and_missing():
    html = "<div><p class='x'>one</p><p class='x'>two</p><p class='y'></p></div>"
    assert first_value(html, ".x", "text") == "one"
    assert first_value(html, ".y", "text") == ""
    assert first_value(html, ".z", "text") is None


def test_text_modes_on_entities_and_breaks():
    html = "<div id='a'>a&nbsp;<b>b</b></div><div id='c'>a<br>b</div>"
    assert first_value(html, "#a", "text") == "a\u00a0b"
    assert first_value(html, "#a", "inner_html") == "a&nbsp;<b>b</b>"
    assert first_value(html, "#c", "visible_text") == "a\nb"


def test_visible_text_skips_hidden_and_collapses_space():
    html = (
        "<div id='v'>  x \n\t y <span style='display: none'>hidden</span>"
        "<span hidden>gone</span><script>var s;</script><p>para</p>z</div>"
    )
    assert first_value(html, "#v", "visible_text") == "x y\n\npara\n\nz"


def test_table_without_tbody_and_repeated_keys(spark):
    html = (
        "<table id='productDetails_techSpec_section_1'>"
        "<tr><th class='prodDetSectionEntry'>K</th><td class='prodDetAttrValue'>1</td></tr>"
        "<tr><th class='prodDetSectionEntry'>K</th><td class='prodDetAttrValue'>2</td></tr>"
        "</table><span id='productTitle'>t</span>"
    )
    r = parse_one(spark, html)
    assert [tuple(x) for x in r.technical_details] == [("K", "1"), ("K", "2")]
    assert r.technical_broken is False


def test_broken_rows_make_the_field_null(spark):
    html = (
        "<table id='productDetails_techSpec_section_1'>"
        "<tr><th class='prodDetSectionEntry'>K</th></tr></table>"
        "<table id='productDetails_detailBullets_sections1'>"
        "<tr><td class='prodDetAttrValue'>v</td></tr></table>"
        "<div class='a-section review'><span class='a-profile-name'>n</span></div>"
    )
    r = parse_one(spark, html)
    assert r.technical_details is None and r.technical_broken
    assert r.additional_details is None and r.additional_broken
    assert r.reviews is None and r.reviews_broken


def test_price_fallback_checks_presence_not_content(spark):
    blank_regular = "<span id='priceblock_ourprice'> </span><span id='priceblock_dealprice'>₹ 5</span>"
    assert parse_one(spark, blank_regular).final_price == ""
    deal_only = "<span id='priceblock_dealprice'>₹ 5</span>"
    assert parse_one(spark, deal_only).final_price == "₹ 5"
    assert parse_one(spark, "<p>none</p>").final_price is None


def test_bullets_container_and_blank_bullets(spark):
    assert parse_one(spark, "<p>no bullets</p>").description is None
    empty = "<div id='feature-bullets'><ul></ul></div>"
    assert parse_one(spark, empty).description == []
    blank = "<div id='feature-bullets'><ul><li><span> </span></li><li><span>a<br>b</span></li></ul></div>"
    assert parse_one(spark, blank).description == ["", "ab"]


def test_image_sources_resolve_against_page(spark):
    html = (
        "<div class='image'><img class='a-dynamic-image' src='//cdn.example/x.jpg'>"
        "<img class='a-dynamic-image'><img class='a-dynamic-image' src='rel.jpg'>"
        "<img class='a-dynamic-image' src='https://a.example/y.jpg'></div>"
    )
    r = parse_one(spark, html, url="https://shop.example/p/dp/B000000001/ref=sr_1_1?x=1")
    assert r.images == [
        "https://cdn.example/x.jpg",
        "",
        "https://shop.example/p/dp/B000000001/rel.jpg",
        "https://a.example/y.jpg",
    ]


def test_truncated_page_is_read_as_far_as_it_goes(spark):
    html = "<span id='productTitle'>cut</span><div id='feature-bullets'><ul><li><span>one</span></li><li><sp"
    r = parse_one(spark, html)
    assert r.full_name == "cut"
    assert r.description == ["one"]


def test_selector_child_and_nth_child():
    html = (
        "<div class='sg-col sg-col-4-of-12 sg-col-8-of-16 sg-col-12-of-20'><div>"
        "<div><h2><a href='/red/dp/B000000001/ref=sr_1_1?qid=1'>red</a></h2></div>"
        "<div><h2><a href='/decoy'>not first</a></h2></div></div></div>"
    )
    doc = dom.parse(html)
    sel = dom.Selector(
        "div.sg-col.sg-col-4-of-12.sg-col-8-of-16.sg-col-12-of-20 > div > div:nth-child(1) > h2 > a"
    )
    assert [e.attrs["href"] for e in sel.select(doc)] == ["/red/dp/B000000001/ref=sr_1_1?qid=1"]


def test_unsupported_selectors_are_rejected():
    for bad in ["a[href]", "a:hover", "a + b", "", "a >"]:
        with pytest.raises(ValueError):
            dom.Selector(bad)


def test_one_pass_serves_many_rules(spark):
    df = spark.createDataFrame([(1, "<nav><ul><li><a href='/a?x=1&amp;y=2'>A</a></li><li><a>B</a></li></ul></nav>")],
                               "id bigint, html string")
    rules = [Rule(1, "href", "nav > ul > li > a", "attr:href"), Rule(2, "text", "nav > ul > li > a", "text")]
    r = extract(df, rules, keep=["id"]).select("x.*").collect()[0]
    assert r.r1 == ["/a?x=1&y=2", None]
    assert r.r2 == ["A", "B"]


def test_parameters_in_attributes_are_not_characters():
    page = dom.parse('<a href="/s?a=1&copy=2&amp;reg=3&regx&notit;&eacute;&lt;">x</a><b title="&copy">&copy=2</b>')
    assert page.elements[0].attrs["href"] == "/s?a=1&copy=2&reg=3&regx&notit;é<"
    assert page.elements[1].attrs["title"] == "©" and page.elements[1].children == ["©=2"]


def test_a_task_hands_on_the_values_of_few_pages_at_a_time():
    pages = pa.record_batch({"id": list(range(120)), "html": [None if i == 60 else f"<b>{i}</b><b>x</b>" for i in range(120)]})
    found = list(_pass(iter([pages]), [Rule(1, "bold", "b", "text")], "html", ["id"]))
    assert max(batch.num_rows for batch in found) <= PAGES_AT_ONCE
    rows = pa.Table.from_batches(found).to_pylist()
    assert rows == [{"id": i, "x": {"r1": None if i == 60 else [str(i), "x"]}} for i in range(120)]
