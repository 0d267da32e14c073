"""The ten product fields of a captured product page.

One extraction pass (see :mod:`vitrine.operators.extract`) reads the raw
matches of the product rules; every step after it -- cleaning, the price
fallback, record assembly, broken-row detection and URL resolution -- is a
native column expression.

Record fields, in output order (also the order of the JSON keys written):

==================  ==============================================================
original_price      list price, mode text
final_price         regular price if that element exists (even blank), else deal price
saving_price        saving as printed
full_name           title
description         feature bullets, visible text; NULL without the bullet container
technical_details   (detail, value) rows, inner HTML; NULL when a row lacks a cell
additional_details  (detail, value) rows, text; rows without a value cell skipped
total_rating        all visible text of the rating block
reviews             (name, title, rating, date, description) per review, visible text
images              image sources resolved against the page URL
==================  ==============================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import clean_text
from vitrine.functions.urls import resolve
from vitrine.operators.extract import EXISTS, Rule, extract
from vitrine.session import spread

RECORD_FIELDS = (
    "original_price",
    "final_price",
    "saving_price",
    "full_name",
    "description",
    "technical_details",
    "additional_details",
    "total_rating",
    "reviews",
    "images",
)
# JSON key of each record field in written records.
JSON_KEYS = {
    "original_price": "originalPrice",
    "final_price": "finalPrice",
    "saving_price": "savingPrice",
    "full_name": "fullName",
    "description": "description",
    "technical_details": "technicalDetails",
    "additional_details": "additionalDetails",
    "total_rating": "totalRating",
    "reviews": "reviewArr",
    "images": "imageArr",
}
STRING_FIELDS = ("original_price", "final_price", "saving_price", "full_name", "total_rating")
DETAIL_TYPE = "array<struct<detail:string,value:string>>"
REVIEW_TYPE = (
    "array<struct<name:string,title:string,rating:string,date:string,description:string>>"
)

# The product page rules: field, selector, mode, row selector.  These are the
# selectors of the shop's product pages; a rule table can replace any of them.
REVIEW_ROW = ".a-section.review"
DEFAULT_RULES = (
    Rule(100, "original_price", ".priceBlockStrikePriceString", "text"),
    Rule(101, "final_price", "#priceblock_ourprice", "text"),
    Rule(102, "final_price_deal", "#priceblock_dealprice", "text"),
    Rule(103, "saving_price", ".priceBlockSavingsString", "text"),
    Rule(104, "full_name", "#productTitle", "text"),
    Rule(105, "description", "#feature-bullets > ul > li >span", "visible_text"),
    Rule(106, "technical_details.detail", ".prodDetSectionEntry", "inner_html",
         "#productDetails_techSpec_section_1 > tbody > tr"),
    Rule(107, "technical_details.value", ".prodDetAttrValue", "inner_html",
         "#productDetails_techSpec_section_1 > tbody > tr"),
    Rule(108, "additional_details.detail", ".prodDetSectionEntry", "text",
         "#productDetails_detailBullets_sections1 > tbody > tr"),
    Rule(109, "additional_details.value", ".prodDetAttrValue", "text",
         "#productDetails_detailBullets_sections1 > tbody > tr"),
    Rule(110, "total_rating", "#averageCustomerReviews", "visible_text"),
    Rule(111, "reviews.name", ".a-profile-name", "visible_text", REVIEW_ROW),
    Rule(112, "reviews.title", ".review-title", "visible_text", REVIEW_ROW),
    Rule(113, "reviews.rating", ".review-rating", "visible_text", REVIEW_ROW),
    Rule(114, "reviews.date", ".review-title", "visible_text", REVIEW_ROW),
    Rule(115, "reviews.description", ".review-text-content", "visible_text", REVIEW_ROW),
    Rule(116, "images", ".image .a-dynamic-image", "attr:src"),
)
# Extra reads the record needs: bullet-container presence and the review's own date.
_BULLET_BOX = Rule(-1, "description.container", "#feature-bullets", EXISTS)
_REVIEW_DATE = Rule(-2, "reviews.review_date", ".review-date", "visible_text", REVIEW_ROW)


class ProductRules:
    """The rules one product pass runs, by record field."""

    def __init__(self, rules=None, category: str | None = None, review_date_selector: str | None = None):
        by_field = {r.field: r for r in DEFAULT_RULES}
        for r in rules or ():
            if r.field in by_field and r.category is None:
                by_field[r.field] = r
        if category is not None:
            for r in rules or ():
                if r.field in by_field and r.category == category:
                    by_field[r.field] = r
        self.by_field = by_field
        box_sel = by_field["description"].selector.split(">")[0].strip().split(" ")[0]
        self.bullet_box = Rule(_BULLET_BOX.rule_id, _BULLET_BOX.field, box_sel, EXISTS)
        self.review_date = Rule(
            _REVIEW_DATE.rule_id,
            _REVIEW_DATE.field,
            review_date_selector or _REVIEW_DATE.selector,
            _REVIEW_DATE.mode,
            by_field["reviews.name"].row_selector,
        )

    def all(self) -> list:
        return list(self.by_field.values()) + [self.bullet_box, self.review_date]

    def col(self, field: str) -> Column:
        return F.col("x")[self.by_field[field].column]


def _first(c: Column) -> Column:
    return F.get(c, 0)


def product_columns(pr: ProductRules, url: Column) -> dict:
    """Record columns computed from the pass output ``x`` (raw matches)."""
    c = pr.col
    our = _first(c("final_price"))
    deal = _first(c("final_price_deal"))
    out = {
        "original_price": clean_text(_first(c("original_price"))),
        # Presence decides, not content: a blank regular price hides the deal price.
        "final_price": clean_text(F.when(our.isNotNull(), our).otherwise(deal)),
        "saving_price": clean_text(_first(c("saving_price"))),
        "full_name": clean_text(_first(c("full_name"))),
        "description": F.when(
            F.size(F.col("x")[pr.bullet_box.column]) > 0,
            F.transform(c("description"), lambda v: clean_text(v)),
        ),
        "total_rating": clean_text(_first(c("total_rating"))),
        "images": F.transform(c("images"), lambda s: resolve(s, url)),
    }
    tdet, tval = c("technical_details.detail"), c("technical_details.value")
    tech = F.transform(
        tdet,
        lambda d, i: F.struct(clean_text(d).alias("detail"), clean_text(F.get(tval, i)).alias("value")),
    )
    out["tech_rows"] = tech
    adet, aval = c("additional_details.detail"), c("additional_details.value")
    add = F.filter(
        F.transform(
            adet,
            lambda d, i: F.struct(clean_text(d).alias("detail"), clean_text(F.get(aval, i)).alias("value")),
        ),
        lambda r: r["value"].isNotNull(),
    )
    out["add_rows"] = add
    names = c("reviews.name")
    parts = {
        "title": c("reviews.title"),
        "rating": c("reviews.rating"),
        "date": c("reviews.date"),
        "description": c("reviews.description"),
    }
    rev = F.transform(
        names,
        lambda n, i: F.struct(
            clean_text(n).alias("name"),
            *[clean_text(F.get(v, i)).alias(k) for k, v in parts.items()],
        ),
    )
    out["review_rows"] = rev
    out["review_dates"] = F.transform(
        F.col("x")[pr.review_date.column], lambda d: clean_text(d)
    )
    return out


def with_product_fields(extracted: DataFrame, pr: ProductRules, url_col: str = "url") -> DataFrame:
    """Add the ten record fields and the three broken flags to the pass output."""
    cols = product_columns(pr, F.col(url_col))
    df = extracted.select("*", *[v.alias(k) for k, v in cols.items()])
    tech_broken = F.exists("tech_rows", lambda r: r["detail"].isNull() | r["value"].isNull())
    add_broken = F.exists("add_rows", lambda r: r["detail"].isNull())
    rev_broken = F.exists(
        "review_rows",
        lambda r: r["name"].isNull()
        | r["title"].isNull()
        | r["rating"].isNull()
        | r["date"].isNull()
        | r["description"].isNull(),
    )
    return df.select(
        *[c for c in extracted.columns if c != "x"],
        "original_price",
        "final_price",
        "saving_price",
        "full_name",
        "description",
        F.when(~tech_broken, F.col("tech_rows")).alias("technical_details"),
        F.when(~add_broken, F.col("add_rows")).alias("additional_details"),
        "total_rating",
        F.when(~rev_broken, F.col("review_rows")).alias("reviews"),
        "images",
        tech_broken.alias("technical_broken"),
        add_broken.alias("additional_broken"),
        rev_broken.alias("reviews_broken"),
        "review_rows",
        "review_dates",
        (
            (F.size(pr.col("full_name")) > 0)
            | (F.size(pr.col("final_price")) > 0)
            | (F.size(pr.col("final_price_deal")) > 0)
        ).alias("has_product_markup"),
    )


def parse_product_pages(
    pages: DataFrame,
    rules: ProductRules | None = None,
    spread_pages: bool = True,
    partitions_like: DataFrame | None = None,
) -> DataFrame:
    """Product fields of each page of ``pages(snapshot_id, url, captured_at, html, ...)``.

    The caller selects and filters ``pages`` first; the pass returns every
    other column unchanged plus the record fields.  ``spread_pages=False``
    leaves the partitioning alone (required for streaming inputs);
    ``partitions_like`` is the table scan whose splits ``pages`` keeps."""
    pr = rules or ProductRules()
    keep = [c for c in pages.columns if c != "html"]
    ex = extract(spread(pages, like=partitions_like) if spread_pages else pages, pr.all(), keep=keep)
    return with_product_fields(ex, pr)
