"""Jobs that read product fields out of captured pages.

Every job parses each usable capture once (all rules in one Python pass) and
does the rest -- cleaning, fallbacks, typing, comparisons -- as native
expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.extract import extract, rules_from_table
from vitrine.plans import captures as C
from vitrine.plans import prices, recapture
from vitrine.plans.catalog import attach_pages as _attach
from vitrine.plans.lists import with_ids
from vitrine.session import cut_lineage, spread, work_path
from vitrine.sources.tables import read_table
from vitrine.jobs.lists import frontier, ingest_url_lists, listed_product_categories


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct usable capture with the ten product fields."""
    return C.parsed_captures(read_table(spark, folder, "product_snapshots"))


def _rules(spark: SparkSession, folder: str):
    return rules_from_table(read_table(spark, folder, "field_rules"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_title(read_table(spark, folder, "product_snapshots"))


def extract_first(spark: SparkSession, folder: str) -> DataFrame:
    return C.extract_first(read_table(spark, folder, "product_snapshots"), _rules(spark, folder))


def rule_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each rule still matches, per day: links on search pages, all other fields on product pages."""
    rules = _rules(spark, folder)
    links = [r for r in rules if r.field == "listing_link"]
    products = C.rule_match_rates(read_table(spark, folder, "product_snapshots"), [r for r in rules if r not in links])
    return products.unionByName(C.rule_match_rates(read_table(spark, folder, "search_snapshots"), links)) if links else products


def price_when_listed(spark: SparkSession, folder: str) -> DataFrame:
    entries = with_ids(frontier(spark, folder))
    return prices.price_when_listed(entries, C.priced_captures(parsed(spark, folder)))


def recapture_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How often to visit each listed product so that its stored price stays right, at one visit a week on average."""
    products = with_ids(ingest_url_lists(spark, folder)).where("product_id is not null").select("product_id").distinct()
    intervals = cut_lineage(recapture.price_intervals(C.priced_captures(parsed(spark, folder))), "intervals")
    return recapture.recapture_plan(recapture.change_rates(products, intervals))


def price_bands(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store each day's prices as sketches in the table ``out``, and return the bands of all its days, weeks and months."""
    out = out or work_path(spark, "daily_prices")
    prices.store_daily_prices(C.price_history(parsed(spark, folder)), listed_product_categories(spark, folder), out)
    return prices.price_bands(spark, out)


def price_index(spark: SparkSession, folder: str) -> DataFrame:
    """How prices have moved per category and week, each product compared only with itself."""
    return prices.price_index(C.price_history(parsed(spark, folder)), listed_product_categories(spark, folder))


def extract_all(spark: SparkSession, folder: str) -> DataFrame:
    return C.extract_all(read_table(spark, folder, "product_snapshots"), _rules(spark, folder))


def extract_records(spark: SparkSession, folder: str) -> DataFrame:
    return C.extract_records(read_table(spark, folder, "product_snapshots"), _rules(spark, folder))


def _field(name: str, broken: str | None = None):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return C.field_table(read_table(spark, folder, "product_snapshots"), name, broken)

    job.__name__ = name
    job.__doc__ = f"``snapshot_id, {name}`` of every distinct usable capture."
    return job


original_price = _field("original_price")
final_price = _field("final_price")
saving_price = _field("saving_price")
full_name = _field("full_name")
description = _field("description")
technical_details = _field("technical_details", "technical_broken")
additional_details = _field("additional_details", "additional_broken")
total_rating = _field("total_rating")
reviews = _field("reviews", "reviews_broken")
images = _field("images")


def typed_prices(spark: SparkSession, folder: str) -> DataFrame:
    return C.typed_prices(parsed(spark, folder))


def typed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return C.typed_ratings(parsed(spark, folder))


def discount_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return C.discount_consistency(parsed(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    return C.price_history(parsed(spark, folder))


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return C.price_change_events(parsed(spark, folder))


def capture_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    return C.capture_field_changes(parsed(spark, folder))


def rule_driven_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule-table field of every catalog entry with a capture.

    For each entry the rule of a field is the one for the entry's category,
    else the general one.  Scalar rules give their first match (``idx`` 0,
    NULL when nothing matches); rules with a row selector give one value per
    row element (``idx`` 1..).  The chosen (category, field) -> rule map is
    built from the two configuration tables and broadcast."""
    rules = _rules(spark, folder)
    profiles = read_table(spark, folder, "shop_profiles")
    cats = [r.category for r in profiles.select("category").collect()]
    fields = sorted({r.field for r in rules})
    choice = []
    for cat in cats:
        for fld in fields:
            own = [r for r in rules if r.field == fld and r.category == cat]
            gen = [r for r in rules if r.field == fld and r.category is None]
            pick = (own or gen or [None])[0]
            if pick is not None:
                choice.append((cat, fld, pick.rule_id))
    chosen = spark.createDataFrame(choice, "category string, field string, rule_id bigint")

    entries = _attach(ingest_url_lists(spark, folder), read_table(spark, folder, "product_snapshots"))
    entries = entries.where(F.col("snapshot_id").isNotNull()).select(
        "file_id", "position", "category", "snapshot_id"
    )
    snaps = read_table(spark, folder, "product_snapshots")
    pages = snaps.where(F.col("html").isNotNull()).join(
        entries.select("snapshot_id").distinct(), "snapshot_id", "left_semi"
    ).select("snapshot_id", "html")
    ex = extract(spread(pages), rules, keep=["snapshot_id"]).dropDuplicates(["snapshot_id"])
    items = []
    for r in rules:
        vals = F.col("x")[r.column]
        if r.row_selector is None:
            first = F.get(vals, 0)
            if r.mode.startswith("attr:"):
                first = F.when(F.size(vals) > 0, F.coalesce(first, F.lit("")))
            arr = F.array(F.struct(F.lit(0).alias("idx"), first.alias("value")))
        else:
            arr = F.transform(vals, lambda v, i: F.struct((i + 1).alias("idx"), v.alias("value")))
        items.append(F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), arr.alias("vals")))
    values = ex.select("snapshot_id", F.inline(F.array(*items))).select(
        "snapshot_id", "rule_id", F.inline("vals")
    )
    picked = entries.join(chosen, "category")
    return picked.join(values, ["snapshot_id", "rule_id"]).select(
        "file_id", "position", "field", F.col("idx").cast("int").alias("idx"), "rule_id", "value"
    )
