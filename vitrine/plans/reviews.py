"""Review jobs: flat review rows, parsed review dates and de-duplicated review identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.prices import stars
from vitrine.functions.text import fold_for_compare
from vitrine.functions.urls import product_id

# English month names, for review dates written as 'D Month YYYY'.
MONTHS = "January February March April May June July August September October November December".split()
_DATE = r"(?i)^.*\b([0-9]{1,2}) (" + "|".join(MONTHS) + r") ([0-9]{4})"


def _reviews(parsed: DataFrame, *kept: Column | str) -> DataFrame:
    r = parsed.where(F.col("reviews").isNotNull()).select("snapshot_id", *kept, F.posexplode("reviews").alias("pos", "r"))
    return r.select(
        *[c for c in r.columns if c not in ("pos", "r")],
        (F.col("pos") + 1).cast("int").alias("idx"),
        F.col("r.name").alias("name"),
        F.col("r.title").alias("title"),
        F.col("r.description").alias("description"),
        stars(F.col("r.rating")).alias("stars"),
    )


def review_rows(parsed: DataFrame) -> DataFrame:
    """One row per review of captures whose reviews are not broken, with numeric stars."""
    return _reviews(parsed)


def review_day(date_text):
    """The last 'D Month YYYY' in the text as a date; NULL when none or invalid."""
    d = F.regexp_extract(date_text, _DATE, 1)
    m = F.initcap(F.regexp_extract(date_text, _DATE, 2))
    y = F.regexp_extract(date_text, _DATE, 3)
    txt = F.concat_ws(" ", d, m, y)
    return F.when(d != "", F.try_to_date(txt, "d MMMM yyyy"))


def review_dates(parsed: DataFrame) -> DataFrame:
    """Reviews with the date read from the review's own date element, parsed."""
    r = parsed.where(F.col("reviews").isNotNull()).select(
        "snapshot_id", F.posexplode("review_dates").alias("pos", "date")
    )
    return r.select(
        "snapshot_id",
        (F.col("pos") + 1).cast("int").alias("idx"),
        "date",
        review_day(F.col("date")).alias("review_day"),
    )


def review_duplicates(parsed: DataFrame) -> DataFrame:
    """Distinct reviews per product across its captures and how often each was seen.

    Identity is (product, name, title, text) after NFC, lower-casing and
    whitespace collapsing; ``stars`` comes from the latest capture showing it."""
    shown = _reviews(parsed, "captured_at", product_id("url").alias("product_id"))
    rows = shown.where(F.col("product_id").isNotNull()).select(
        "product_id",
        fold_for_compare("name").alias("name_norm"),
        fold_for_compare("title").alias("title_norm"),
        fold_for_compare("description").alias("description_norm"),
        "snapshot_id",
        "captured_at",
        "idx",
        "stars",
    )
    keys = ["product_id", "name_norm", "title_norm", "description_norm"]
    latest = F.max(F.struct("captured_at", "snapshot_id", (-F.col("idx")).alias("neg_idx"), "stars"))
    return rows.groupBy(*keys).agg(
        F.count_distinct("snapshot_id").alias("n_seen"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        latest["stars"].alias("stars"),
    )


def reviewer_activity(dups: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most active reviewer names (a top-k report)."""
    agg = dups.where(F.col("name_norm") != "").groupBy("name_norm").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("stars").cast("double").alias("avg_stars"),
    )
    return agg.orderBy(F.desc("n_reviews"), "name_norm").limit(k)


def review_stats_per_product(dups: DataFrame) -> DataFrame:
    return dups.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("stars").cast("double").alias("avg_stars"),
        F.count_if(F.col("stars") == 5).alias("n_five"),
        F.count_if(F.col("stars") == 1).alias("n_one"),
    )


def product_categories(frontier_ids: DataFrame) -> DataFrame:
    """Distinct (product_id, category) pairs of the list entries naming a product."""
    return frontier_ids.where(F.col("product_id").isNotNull()).select("product_id", "category").distinct()


def rating_histogram(dups: DataFrame, categories: DataFrame) -> DataFrame:
    d = dups.where(F.col("stars").isNotNull()).join(categories, "product_id")
    return d.groupBy("category", "stars").agg(F.count(F.lit(1)).alias("n_reviews"))
